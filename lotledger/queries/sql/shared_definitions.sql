-- The common table expressions that every statement in this folder goes on from.
WITH folded AS (
    SELECT *,
           lower(trim(regexp_replace(make, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS make_key,
           lower(trim(regexp_replace(model_raw, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS model_key,
           nullif(regexp_extract(upper(vin), '^[\s\p{Z}]*([A-Z0-9]{7,})[\s\p{Z}]*$', 1), '') AS vin_key,
           date_trunc('month', auction_end_date)::DATE AS end_month,
           CASE WHEN sold AND sale_price > 0 THEN sale_price END AS price
    FROM listings
),
matches AS (
    SELECT folded.id, rule_id, rules.model_normalized AS model
    FROM folded
    JOIN model_mappings AS rules
      ON make_key = lower(trim(regexp_replace(rules.make, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' '))
    WHERE CASE WHEN contains(model_key, lower(token))
               THEN regexp_matches(model_key, '(^|[^a-z0-9])' || regexp_escape(lower(token)) || '([^a-z0-9]|$)') END
),
winners AS (SELECT id, min(rule_id) AS rule_id, arg_min(model, rule_id) AS model FROM matches GROUP BY id),
modelled AS (SELECT * FROM folded JOIN winners USING (id)),
kept_documents AS (
    SELECT * EXCLUDE (raw_html), 'raw_listing_html' AS table_name, 'site1' AS owner, raw_html AS body FROM raw_listing_html
    UNION ALL
    SELECT * EXCLUDE (raw_json), 'raw_listing_json', 'site2', raw_json FROM raw_listing_json
)
