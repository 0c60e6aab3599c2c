SELECT id, make_key, vin_key, (row_number() OVER earlier)::INTEGER AS appearance, lag(id) OVER earlier AS previous_id,
       (auction_end_date - lag(auction_end_date) OVER earlier)::INTEGER AS days_between,
       sale_price::BIGINT - lag(sale_price) OVER earlier AS price_change,
       source_site != lag(source_site) OVER earlier AS changed_site,
       coalesce(NOT tmu AND mileage < max(if(tmu, NULL, mileage)) OVER earlier, false) AS "rollback"
FROM folded
WHERE vin_key IS NOT NULL
WINDOW earlier AS (PARTITION BY make_key, vin_key ORDER BY auction_end_date, id)
QUALIFY count(*) OVER (PARTITION BY make_key, vin_key) > 1
