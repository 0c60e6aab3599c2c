, sales AS (
    SELECT id, source_site, price, price / avg(price) OVER (PARTITION BY make_key) AS relative_price,
           json_extract(listing_details_raw, '$[*]') || json_extract(listing_details_raw, '$.highlighted_points[*]') AS lines
    FROM folded
    WHERE price IS NOT NULL
),
mentions AS (
    SELECT DISTINCT id, source_site, price, relative_price,
           lower(trim(regexp_replace(line ->> '$', '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS feature
    FROM (SELECT *, unnest(lines) AS line FROM sales)
    WHERE json_type(line) = 'VARCHAR'
)
SELECT feature, count(*) AS sale_count, count(DISTINCT source_site) AS site_count, avg(price) AS mean_price,
       avg(relative_price) AS relative_price
FROM mentions
WHERE feature != ''
GROUP BY feature
HAVING count(*) >= 5
