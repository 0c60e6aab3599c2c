, years AS (
    SELECT make_key, model, year, transmission, count(*) AS sales, avg(price) AS mean_price
    FROM modelled
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT make_key, model, count(*) AS year_count,
       sum(manual.sales)::BIGINT AS manual_sales, sum(automatic.sales)::BIGINT AS automatic_sales,
       weighted_avg(manual.mean_price / automatic.mean_price, least(manual.sales, automatic.sales)) AS premium
FROM years AS manual
JOIN years AS automatic USING (make_key, model, year)
WHERE manual.transmission = 'manual' AND automatic.transmission = 'automatic'
GROUP BY make_key, model
