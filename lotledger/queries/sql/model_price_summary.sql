SELECT make_key, model, year, count(*) AS listing_count, count(price) AS sale_count, min(price) AS min_price,
       quantile_cont(price::DOUBLE, 0.25) AS p25, quantile_cont(price::DOUBLE, 0.5) AS median_price,
       quantile_cont(price::DOUBLE, 0.75) AS p75, max(price) AS max_price, avg(price) AS mean_price
FROM modelled
GROUP BY ALL
