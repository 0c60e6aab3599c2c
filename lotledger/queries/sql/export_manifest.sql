SELECT source_site, end_month, count(*) AS row_count, count(*) FILTER (sold) AS sold_count,
       sum(sale_price)::BIGINT AS price_sum, count(*) - count(mileage) AS null_mileage, count(*) - count(vin) AS null_vin,
       sum(coalesce(strlen(model_raw), 0))::BIGINT AS model_bytes
FROM folded
GROUP BY source_site, end_month
