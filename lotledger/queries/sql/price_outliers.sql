SELECT id, make_key, model, sale_price, median(sale_price::DOUBLE) OVER peers AS median_price,
       count(*) OVER peers AS group_size, if(sale_price > median_price, 'high', 'low') AS direction
FROM modelled
WHERE sold
WINDOW peers AS (PARTITION BY make_key, model)
QUALIFY group_size >= 5 AND sale_price NOT BETWEEN median_price / 4 AND median_price * 4
