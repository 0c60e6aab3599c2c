SELECT make_key, model, count(*) AS sale_count, avg(mileage) AS mean_mileage,
       exp(10000 * regr_slope(ln(price), mileage)) AS factor_per_10k,
       exp(regr_intercept(ln(price), mileage) + regr_slope(ln(price), mileage) * avg(mileage)) AS typical_price
FROM modelled
WHERE price IS NOT NULL AND mileage IS NOT NULL AND NOT tmu
GROUP BY make_key, model
HAVING count(*) >= 5 AND max(mileage) - min(mileage) >= 1000
