, calendar AS (
    SELECT make_key,
           unnest(generate_series(min(end_month), (SELECT max(end_month) FROM folded), INTERVAL 1 MONTH))::DATE AS month
    FROM folded
    GROUP BY make_key
)
SELECT make_key, month AS end_month,
       count(*) FILTER (folded.end_month = month) AS listing_count,
       count(price) FILTER (folded.end_month = month) AS sale_count,
       avg(price) FILTER (folded.end_month = month) AS mean_price,
       avg(price) FILTER (date_diff('month', folded.end_month, month) BETWEEN 0 AND 11) AS trailing_mean_price,
       mean_price / avg(price) FILTER (date_diff('month', folded.end_month, month) = 12) AS year_on_year
FROM calendar
JOIN folded USING (make_key)
GROUP BY make_key, month
