SELECT source_site, auction_end_date + 1 AS gap_start, lead(auction_end_date) OVER by_day - 1 AS gap_end,
       (gap_end - auction_end_date)::INTEGER AS gap_days, count(*) AS listings_before,
       lead(count(*)) OVER by_day AS listings_after
FROM discovered_listings
WHERE auction_end_date IS NOT NULL
GROUP BY source_site, auction_end_date
WINDOW by_day AS (PARTITION BY source_site ORDER BY auction_end_date)
QUALIFY gap_days > 0
