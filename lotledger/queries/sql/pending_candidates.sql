SELECT source_site, (row_number() OVER (PARTITION BY source_site ORDER BY discovered_at, id))::INTEGER AS queue_pos,
       id, source_listing_id, url, title, auction_end_date, discovered_at
FROM discovered_listings
WHERE eligible IS NULL AND source_site IN ('site1', 'site2')
QUALIFY queue_pos <= 200
