SELECT source_site, source_listing_id, candidates.auction_end_date AS index_date,
       listings.auction_end_date AS loaded_date, (loaded_date - index_date)::INTEGER AS day_shift,
       date_trunc('month', loaded_date) != date_trunc('month', index_date) AS crosses_month
FROM discovered_listings AS candidates
JOIN listings USING (source_site, source_listing_id)
WHERE candidates.auction_end_date != listings.auction_end_date
