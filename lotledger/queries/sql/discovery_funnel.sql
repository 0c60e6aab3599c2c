SELECT source_site, date_trunc('month', make_timestamp(epoch_us(discovered_at)))::DATE AS discovery_month,
       count(*) AS discovered, count(*) FILTER (eligible IS NULL) AS undecided,
       count(*) FILTER (NOT eligible) AS rejected, count(*) FILTER (eligible) AS accepted,
       count(ingested_at) AS ingested, count(listings.id) AS loaded, count(*) FILTER (listings.sold) AS sold,
       avg(eligible::INTEGER) AS acceptance_rate
FROM discovered_listings
LEFT JOIN listings USING (source_site, source_listing_id)
GROUP BY source_site, discovery_month
