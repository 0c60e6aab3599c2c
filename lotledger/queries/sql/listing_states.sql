SELECT source_site, source_listing_id, discovered_at, eligible, eligibility_reason, ingested_at,
       raw_listing_html.processed AS html_processed, raw_listing_json.processed AS json_processed,
       sale_price, listings.created_at, updated_at
FROM discovered_listings
FULL JOIN raw_listing_html USING (source_site, source_listing_id)
FULL JOIN raw_listing_json USING (source_site, source_listing_id)
FULL JOIN listings USING (source_site, source_listing_id)
