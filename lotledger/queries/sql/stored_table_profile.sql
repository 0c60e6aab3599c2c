, stored_rows AS (
    SELECT 'discovered_listings' AS table_name, source_site, source_listing_id, url, id, discovered_at AS since,
           eligible IS NULL AS waits
    FROM discovered_listings
    UNION ALL
    SELECT table_name, source_site, source_listing_id, url, id, created_at, NOT processed FROM kept_documents
    UNION ALL
    SELECT 'listings', source_site, source_listing_id, url, id, created_at, false FROM listings
)
SELECT table_name, source_site, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, min(since) AS first_at,
       max(since) AS last_at, count(*) FILTER (waits) AS waiting, sum(strlen(source_listing_id || url))::BIGINT AS text_bytes
FROM stored_rows
GROUP BY table_name, source_site
