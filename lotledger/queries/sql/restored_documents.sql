, named AS (
    SELECT DISTINCT source_site, source_listing_id FROM run_requests
    WHERE command = 'transform' AND source_site IN ('site1', 'site2') AND source_listing_id <> ''
)
SELECT source_site, source_listing_id,
       CASE WHEN kept.id IS NULL THEN 'nowhere'
            WHEN processed AND kept.created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' AND listings.id IS NOT NULL
                THEN 'archive'
            ELSE 'store' END AS found_in,
       kept.id, kept.url, kept.created_at, processed, body AS document,
       CASE WHEN kept.id IS NULL
            THEN 'Raw ' || if(source_site = 'site1', 'HTML', 'JSON') || ' record not found for listing ID: '
                 || source_listing_id END AS error
FROM named
LEFT JOIN (FROM kept_documents WHERE source_site = owner) AS kept USING (source_site, source_listing_id)
LEFT JOIN listings USING (source_site, source_listing_id)
