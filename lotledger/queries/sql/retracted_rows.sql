, standing AS (
    SELECT DISTINCT ON (source_site, source_listing_id) *
    FROM eligibility_decisions
    WHERE eligible OR regexp_matches(reason, '[^\s\v\x{85}\p{Z}]')
    ORDER BY decided_at DESC, decision_id DESC
), rejected AS (
    SELECT source_site, source_listing_id, true AS retracted, coalesce(reason, eligibility_reason) AS reason
    FROM discovered_listings AS candidates
    LEFT JOIN standing USING (source_site, source_listing_id)
    WHERE NOT coalesce(standing.eligible, candidates.eligible)
), stored AS (
    SELECT 'listings' AS table_name, id, source_site, source_listing_id, sale_price, NULL AS document_bytes FROM listings
    UNION ALL
    SELECT table_name, id, source_site, source_listing_id, NULL, strlen(body) FROM kept_documents
)
SELECT table_name, id, source_site, source_listing_id, coalesce(retracted, false) AS retracted, reason, sale_price,
       document_bytes
FROM stored LEFT JOIN rejected USING (source_site, source_listing_id)
