, standing AS (
    SELECT DISTINCT ON (source_site, source_listing_id) *
    FROM eligibility_decisions
    WHERE eligible OR regexp_matches(reason, '[^\s\v\x{85}\p{Z}]')
    ORDER BY decided_at DESC, decision_id DESC
)
SELECT id, source_site, source_listing_id, decision_id, coalesce(standing.eligible, candidates.eligible) AS eligible,
       CASE WHEN decision_id IS NULL THEN eligibility_reason WHEN NOT standing.eligible THEN reason END AS eligibility_reason,
       ingested_at
FROM discovered_listings AS candidates
LEFT JOIN standing USING (source_site, source_listing_id)
