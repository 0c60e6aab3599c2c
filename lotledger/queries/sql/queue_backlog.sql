, queued AS (
    SELECT 'ingest' AS queue, source_site, discovered_at AS since FROM discovered_listings WHERE eligible IS NULL
    UNION ALL
    SELECT 'transform', source_site, created_at FROM kept_documents WHERE NOT processed
)
SELECT queue, source_site, (DATE '2026-07-01' - make_timestamp(epoch_us(since))::DATE)::INTEGER AS age_days,
       count(*) AS waiting, min(since) AS oldest_at,
       (sum(count(*)) OVER (PARTITION BY queue, source_site ORDER BY age_days DESC) - count(*))::BIGINT AS ahead
FROM queued
GROUP BY queue, source_site, age_days
