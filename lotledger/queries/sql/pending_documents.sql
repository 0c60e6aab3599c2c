SELECT source_site, (row_number() OVER (PARTITION BY source_site ORDER BY created_at, id))::INTEGER AS queue_pos,
       id, source_listing_id, url, created_at, strlen(body) AS document_bytes
FROM kept_documents
WHERE source_site = owner AND NOT processed
QUALIFY queue_pos <= 200
