SELECT source_site, source_listing_id, 'accepted_not_ingested' AS finding
FROM discovered_listings WHERE eligible AND ingested_at IS NULL
UNION
SELECT source_site, source_listing_id, 'rejected_but_loaded'
FROM discovered_listings SEMI JOIN listings USING (source_site, source_listing_id) WHERE NOT eligible
UNION
SELECT source_site, source_listing_id, 'undecided_with_document'
FROM discovered_listings SEMI JOIN kept_documents USING (source_site, source_listing_id) WHERE eligible IS NULL
UNION
SELECT source_site, source_listing_id, 'processed_not_loaded'
FROM kept_documents ANTI JOIN listings USING (source_site, source_listing_id) WHERE processed
UNION
SELECT source_site, source_listing_id, 'document_without_candidate'
FROM kept_documents ANTI JOIN discovered_listings USING (source_site, source_listing_id)
UNION
SELECT source_site, source_listing_id, 'listing_without_candidate'
FROM listings ANTI JOIN discovered_listings USING (source_site, source_listing_id)
