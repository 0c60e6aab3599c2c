"""Expected output schema for each query, as a DDL string."""

QUERY_COLUMNS = {
    "apply_decisions": (
        "id bigint, source_site string, source_listing_id string, decision_id bigint, eligible boolean, "
        "eligibility_reason string, ingested_at timestamp"
    ),
    "approx_distinct_vehicles": (
        "end_month date, listing_count bigint, vehicles bigint, vehicles_12m bigint, vehicles_to_date bigint"
    ),
    "approx_hot_urls": "address string, responses bigint, total_responses bigint",
    "approx_price_quantiles": (
        "source_site string, make_key string, sale_count bigint, p10 int, p50 int, p90 int, p99 int"
    ),
    "archive_documents": (
        "table_name string, id bigint, source_site string, source_listing_id string, url string, "
        "created_at timestamp, processed boolean, archived boolean, document_bytes bigint"
    ),
    "candidate_sightings": (
        "source_site string, source_listing_id string, sightings bigint, runs bigint, first_seen_at timestamp, "
        "last_seen_at timestamp, title_changes bigint, date_changes bigint, last_title string"
    ),
    "candidates_site1": (
        "run_id bigint, page int, pos int, valid boolean, source_listing_id string, url string, title string, "
        "auction_end_date date"
    ),
    "candidates_site2": (
        "run_id bigint, page int, pos int, valid boolean, source_listing_id string, url string, title string, "
        "auction_end_date date"
    ),
    "comparable_sales": (
        "id bigint, comparable_count bigint, mean_price double, min_price int, max_price int, price_ratio double"
    ),
    "coverage_gaps": (
        "source_site string, gap_start date, gap_end date, gap_days int, listings_before bigint, "
        "listings_after bigint"
    ),
    "create_store": (
        "table_name string, source_site string, row_count bigint, min_id bigint, max_id bigint, first_at timestamp, "
        "last_at timestamp, waiting bigint, text_bytes bigint"
    ),
    "daily_run": (
        "source_site string, source_listing_id string, id bigint, url string, make string, model_raw string, "
        "model_normalized string, year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean, "
        "auction_end_date date, transmission string, listing_details_raw string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "discover_site1": (
        "source_listing_id string, id bigint, url string, title string, auction_end_date date, eligible boolean, "
        "eligibility_reason string, discovered_at timestamp, last_seen_at timestamp, ingested_at timestamp"
    ),
    "discover_site2": (
        "source_listing_id string, id bigint, url string, title string, auction_end_date date, eligible boolean, "
        "eligibility_reason string, discovered_at timestamp, last_seen_at timestamp, ingested_at timestamp"
    ),
    "discovery_funnel": (
        "source_site string, discovery_month date, discovered bigint, undecided bigint, rejected bigint, "
        "accepted bigint, ingested bigint, loaded bigint, sold bigint, acceptance_rate double"
    ),
    "discovery_summary": (
        "run_id bigint, source_site string, inspected bigint, newly_discovered bigint, existing_or_updated bigint, "
        "failed bigint, stop_reason string, summary_line string"
    ),
    "discovery_walk": (
        "run_id bigint, page int, pos int, source_site string, source_listing_id string, auction_end_date date, "
        "outcome string"
    ),
    "drain_transform_queue": (
        "source_site string, round_no int, selected bigint, loaded bigint, transform_failed bigint, "
        "load_failed bigint, remaining bigint"
    ),
    "eligibility_from_title": "id bigint, eligible boolean, reject_probability double",
    "eligibility_site1": "fetch_id bigint, source_listing_id string, eligible boolean, reason string",
    "eligibility_site2": "visit_id bigint, source_listing_id string, eligible boolean, reason string",
    "end_date_mismatches": (
        "source_site string, source_listing_id string, index_date date, loaded_date date, day_shift int, "
        "crosses_month boolean"
    ),
    "equipment_prices": (
        "feature string, sale_count bigint, site_count bigint, mean_price double, relative_price double"
    ),
    "export_listings": (
        "source_site string, end_month date, row_count bigint, sold_count bigint, price_sum bigint, "
        "null_mileage bigint, null_vin bigint, model_bytes bigint"
    ),
    "fetch_retry_report": (
        "source_site string, source_listing_id string, attempts bigint, failures bigint, longest_streak bigint, "
        "open_streak bigint, first_attempt_at timestamp, recovered_at timestamp"
    ),
    "index_capture_site2": (
        "visit_id bigint, seq bigint, state string, request_timestamp string, signature string, auction_count int"
    ),
    "index_page_check": (
        "run_id bigint, page int, source_site string, state string, item_count int, first_ref string, "
        "last_ref string"
    ),
    "ingest_catch_up": (
        "source_site string, source_listing_id string, failed_days bigint, decided_on date, attempt_id bigint, "
        "eligible boolean, eligibility_reason string"
    ),
    "ingest_discovered_site1": (
        "source_listing_id string, outcome string, fetch_id bigint, eligible boolean, eligibility_reason string, "
        "ingested_at timestamp, raw_url string, raw_created_at timestamp, processed boolean, raw_bytes bigint"
    ),
    "ingest_discovered_site2": (
        "source_listing_id string, outcome string, visit_id bigint, eligible boolean, eligibility_reason string, "
        "ingested_at timestamp, raw_url string, raw_created_at timestamp, processed boolean, raw_json string"
    ),
    "ingest_requested": (
        "run_id bigint, source_site string, source_listing_id string, outcome string, reason string, "
        "eligible boolean, ingested_at timestamp, raw_url string, raw_created_at timestamp, processed boolean"
    ),
    "ingest_summary": (
        "source_site string, selected bigint, scrape_attempted bigint, scrape_failed bigint, rejected bigint, "
        "raw_stored bigint, accepted bigint, summary_line string"
    ),
    "latest_documents": (
        "source_site string, source_listing_id string, attempts bigint, attempt_id bigint, attempted_at timestamp, "
        "document_bytes bigint"
    ),
    "listing_capture_site2": (
        "visit_id bigint, source_listing_id string, visited_at timestamp, seq bigint, status int, state string, "
        "payload string"
    ),
    "listing_drift": (
        "source_site string, source_listing_id string, column_name string, stored_value string, fresh_value string"
    ),
    "listing_states": (
        "source_site string, source_listing_id string, discovered_at timestamp, eligible boolean, "
        "eligibility_reason string, ingested_at timestamp, html_processed boolean, json_processed boolean, "
        "sale_price int, created_at timestamp, updated_at timestamp"
    ),
    "load_listings": (
        "source_site string, source_listing_id string, id bigint, url string, make string, model_raw string, "
        "model_normalized string, year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean, "
        "auction_end_date date, transmission string, listing_details_raw string, created_at timestamp, "
        "updated_at timestamp, raw_processed boolean"
    ),
    "mapping_rule_usage": "rule_id bigint, matched bigint, won bigint, overruled bigint, first_rival bigint",
    "mileage_depreciation": (
        "make_key string, model string, sale_count bigint, mean_mileage double, factor_per_10k double, "
        "typical_price double"
    ),
    "model_price_summary": (
        "make_key string, model string, year int, listing_count bigint, sale_count bigint, min_price int, "
        "p25 double, median_price double, p75 double, max_price int, mean_price double"
    ),
    "monthly_market_trend": (
        "make_key string, end_month date, listing_count bigint, sale_count bigint, mean_price double, "
        "trailing_mean_price double, year_on_year double"
    ),
    "normalize_models": "id bigint, make_key string, rule_id bigint, model_normalized string, changed boolean",
    "pending_candidates": (
        "source_site string, queue_pos int, id bigint, source_listing_id string, url string, title string, "
        "auction_end_date date, discovered_at timestamp"
    ),
    "pending_documents": (
        "source_site string, queue_pos int, id bigint, source_listing_id string, url string, created_at timestamp, "
        "document_bytes bigint"
    ),
    "price_corrections": (
        "change_id bigint, source_site string, source_listing_id string, transformed_at timestamp, old_price int, "
        "new_price int, old_sold boolean, new_sold boolean"
    ),
    "price_model": "id bigint, sale_price int, sold boolean, predicted_price double",
    "price_outliers": (
        "id bigint, make_key string, model string, sale_price int, median_price double, group_size bigint, "
        "direction string"
    ),
    "queue_backlog": (
        "queue string, source_site string, age_days int, waiting bigint, oldest_at timestamp, ahead bigint"
    ),
    "rebuild_listings": (
        "source_site string, source_listing_id string, url string, make string, model_raw string, "
        "model_normalized string, year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean, "
        "auction_end_date date, transmission string, listing_details_raw string"
    ),
    "record_sales": (
        "make_key string, sale_rank int, id bigint, source_site string, source_listing_id string, model_raw string, "
        "year int, sale_price int, auction_end_date date"
    ),
    "reject_breakdown": (
        "source_site string, stage string, reason_group string, listing_count bigint, distinct_reasons bigint, "
        "share_of_stage double, example_listing_id string"
    ),
    "reject_log": "source_site string, source_listing_id string, stage string, reason string",
    "repair_store": (
        "table_name string, id bigint, source_site string, source_listing_id string, waiting_since timestamp, "
        "requeued boolean"
    ),
    "repeat_sales_index": "quarter_start date, pair_count bigint, price_index double",
    "request_summaries": (
        "run_id bigint, source_site string, command string, source_listing_id string, failed boolean, reason string, "
        "summary_line string"
    ),
    "rescreen_documents": "source_site string, source_listing_id string, reason string, loaded boolean",
    "restore_documents": (
        "source_site string, source_listing_id string, found_in string, id bigint, url string, "
        "created_at timestamp, processed boolean, document string, error string"
    ),
    "retract_rejected_listings": (
        "table_name string, id bigint, source_site string, source_listing_id string, retracted boolean, "
        "reason string, sale_price int, document_bytes bigint"
    ),
    "retry_failed_discovers": (
        "run_id bigint, source_site string, cutoff date, stop_reason string, failed boolean, bad_page int, "
        "made_up_by bigint, retry_cutoff date"
    ),
    "route_requests": "run_id bigint, error string, job string, cutoff date, row_limit int, idle boolean",
    "run_requested": (
        "run_id bigint, source_site string, source_listing_id string, outcome string, reason string, "
        "accepted boolean, raw_stored boolean, transformed boolean, loaded boolean, processed boolean, "
        "sale_price int, updated_at timestamp"
    ),
    "sale_outcome_model": "id bigint, sold boolean, sale_probability double",
    "sell_through_rollup": (
        "grouping_level int, source_site string, make_key string, end_year int, listing_count bigint, "
        "sold_count bigint, sell_through double, turnover bigint"
    ),
    "store_audit": "source_site string, source_listing_id string, finding string",
    "stream_discovery": (
        "source_site string, source_listing_id string, saves bigint, last_run_id bigint, url string, title string, "
        "auction_end_date date, is_new boolean, eligible boolean"
    ),
    "stream_fetch_health": (
        "source_site string, hour_start timestamp, attempts bigint, succeeded bigint, throttled bigint, "
        "server_errors bigint, unanswered bigint, listing_count bigint, failure_rate double"
    ),
    "stream_full_run": (
        "source_site string, source_listing_id string, title string, eligible boolean, eligibility_reason string, "
        "html_processed boolean, html_bytes bigint, json_processed boolean, json_bytes bigint, sale_price int, "
        "sold boolean, updated_at timestamp"
    ),
    "stream_ingest_site1": (
        "source_listing_id string, documents bigint, fetch_id bigint, eligible boolean, reason string, "
        "raw_fetch_id bigint, raw_bytes bigint"
    ),
    "stream_ingest_site2": (
        "source_listing_id string, documents bigint, visit_id bigint, eligible boolean, reason string, "
        "raw_visit_id bigint, raw_bytes bigint"
    ),
    "stream_load_listings": (
        "source_site string, source_listing_id string, change_id bigint, url string, make string, model_raw string, "
        "model_normalized string, year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean, "
        "auction_end_date date, transmission string, listing_details_raw string, created_at timestamp"
    ),
    "stream_market_totals": "make_key string, end_month date, listing_count bigint, sold_count bigint, turnover bigint",
    "stream_transform": (
        "source_site string, source_listing_id string, url string, make string, model_raw string, "
        "model_normalized string, year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean, "
        "auction_end_date date, transmission string, listing_details_raw string, created_at timestamp"
    ),
    "suggest_model_mappings": (
        "make_key string, token string, model_normalized string, kind string, listing_count bigint, "
        "spelling_count bigint, example_model string"
    ),
    "transform_discovered_site1": (
        "source_listing_id string, id bigint, url string, make string, model_raw string, model_normalized string, "
        "year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean, auction_end_date date, "
        "transmission string, listing_details_raw string, created_at timestamp, updated_at timestamp"
    ),
    "transform_discovered_site2": (
        "source_listing_id string, id bigint, url string, make string, model_raw string, model_normalized string, "
        "year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean, auction_end_date date, "
        "transmission string, listing_details_raw string, created_at timestamp, updated_at timestamp"
    ),
    "transform_requested": (
        "run_id bigint, source_site string, source_listing_id string, transformed boolean, loaded boolean, "
        "error string, processed boolean, sale_price int, created_at timestamp, updated_at timestamp"
    ),
    "transform_summary": (
        "source_site string, selected bigint, transformed_and_loaded bigint, transform_failed bigint, "
        "load_failed bigint, summary_line string"
    ),
    "transmission_premium": (
        "make_key string, model string, year_count bigint, manual_sales bigint, automatic_sales bigint, "
        "premium double"
    ),
    "unmapped_models": (
        "make_key string, model_key string, listing_count bigint, site_count bigint, last_end_date date, "
        "example_id bigint, example_model string, rank_in_make int"
    ),
    "validate_listing_changes": "change_id bigint, valid boolean, violation string",
    "vehicle_history": (
        "id bigint, make_key string, vin_key string, appearance int, previous_id bigint, days_between int, "
        "price_change bigint, changed_site boolean, rollback boolean"
    ),
    "vehicle_identity_groups": "id bigint, group_id bigint, group_size bigint, site_count bigint",
}
