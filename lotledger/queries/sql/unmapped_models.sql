SELECT make_key, model_key, count(*) AS listing_count, count(DISTINCT source_site) AS site_count,
       max(auction_end_date) AS last_end_date, min(id) AS example_id, arg_min(model_raw, id) AS example_model,
       (rank() OVER (PARTITION BY make_key ORDER BY count(*) DESC))::INTEGER AS rank_in_make
FROM folded
ANTI JOIN winners USING (id)
WHERE model_key != ''
GROUP BY make_key, model_key
