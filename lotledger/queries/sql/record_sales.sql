SELECT make_key,
       (row_number() OVER (PARTITION BY make_key ORDER BY price DESC, auction_end_date, id))::INTEGER AS sale_rank,
       id, source_site, source_listing_id, model_raw, year, sale_price, auction_end_date
FROM folded
WHERE price IS NOT NULL
QUALIFY sale_rank <= 10
