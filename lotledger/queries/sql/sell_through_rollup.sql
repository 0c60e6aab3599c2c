SELECT grouping(source_site, make_key, end_year)::INTEGER AS grouping_level, source_site, make_key, end_year,
       count(*) AS listing_count, count(*) FILTER (sold) AS sold_count, sold_count / listing_count AS sell_through,
       sum(if(sold, sale_price, 0))::BIGINT AS turnover
FROM (SELECT *, year(auction_end_date)::INTEGER AS end_year FROM folded)
GROUP BY CUBE (source_site, make_key, end_year)
