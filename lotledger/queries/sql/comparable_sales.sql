SELECT own.id, count(other.price) AS comparable_count, avg(other.price) AS mean_price,
       min(other.price) AS min_price, max(other.price) AS max_price, own.sale_price / avg(other.price) AS price_ratio
FROM modelled AS own
LEFT JOIN modelled AS other
  ON own.make_key = other.make_key AND own.model = other.model AND abs(own.year - other.year) <= 2
 AND own.auction_end_date - other.auction_end_date BETWEEN 1 AND 365
GROUP BY own.id, own.sale_price
