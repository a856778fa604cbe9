SELECT DISTINCT * FROM minute_prices WHERE isfinite(price) AND price > 0
