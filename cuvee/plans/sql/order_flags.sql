-- uses: typed exports
SELECT order_id, paid_at, bottles, is_shipped, is_case, got_promo, coarse_bucket, fine_bucket, season, month FROM flags
