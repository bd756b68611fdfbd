-- uses: typed exports

, base AS (
  SELECT ship_to_state_code AS state, coarse_bucket AS bucket, CAST(shipping_total * 100 AS BIGINT) AS cents,
         month(paid_at) IN (6, 7, 8, 9) AS in_months
  FROM flags WHERE is_shipped AND is_case AND shipping_total > 1.50
    AND paid_at >= TIMESTAMP '2025-06-01' AND paid_at < TIMESTAMP '2026-06-01'
),
gate AS (SELECT count(*) FILTER (WHERE in_months) >= 30 AS season_matched FROM base),
used AS (SELECT b.*, g.season_matched FROM base b, gate g WHERE b.in_months OR NOT g.season_matched),
t AS (
  SELECT 'state' AS tier, state, bucket, median(cents) AS m, count(*) AS n, any_value(season_matched) AS sm
  FROM used GROUP BY state, bucket HAVING count(*) >= 5
  UNION ALL SELECT 'bucket', NULL, bucket, median(cents), count(*), any_value(season_matched) FROM used GROUP BY bucket
  UNION ALL SELECT 'national', NULL, NULL, median(cents), count(*), any_value(season_matched) FROM used HAVING count(*) > 0
),
rates AS (SELECT tier, state, bucket, CAST(m / 100.0 AS DECIMAL(18,3)) AS median_rate FROM t),
promos AS (SELECT * FROM flags WHERE got_promo AND paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-09-01'),
priced AS (
  SELECT p.order_id, p.ship_to_state_code AS state, p.coarse_bucket, p.shipping_total,
         coalesce(s.median_rate, b.median_rate, n.median_rate) AS would_have_charged
  FROM promos p
  LEFT JOIN rates s ON s.tier = 'state' AND s.state = p.ship_to_state_code AND s.bucket = p.coarse_bucket
  LEFT JOIN rates b ON b.tier = 'bucket' AND b.bucket = p.coarse_bucket
  LEFT JOIN rates n ON n.tier = 'national'
)
, pw AS (SELECT would_have_charged, shipping_total,
                CAST(greatest(would_have_charged - shipping_total, 0) AS DECIMAL(18,3)) AS forgone FROM priced)
SELECT count(*) AS promo_orders, CAST(coalesce(sum(would_have_charged), 0) AS DECIMAL(18,3)) AS counterfactual_total,
       CAST(coalesce(sum(shipping_total), 0) AS DECIMAL(18,2)) AS collected_total,
       CAST(coalesce(sum(forgone), 0) AS DECIMAL(18,3)) AS forgone_total,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(coalesce(sum(forgone), 0) AS DOUBLE) / count(*) END AS forgone_mean
FROM pw
