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
)
SELECT tier, state, bucket, CAST(m / 100.0 AS DECIMAL(18,3)) AS median_rate, CAST(n AS BIGINT) AS n, sm AS season_matched FROM t
