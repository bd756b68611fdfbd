-- uses: typed exports

, full_ AS (SELECT season, fine_bucket AS bucket, ship_to_state_code AS state, shipping_total FROM flags
           WHERE is_shipped AND shipping_total >= 2.00),
tiers AS (
  SELECT 'state' AS tier, season, bucket, state, shipping_total FROM full_
  UNION ALL SELECT 'bucket', season, bucket, NULL, shipping_total FROM full_
  UNION ALL SELECT 'season', season, NULL, NULL, shipping_total FROM full_
  UNION ALL SELECT 'overall', NULL, NULL, NULL, shipping_total FROM full_
),
counts AS (SELECT tier, season, bucket, state, shipping_total, count(*) AS c FROM tiers GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tier, season, bucket, state ORDER BY c DESC, shipping_total) AS r,
         sum(c) OVER (PARTITION BY tier, season, bucket, state) AS n
  FROM counts
),
card AS (
  SELECT tier, season, bucket, state, CAST(shipping_total AS DECIMAL(18,2)) AS rate, CAST(n AS BIGINT) AS n
  FROM ranked WHERE r = 1 AND (tier <> 'state' OR n >= 4)
),
periods AS (
  SELECT CASE WHEN paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-08-16' THEN 'current' ELSE 'prior' END AS period, *
  FROM flags WHERE is_shipped AND ((paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-08-16')
                                   OR (paid_at >= TIMESTAMP '2025-06-01' AND paid_at < TIMESTAMP '2025-08-16'))
),
priced AS (
  SELECT p.*, coalesce(a.rate, b.rate, c.rate, d.rate) AS expected
  FROM periods p
  LEFT JOIN card a ON a.tier = 'state' AND a.season = p.season AND a.bucket = p.fine_bucket AND a.state = p.ship_to_state_code
  LEFT JOIN card b ON b.tier = 'bucket' AND b.season = p.season AND b.bucket = p.fine_bucket
  LEFT JOIN card c ON c.tier = 'season' AND c.season = p.season
  LEFT JOIN card d ON d.tier = 'overall'
),
bands AS (
  SELECT period, order_id, channel, season, fine_bucket, ship_to_state_code AS state, bottles, wine_rev, shipping_total,
         expected, CAST(greatest(expected - shipping_total, 0) AS DECIMAL(18,2)) AS subsidy,
         CASE WHEN shipping_total <= 0.005 THEN 'free ($0)' WHEN shipping_total <= 1.50 THEN '$1 promo'
              WHEN greatest(expected - shipping_total, 0) > 0.50 THEN 'partial discount' ELSE 'full freight' END AS band
  FROM priced
)
SELECT * FROM bands
