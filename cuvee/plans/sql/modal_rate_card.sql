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
)
SELECT tier, season, bucket, state, CAST(shipping_total AS DECIMAL(18,2)) AS rate, CAST(n AS BIGINT) AS n
FROM ranked WHERE r = 1 AND (tier <> 'state' OR n >= 4)
