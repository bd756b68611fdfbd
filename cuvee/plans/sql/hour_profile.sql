-- uses: typed exports

, ss AS (
  SELECT f.*, hour(paid_at - INTERVAL 7 HOUR) AS hr, isodow(paid_at - INTERVAL 7 HOUR) - 1 AS wd
  FROM facts f WHERE paid_at IS NOT NULL AND channel IN ('Web', 'Inbound')
),
seg AS (
  SELECT 'all days' AS segment, hr, wine_rev FROM ss
  UNION ALL SELECT 'WEB only', hr, wine_rev FROM ss WHERE channel = 'Web'
  UNION ALL SELECT 'INBOUND only', hr, wine_rev FROM ss WHERE channel = 'Inbound'
  UNION ALL SELECT 'last 90d', hr, wine_rev FROM ss WHERE paid_at >= TIMESTAMP '2026-07-03'
  UNION ALL SELECT 'Wednesday', hr, wine_rev FROM ss WHERE wd = 2
  UNION ALL SELECT 'Wednesday WEB', hr, wine_rev FROM ss WHERE wd = 2 AND channel = 'Web'
),
tot AS (SELECT segment, count(*) AS n, sum(wine_rev) AS r FROM seg GROUP BY segment),
grid AS (SELECT segment, h AS hr, n, r FROM tot, range(24) t(h)),
agg AS (SELECT segment, hr, count(*) AS orders, sum(wine_rev) AS revenue FROM seg GROUP BY segment, hr)
SELECT g.segment, CAST(g.hr AS INTEGER) AS hour, coalesce(a.orders, 0) AS orders,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       coalesce(a.orders, 0) / g.n AS order_share,
       CASE WHEN g.r = 0 THEN 0.0 ELSE CAST(coalesce(a.revenue, 0) AS DOUBLE) / CAST(g.r AS DOUBLE) END AS revenue_share
FROM grid g LEFT JOIN agg a ON a.segment = g.segment AND a.hr = g.hr
