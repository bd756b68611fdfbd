-- uses: typed exports

, ss AS (
  SELECT f.*, hour(paid_at - INTERVAL 7 HOUR) AS hr, isodow(paid_at - INTERVAL 7 HOUR) - 1 AS wd
  FROM facts f WHERE paid_at IS NOT NULL AND channel IN ('Web', 'Inbound')
),
seg AS (
  SELECT 'all days' AS segment, hr FROM ss
  UNION ALL SELECT 'WEB only', hr FROM ss WHERE channel = 'Web'
  UNION ALL SELECT 'INBOUND only', hr FROM ss WHERE channel = 'Inbound'
  UNION ALL SELECT 'last 90d', hr FROM ss WHERE paid_at >= TIMESTAMP '2026-07-03'
  UNION ALL SELECT 'Wednesday', hr FROM ss WHERE wd = 2
  UNION ALL SELECT 'Wednesday WEB', hr FROM ss WHERE wd = 2 AND channel = 'Web'
),
tot AS (SELECT segment, count(*) AS n FROM seg GROUP BY segment),
blocks AS (
  SELECT t.segment, s.h AS window_start, t.n,
         (SELECT count(*) FROM seg x WHERE x.segment = t.segment AND x.hr BETWEEN s.h AND s.h + 2) AS w
  FROM tot t, range(22) s(h)
),
best AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY w DESC, window_start) AS r FROM blocks)
SELECT segment, CAST(window_start AS INTEGER) AS window_start, CAST(window_start + 3 AS INTEGER) AS window_end,
       w AS orders_in_window, 100.0 * w / n AS pct_of_orders
FROM best WHERE r = 1
