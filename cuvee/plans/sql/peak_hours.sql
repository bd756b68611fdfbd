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
grid AS (SELECT DISTINCT segment, h AS hr FROM seg, range(24) t(h)),
cnt AS (SELECT g.segment, g.hr, count(s.hr) AS orders FROM grid g LEFT JOIN seg s USING (segment, hr) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY orders DESC, hr) AS r FROM cnt)
SELECT segment, CAST(r AS INTEGER) AS rank, CAST(hr AS INTEGER) AS hour, orders FROM ranked WHERE r <= 4
