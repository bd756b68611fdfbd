-- uses: typed exports

, probe AS (SELECT year(paid_at) AS y, shipping_total FROM flags
            WHERE is_shipped AND shipping_total >= 2.00 AND season = 'summer' AND bottles > 0 AND bottles < 12),
yrs AS (SELECT * FROM (VALUES (2025), (2026)) t(year)),
s AS (
  SELECT yrs.year, CAST(median(p.shipping_total) AS DECIMAL(18,3)) AS median, avg(CAST(p.shipping_total AS DOUBLE)) AS mean,
         count(p.shipping_total) AS n
  FROM yrs LEFT JOIN probe p ON p.y = yrs.year GROUP BY yrs.year
),
d AS (
  SELECT CASE WHEN a.median IS NOT NULL AND b.median IS NOT NULL AND a.median <> 0
              THEN 100.0 * CAST(b.median - a.median AS DOUBLE) / CAST(a.median AS DOUBLE) END AS drift_pct
  FROM s a, s b WHERE a.year = 2025 AND b.year = 2026
)
SELECT CAST(year AS INTEGER) AS year, median, mean, n, drift_pct, abs(drift_pct) < 10 AS stable FROM s, d
