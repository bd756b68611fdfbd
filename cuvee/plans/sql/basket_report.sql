-- uses: typed exports
, win AS (
  SELECT * FROM lines_c
  WHERE payment_status = 'Paid' AND paid_at >= TIMESTAMP '2026-08-14 07:00:00' AND paid_at < TIMESTAMP '2026-09-01 07:00:00'
),
wine AS (SELECT * FROM win WHERE is_wine),
magnums AS (SELECT * FROM win WHERE is_wine AND is_magnum),
hits AS (SELECT count(*) AS n FROM magnums WHERE effective_vintage = '2014'),
featured AS (SELECT m.*, h.n = 0 AS fallback FROM magnums m, hits h WHERE m.effective_vintage = '2014' OR h.n = 0),
f_orders AS (SELECT order_id, CAST(sum(quantity) AS BIGINT) AS featured_units FROM featured GROUP BY order_id)
, attach AS (
  SELECT * FROM wine WHERE order_id IN (SELECT order_id FROM f_orders) AND sku NOT IN (SELECT sku FROM featured)
),
a AS (
  SELECT CAST(coalesce(sum(price_total), 0) AS DECIMAL(18,2)) AS attach_revenue,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS attach_bottles, count(DISTINCT order_id) AS orders_with_attach
  FROM attach
),
f AS (SELECT count(*) AS featured_orders FROM f_orders),
t AS (SELECT CAST(coalesce(sum(price_total), 0) AS DECIMAL(18,2)) AS total_wine_in_orders FROM wine
      WHERE order_id IN (SELECT order_id FROM f_orders))
, per AS (
  SELECT f.order_id, f.featured_units, coalesce(m.units, 0) AS magnum_units
  FROM f_orders f LEFT JOIN (SELECT order_id, sum(quantity) AS units FROM magnums GROUP BY order_id) m USING (order_id)
),
sel AS (
  SELECT CASE WHEN bool_or(fallback) THEN 'all magnums' ELSE '2014 magnums' END AS label,
         list_sort(list(DISTINCT sku)) AS skus, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT order_id) AS orders, CAST(sum(price_total) AS DECIMAL(18,2)) AS revenue
  FROM featured HAVING count(*) > 0
),
depth AS (
  SELECT coalesce(100.0 * count(*) FILTER (WHERE featured_units >= 3) / nullif(count(*), 0), 0) AS pct_3plus_featured,
         coalesce(100.0 * count(*) FILTER (WHERE magnum_units >= 3) / nullif(count(*), 0), 0) AS pct_3plus_any
  FROM per
)
SELECT DATE '2026-08-14' AS window_start, DATE '2026-09-01' AS window_end,
       (SELECT label FROM sel) AS featured_label, (SELECT skus FROM sel) AS featured_skus,
       (SELECT units FROM sel) AS featured_units, (SELECT orders FROM sel) AS featured_orders,
       (SELECT revenue FROM sel) AS featured_revenue, attach_revenue, attach_bottles, orders_with_attach,
       total_wine_in_orders, (SELECT CAST(pct_3plus_featured AS DOUBLE) FROM depth) AS pct_3plus_featured,
       (SELECT CAST(pct_3plus_any AS DOUBLE) FROM depth) AS pct_3plus_any
FROM a, t
