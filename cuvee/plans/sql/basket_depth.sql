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
, per AS (
  SELECT f.order_id, f.featured_units, coalesce(m.units, 0) AS magnum_units
  FROM f_orders f LEFT JOIN (SELECT order_id, sum(quantity) AS units FROM magnums GROUP BY order_id) m USING (order_id)
)
SELECT count(*) AS featured_orders, count(*) FILTER (WHERE featured_units >= 3) AS orders_3plus_featured,
       coalesce(100.0 * count(*) FILTER (WHERE featured_units >= 3) / nullif(count(*), 0), 0) AS pct_3plus_featured,
       count(*) FILTER (WHERE magnum_units >= 3) AS orders_3plus_any,
       coalesce(100.0 * count(*) FILTER (WHERE magnum_units >= 3) / nullif(count(*), 0), 0) AS pct_3plus_any
FROM per
