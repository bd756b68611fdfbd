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
, fo AS (
  SELECT f.order_id, f.featured_units, o.channel, o.total, o.discount_codes
  FROM f_orders f LEFT JOIN orders_t o ON o.order_id = f.order_id
)
, codes AS (SELECT CASE WHEN discount_codes = '' THEN '(none)' ELSE discount_codes END AS code, count(*) AS orders
          FROM fo WHERE discount_codes IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY orders DESC, code) AS r FROM codes)
SELECT CAST(r AS INTEGER) AS rank, code, orders FROM ranked WHERE r <= 5
