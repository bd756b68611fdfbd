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
, g AS (
  SELECT sku, product_title, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price_total) AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT order_id) AS orders
  FROM wine GROUP BY sku, product_title
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku, product_title) AS INTEGER) AS rank, sku, product_title,
       units, revenue, orders, CAST(greatest((SELECT count(*) FROM g) - 15, 0) AS BIGINT) AS remaining
FROM g QUALIFY rank <= 15
