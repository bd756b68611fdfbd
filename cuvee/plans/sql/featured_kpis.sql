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
SELECT CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders,
       CAST(sum(price_total) AS DECIMAL(18,2)) AS revenue, list_sort(list(DISTINCT sku)) AS skus,
       coalesce(sum(quantity) / nullif(count(DISTINCT order_id), 0), 0) AS units_per_order,
       coalesce(CAST(sum(price_total) AS DOUBLE) / nullif(sum(quantity), 0), 0) AS avg_price,
       coalesce(100 * (1 - CAST(sum(price_total) AS DOUBLE) / nullif(CAST(sum(original_total) AS DOUBLE), 0)), 0) AS discount_pct
FROM featured HAVING count(*) > 0
