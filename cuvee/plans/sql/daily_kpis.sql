-- uses: typed exports
, w_orders AS (
  SELECT order_id, customer_id, channel, CAST(paid_at - INTERVAL 7 HOUR AS DATE) AS local_day FROM orders_t
  WHERE payment_status = 'Paid' AND paid_at >= TIMESTAMP '2026-07-14 07:00:00' AND paid_at < TIMESTAMP '2026-07-25 07:00:00'
),
bundles AS (SELECT DISTINCT key AS sku FROM campaign_goals WHERE dimension = 'sku'),
cl AS (
  SELECT l.order_id, l.line_item_id, o.customer_id, o.channel, l.sku, l.quantity,
         CAST(l.price * l.quantity AS DECIMAL(18,2)) AS revenue, o.local_day
  FROM lines_t l JOIN w_orders o USING (order_id) WHERE l.sku IN (SELECT sku FROM bundles)
)
SELECT CAST(d.day AS DATE) AS day, count(DISTINCT cl.order_id) AS txn,
       CAST(round_even(coalesce(sum(cl.revenue), 0), 0) AS BIGINT) AS rev
FROM range(DATE '2026-07-14', DATE '2026-07-25', INTERVAL 1 DAY) d(day)
LEFT JOIN cl ON cl.local_day = CAST(d.day AS DATE) GROUP BY 1
