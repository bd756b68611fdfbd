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
SELECT count(DISTINCT order_id) AS txn, CAST(round_even(coalesce(sum(revenue), 0), 0) AS BIGINT) AS rev,
       coalesce(CAST(round_even(sum(revenue) / nullif(count(DISTINCT order_id), 0), 2) AS DOUBLE), 0) AS aov,
       CAST(round_even(100.0 * count(DISTINCT CASE WHEN channel IN ('Inbound', 'Web') THEN order_id END)
                       / (SELECT sum(size) FROM audience_sizes), 2) AS DOUBLE) AS cvr
FROM cl
