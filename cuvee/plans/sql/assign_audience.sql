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
, members AS (SELECT DISTINCT customer_id FROM club_members),
assigned AS (
  SELECT c.customer_id,
         CASE WHEN coalesce(m.audience, '') <> '' THEN m.audience
              WHEN c.customer_id IN (SELECT customer_id FROM members) THEN '3' ELSE '7' END AS audience
  FROM (SELECT DISTINCT customer_id FROM cl) c LEFT JOIN audience_map m USING (customer_id)
)
SELECT * FROM assigned
