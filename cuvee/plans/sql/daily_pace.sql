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
, dr AS (SELECT local_day AS day, CAST(round_even(coalesce(sum(revenue), 0), 0) AS BIGINT) AS rev FROM cl GROUP BY local_day),
pace AS (
  SELECT CAST(round(CAST((SELECT max(goal) FROM campaign_goals WHERE dimension = 'kpi' AND key = 'rev') AS DECIMAL(38,6))
                    / nullif((SELECT count(*) FROM campaign_calendar), 0), 0) AS BIGINT) AS pace
),
j AS (SELECT c.day, c.label, c.note, CAST(coalesce(dr.rev, 0) AS BIGINT) AS rev, pace.pace
      FROM campaign_calendar c LEFT JOIN dr ON dr.day = c.day, pace)
SELECT day, label, note, rev, pace,
       CASE WHEN rev >= pace THEN 'at pace' WHEN rev > 0 THEN 'below' ELSE 'no sales' END AS state
FROM j
