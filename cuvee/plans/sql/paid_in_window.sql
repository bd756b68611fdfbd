-- uses: typed exports
SELECT order_id, customer_id, channel, paid_at, total, CAST(paid_at - INTERVAL 7 HOUR AS DATE) AS local_day
FROM orders_t
WHERE payment_status = 'Paid' AND paid_at >= TIMESTAMP '2026-07-14 07:00:00' AND paid_at < TIMESTAMP '2026-07-25 07:00:00'
  AND channel IN ('Web', 'Inbound')
