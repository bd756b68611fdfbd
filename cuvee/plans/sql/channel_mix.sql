-- uses: typed exports

, t AS (SELECT *, CAST(paid_at - INTERVAL 7 HOUR AS DATE) AS d FROM orders_t WHERE payment_status = 'Paid' AND paid_at IS NOT NULL)
SELECT channel, count(*) AS orders, (SELECT count(*) FROM t) AS paid_orders,
       (SELECT count(*) FROM t WHERE channel IN ('Web', 'Inbound')) AS self_serve_orders,
       (SELECT min(d) FROM t) AS first_local_date, (SELECT max(d) FROM t) AS last_local_date
FROM t GROUP BY channel
