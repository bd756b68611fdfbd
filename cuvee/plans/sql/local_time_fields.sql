-- uses: typed exports
SELECT order_id, channel, CAST(hour(paid_at - INTERVAL 7 HOUR) AS INTEGER) AS local_hour,
       CAST(isodow(paid_at - INTERVAL 7 HOUR) - 1 AS INTEGER) AS local_weekday,
       CAST(paid_at - INTERVAL 7 HOUR AS DATE) AS local_date, CAST(date_trunc('month', paid_at) AS DATE) AS utc_month
FROM orders_t WHERE payment_status = 'Paid' AND paid_at IS NOT NULL
