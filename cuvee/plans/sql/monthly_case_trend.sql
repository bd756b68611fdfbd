-- uses: typed exports

SELECT month, count(*) AS orders, CAST(sum(wine_rev) AS DECIMAL(18,2)) AS wine_revenue,
       CAST(sum(shipping_total) AS DECIMAL(18,2)) AS shipping_collected, avg(CAST(shipping_total AS DOUBLE)) AS avg_shipping,
       CAST(sum(bottles) AS BIGINT) AS bottles, month >= DATE '2026-06-01' AS active
FROM flags WHERE is_shipped AND is_case AND paid_at >= TIMESTAMP '2025-04-01' GROUP BY month
