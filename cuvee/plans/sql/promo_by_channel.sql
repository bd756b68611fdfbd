-- uses: typed exports

, promos AS (SELECT * FROM flags WHERE got_promo AND paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-09-01')
SELECT channel, count(*) AS orders, CAST(sum(wine_rev) AS DECIMAL(18,2)) AS wine_revenue FROM promos GROUP BY channel
