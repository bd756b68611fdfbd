-- uses: typed exports

, w AS (SELECT * FROM flags WHERE paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-09-01')
SELECT count(*) FILTER (WHERE is_shipped) AS shipped, count(*) FILTER (WHERE is_shipped AND is_case) AS cases,
       100.0 * count(*) FILTER (WHERE is_shipped AND is_case) / greatest(count(*) FILTER (WHERE is_shipped), 1) AS case_rate_pct,
       count(*) FILTER (WHERE got_promo) AS promo_orders,
       100.0 * count(*) FILTER (WHERE got_promo) / greatest(count(*) FILTER (WHERE is_shipped AND is_case), 1) AS promo_rate_pct,
       CAST(coalesce(sum(wine_rev) FILTER (WHERE got_promo), 0) AS DECIMAL(18,2)) AS promo_revenue,
       CAST(coalesce(sum(bottles) FILTER (WHERE got_promo), 0) AS BIGINT) AS promo_bottles
FROM w
