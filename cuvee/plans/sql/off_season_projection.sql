-- uses: typed exports

, base AS (
  SELECT ship_to_state_code AS state, coarse_bucket AS bucket, CAST(shipping_total * 100 AS BIGINT) AS cents,
         month(paid_at) IN (6, 7, 8, 9) AS in_months
  FROM flags WHERE is_shipped AND is_case AND shipping_total > 1.50
    AND paid_at >= TIMESTAMP '2025-06-01' AND paid_at < TIMESTAMP '2026-06-01'
),
gate AS (SELECT count(*) FILTER (WHERE in_months) >= 30 AS season_matched FROM base),
used AS (SELECT b.*, g.season_matched FROM base b, gate g WHERE b.in_months OR NOT g.season_matched),
t AS (
  SELECT 'state' AS tier, state, bucket, median(cents) AS m, count(*) AS n, any_value(season_matched) AS sm
  FROM used GROUP BY state, bucket HAVING count(*) >= 5
  UNION ALL SELECT 'bucket', NULL, bucket, median(cents), count(*), any_value(season_matched) FROM used GROUP BY bucket
  UNION ALL SELECT 'national', NULL, NULL, median(cents), count(*), any_value(season_matched) FROM used HAVING count(*) > 0
),
rates AS (SELECT tier, state, bucket, CAST(m / 100.0 AS DECIMAL(18,3)) AS median_rate FROM t),
promos AS (SELECT * FROM flags WHERE got_promo AND paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-09-01'),
priced AS (
  SELECT p.order_id, p.ship_to_state_code AS state, p.coarse_bucket, p.shipping_total,
         coalesce(s.median_rate, b.median_rate, n.median_rate) AS would_have_charged
  FROM promos p
  LEFT JOIN rates s ON s.tier = 'state' AND s.state = p.ship_to_state_code AND s.bucket = p.coarse_bucket
  LEFT JOIN rates b ON b.tier = 'bucket' AND b.bucket = p.coarse_bucket
  LEFT JOIN rates n ON n.tier = 'national'
)
, pw AS (SELECT would_have_charged, shipping_total,
                CAST(greatest(would_have_charged - shipping_total, 0) AS DECIMAL(18,3)) AS forgone FROM priced)
, fs AS (SELECT count(*) AS promo_orders, CAST(coalesce(sum(would_have_charged), 0) AS DECIMAL(18,3)) AS counterfactual_total,
       CAST(coalesce(sum(shipping_total), 0) AS DECIMAL(18,2)) AS collected_total,
       CAST(coalesce(sum(forgone), 0) AS DECIMAL(18,3)) AS forgone_total,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(coalesce(sum(forgone), 0) AS DOUBLE) / count(*) END AS forgone_mean
FROM pw)

, s_ AS (
  SELECT *, paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-09-01' AS now_,
            paid_at >= TIMESTAMP '2025-06-01' AND paid_at < TIMESTAMP '2025-09-01' AS ly_
  FROM flags WHERE is_shipped
),
a AS (
  SELECT CAST(coalesce(sum(wine_rev) FILTER (WHERE now_ AND is_case), 0) AS DOUBLE) AS case_rev_now,
         CAST(coalesce(sum(wine_rev) FILTER (WHERE ly_ AND is_case), 0) AS DOUBLE) AS case_rev_ly,
         CAST(coalesce(sum(wine_rev) FILTER (WHERE now_ AND NOT is_case), 0) AS DOUBLE) AS ctrl_rev_now,
         CAST(coalesce(sum(wine_rev) FILTER (WHERE ly_ AND NOT is_case), 0) AS DOUBLE) AS ctrl_rev_ly,
         count(*) FILTER (WHERE now_ AND is_case) AS case_orders_now, count(*) FILTER (WHERE ly_ AND is_case) AS case_orders_ly,
         count(*) FILTER (WHERE now_ AND NOT is_case) AS ctrl_now, count(*) FILTER (WHERE ly_ AND NOT is_case) AS ctrl_ly,
         sum(bottles) FILTER (WHERE now_ AND is_case) AS b_now, sum(bottles) FILTER (WHERE ly_ AND is_case) AS b_ly
  FROM s_
)
, dd AS (SELECT case_rev_now, case_rev_ly, ctrl_rev_now, ctrl_rev_ly, ctrl_rev_now / nullif(ctrl_rev_ly, 0) AS ctrl_growth,
       case_rev_ly * (ctrl_rev_now / nullif(ctrl_rev_ly, 0)) AS counterfactual_case_rev,
       case_rev_now - case_rev_ly * (ctrl_rev_now / nullif(ctrl_rev_ly, 0)) AS incremental_rev,
       case_orders_now, case_orders_ly, CAST(ctrl_now AS DOUBLE) / nullif(ctrl_ly, 0) AS ctrl_order_growth,
       case_orders_now - case_orders_ly * (CAST(ctrl_now AS DOUBLE) / nullif(ctrl_ly, 0)) AS incremental_orders,
       coalesce(case_rev_now / nullif(case_orders_now, 0), 0) AS case_aov_now,
       coalesce(case_rev_ly / nullif(case_orders_ly, 0), 0) AS case_aov_ly,
       coalesce(CAST(b_now AS DOUBLE) / nullif(case_orders_now, 0), 0) AS case_bottles_now,
       coalesce(CAST(b_ly AS DOUBLE) / nullif(case_orders_ly, 0), 0) AS case_bottles_ly
FROM a)
, nat AS (SELECT CAST(m / 100.0 AS DECIMAL(18,3)) AS med FROM t WHERE tier = 'national'),
seas AS (SELECT * FROM (VALUES ('air'), ('ground')) v(season)),
cases AS (SELECT CASE WHEN in_months THEN 'air' ELSE 'ground' END AS season, cents FROM base),
agg AS (
  SELECT seas.season, CAST(median(c.cents) / 100.0 AS DECIMAL(18,3)) AS med, avg(c.cents) / 100.0 AS mean, count(c.cents) AS n
  FROM seas LEFT JOIN cases c USING (season) GROUP BY seas.season
),
filled AS (SELECT a.season, CASE WHEN a.n = 0 THEN (SELECT med FROM nat) ELSE a.med END AS median, a.mean, a.n FROM agg a)
, premium AS (SELECT CAST((SELECT median FROM filled WHERE season = 'air') - (SELECT median FROM filled WHERE season = 'ground') AS DECIMAL(18,3)) AS premium WHERE (SELECT count(*) FROM base) > 0)
, x AS (
  SELECT fs.promo_orders, fs.forgone_mean AS mean_forgone, CAST((SELECT premium FROM premium) AS DOUBLE) AS premium,
         CAST(fs.forgone_total AS DOUBLE) AS forgone_total, dd.incremental_rev
  FROM fs, dd WHERE fs.promo_orders > 0
)
SELECT mean_forgone, premium, mean_forgone - premium AS projected_subsidy,
       CASE WHEN mean_forgone <> 0 THEN 100.0 * (1 - (mean_forgone - premium) / mean_forgone) END AS pct_cheaper,
       30.0 * promo_orders / 92 AS run_rate, 30.0 * promo_orders / 92 * mean_forgone AS monthly_now,
       30.0 * promo_orders / 92 * (mean_forgone - premium) AS monthly_projected,
       30.0 * promo_orders / 92 * premium AS monthly_saving,
       forgone_total / 0.70 / greatest(incremental_rev, 1) AS required_lift
FROM x
