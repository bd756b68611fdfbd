-- uses: typed exports

, s AS (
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
  FROM s
)
SELECT case_rev_now, case_rev_ly, ctrl_rev_now, ctrl_rev_ly, ctrl_rev_now / nullif(ctrl_rev_ly, 0) AS ctrl_growth,
       case_rev_ly * (ctrl_rev_now / nullif(ctrl_rev_ly, 0)) AS counterfactual_case_rev,
       case_rev_now - case_rev_ly * (ctrl_rev_now / nullif(ctrl_rev_ly, 0)) AS incremental_rev,
       case_orders_now, case_orders_ly, CAST(ctrl_now AS DOUBLE) / nullif(ctrl_ly, 0) AS ctrl_order_growth,
       case_orders_now - case_orders_ly * (CAST(ctrl_now AS DOUBLE) / nullif(ctrl_ly, 0)) AS incremental_orders,
       coalesce(case_rev_now / nullif(case_orders_now, 0), 0) AS case_aov_now,
       coalesce(case_rev_ly / nullif(case_orders_ly, 0), 0) AS case_aov_ly,
       coalesce(CAST(b_now AS DOUBLE) / nullif(case_orders_now, 0), 0) AS case_bottles_now,
       coalesce(CAST(b_ly AS DOUBLE) / nullif(case_orders_ly, 0), 0) AS case_bottles_ly
FROM a
