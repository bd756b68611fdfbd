-- uses: typed exports
SELECT order_id, paid_at,
       coalesce(paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-09-01', false) AS is_current,
       coalesce(paid_at >= TIMESTAMP '2025-06-01' AND paid_at < TIMESTAMP '2025-09-01', false) AS is_prior_year,
       coalesce(paid_at >= TIMESTAMP '2025-06-01' AND paid_at < TIMESTAMP '2026-06-01', false) AS is_baseline
FROM facts
