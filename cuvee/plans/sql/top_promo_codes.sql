-- uses: typed exports

, promos AS (SELECT * FROM flags WHERE got_promo AND paid_at >= TIMESTAMP '2026-06-01' AND paid_at < TIMESTAMP '2026-09-01'),
codes AS (SELECT CASE WHEN discount_codes = '' THEN '(none)' ELSE discount_codes END AS code, count(*) AS orders
          FROM promos GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY orders DESC, code) AS r FROM codes)
SELECT CAST(r AS INTEGER) AS rank, code, orders FROM ranked WHERE r <= 5
