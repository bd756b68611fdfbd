-- uses: typed exports
, wines AS (
  SELECT order_id, contains(lower(product_title), 'pinot') AS pinot, contains(lower(product_title), 'chardonnay') AS chardonnay
  FROM lines_c WHERE payment_status = 'Paid' AND is_wine
),
bought AS (
  SELECT f.customer_id, bool_or(w.pinot) AS pinot, bool_or(w.chardonnay) AS chardonnay, bool_and(w.pinot) AS only_pinot
  FROM facts f LEFT JOIN wines w USING (order_id) GROUP BY 1
),
known AS (
  SELECT customer_id FROM bought UNION SELECT customer_id FROM club_members UNION SELECT customer_id FROM audience_map
)
SELECT k.customer_id,
       CASE WHEN m.customer_id IS NOT NULL THEN CASE WHEN chardonnay THEN '2' WHEN only_pinot THEN '1' ELSE '3' END
            WHEN pinot THEN '4' WHEN chardonnay THEN '5' WHEN b.customer_id IS NULL THEN '6' ELSE '7' END AS audience,
       m.customer_id IS NOT NULL AS is_member
FROM known k LEFT JOIN bought b ON b.customer_id = k.customer_id
LEFT JOIN (SELECT DISTINCT customer_id FROM club_members) m ON m.customer_id = k.customer_id
WHERE k.customer_id <> ''
