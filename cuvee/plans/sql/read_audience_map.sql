SELECT coalesce(m.customer_id, c.customer_id) AS customer_id, coalesce(m.audience, '') AS audience,
       c.customer_id IS NOT NULL AS is_member
FROM (SELECT customer_id, audience FROM audience_map) m
FULL OUTER JOIN (SELECT DISTINCT customer_id FROM club_members) c USING (customer_id)
