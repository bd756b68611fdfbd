-- uses: typed exports

, shipped AS (
  SELECT order_id, ship_to_state_code AS state FROM orders_t
  WHERE payment_status = 'Paid' AND paid_at IS NOT NULL AND channel IN ('Web', 'Inbound')
    AND regexp_replace(ship_to_state_code, '\s', '', 'g') <> ''
),
zoned AS (SELECT s.order_id, s.state, z.utc_offset, z.zone FROM shipped s LEFT JOIN state_zones z ON upper(s.state) = z.state)
SELECT * FROM zoned
