-- uses: typed exports

, shipped AS (
  SELECT order_id, ship_to_state_code AS state FROM orders_t
  WHERE payment_status = 'Paid' AND paid_at IS NOT NULL AND channel IN ('Web', 'Inbound')
    AND regexp_replace(ship_to_state_code, '\s', '', 'g') <> ''
),
zoned AS (SELECT s.order_id, z.utc_offset FROM shipped s JOIN state_zones z ON upper(s.state) = z.state),
shares AS (SELECT utc_offset, count(*) / (SELECT count(*) FROM zoned) AS share FROM zoned GROUP BY utc_offset),
hours AS (SELECT CAST(h AS INTEGER) AS send_hour FROM range(6, 21) t(h)),
local_ AS (
  SELECT h.send_hour, s.utc_offset, s.share, CAST(((h.send_hour + s.utc_offset + 7) % 24 + 24) % 24 AS INTEGER) AS lh
  FROM hours h LEFT JOIN shares s ON true
)
SELECT send_hour,
       coalesce(100.0 * sum(share) FILTER (WHERE lh >= 8 AND lh < 21), 0.0) AS reach_pct,
       coalesce(100.0 * sum(share) FILTER (WHERE lh >= 8 AND lh < 21), 0.0) > 99.9 AS all_reached,
       CASE WHEN count(utc_offset) = 0 THEN MAP {}::MAP(INTEGER, INTEGER)
            ELSE map_from_entries(list((utc_offset, lh)) FILTER (WHERE utc_offset IS NOT NULL)) END AS local_hours
FROM local_ GROUP BY send_hour
