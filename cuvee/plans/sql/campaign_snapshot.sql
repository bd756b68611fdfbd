-- uses: typed exports
, w_orders AS (
  SELECT order_id, customer_id, channel, CAST(paid_at - INTERVAL 7 HOUR AS DATE) AS local_day FROM orders_t
  WHERE payment_status = 'Paid' AND paid_at >= TIMESTAMP '2026-07-14 07:00:00' AND paid_at < TIMESTAMP '2026-07-25 07:00:00'
),
bundles AS (SELECT DISTINCT key AS sku FROM campaign_goals WHERE dimension = 'sku'),
cl AS (
  SELECT l.order_id, l.line_item_id, o.customer_id, o.channel, l.sku, l.quantity,
         CAST(l.price * l.quantity AS DECIMAL(18,2)) AS revenue, o.local_day
  FROM lines_t l JOIN w_orders o USING (order_id) WHERE l.sku IN (SELECT sku FROM bundles)
)
, members AS (SELECT DISTINCT customer_id FROM club_members),
assigned AS (
  SELECT c.customer_id,
         CASE WHEN coalesce(m.audience, '') <> '' THEN m.audience
              WHEN c.customer_id IN (SELECT customer_id FROM members) THEN '3' ELSE '7' END AS audience
  FROM (SELECT DISTINCT customer_id FROM cl) c LEFT JOIN audience_map m USING (customer_id)
)
, agg AS (
  SELECT a.audience, count(DISTINCT cl.order_id) AS txn, sum(cl.revenue) AS rev
  FROM cl JOIN assigned a USING (customer_id) WHERE cl.channel IN ('Inbound', 'Web') GROUP BY a.audience
)
, recip AS (
  SELECT CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS recip FROM lines_t l JOIN w_orders o USING (order_id)
  WHERE l.type = 'Tasting'
)
, tot AS (SELECT count(DISTINCT order_id) AS txn, CAST(round_even(coalesce(sum(revenue), 0), 0) AS BIGINT) AS rev,
       coalesce(CAST(round_even(sum(revenue) / nullif(count(DISTINCT order_id), 0), 2) AS DOUBLE), 0) AS aov,
       CAST(round_even(100.0 * count(DISTINCT CASE WHEN channel IN ('Inbound', 'Web') THEN order_id END)
                       / (SELECT sum(size) FROM audience_sizes), 2) AS DOUBLE) AS cvr
FROM cl)
, aud AS (SELECT s.audience, s.size, coalesce(agg.txn, 0) AS txn, CAST(round_even(coalesce(agg.rev, 0), 0) AS BIGINT) AS rev,
       coalesce(CAST(round_even(agg.rev / nullif(agg.txn, 0), 2) AS DOUBLE), 0) AS aov,
       CAST(round_even(100.0 * coalesce(agg.txn, 0) / nullif(s.size, 0), 2) AS DOUBLE) AS cvr
FROM audience_sizes s LEFT JOIN agg USING (audience))
, skus AS (SELECT b.sku, CAST(coalesce(sum(cl.quantity), 0) AS BIGINT) AS units,
       CAST(round_even(coalesce(sum(cl.revenue), 0), 0) AS BIGINT) AS rev
FROM bundles b LEFT JOIN cl USING (sku) GROUP BY b.sku)
, chan AS (SELECT c.channel, count(DISTINCT cl.order_id) AS txn, CAST(round_even(coalesce(sum(cl.revenue), 0), 0) AS BIGINT) AS rev
FROM (VALUES ('Inbound'), ('Web'), ('POS')) c(channel) LEFT JOIN cl USING (channel) GROUP BY c.channel)
, pos AS (SELECT count(DISTINCT order_id) AS txn, CAST(round_even(coalesce(sum(revenue), 0), 0) AS BIGINT) AS rev,
       coalesce(CAST(round_even(sum(revenue) / nullif(count(DISTINCT order_id), 0), 2) AS DOUBLE), 0) AS aov,
       (SELECT recip FROM recip) AS recip,
       CAST(round_even(100.0 * count(DISTINCT order_id) / nullif((SELECT recip FROM recip), 0), 2) AS DOUBLE) AS cvr
FROM cl WHERE channel = 'POS')
, daily AS (SELECT CAST(d.day AS DATE) AS day, count(DISTINCT cl.order_id) AS txn,
       CAST(round_even(coalesce(sum(cl.revenue), 0), 0) AS BIGINT) AS rev
FROM range(DATE '2026-07-14', DATE '2026-07-25', INTERVAL 1 DAY) d(day)
LEFT JOIN cl ON cl.local_day = CAST(d.day AS DATE) GROUP BY 1)
SELECT 'audiences' AS section, audience AS key, CAST(txn AS BIGINT) AS txn, CAST(rev AS BIGINT) AS rev,
       CAST(aov AS DOUBLE) AS aov, CAST(cvr AS DOUBLE) AS cvr, CAST(NULL AS BIGINT) AS units, CAST(NULL AS BIGINT) AS recip
FROM aud
UNION ALL SELECT 'audiences', 'POS', txn, rev, aov, cvr, NULL, recip FROM pos
UNION ALL SELECT 'sku', sku, NULL, rev, NULL, NULL, units, NULL FROM skus
UNION ALL SELECT 'channel', channel, txn, rev, NULL, NULL, NULL, NULL FROM chan
UNION ALL SELECT 'daily', strftime(day, '%Y-%m-%d'), txn, rev, NULL, NULL, NULL, NULL FROM daily
UNION ALL SELECT 'totals', '', txn, rev, aov, cvr, NULL, NULL FROM tot
