-- Typed views of the flat exports shared by the reference queries.
-- Timestamps are naive UTC.  Money is DECIMAL(18,2), rounded half-up.
WITH orders_typed AS (
  SELECT
    coalesce(order_id, '') AS order_id,
    coalesce(order_number, '') AS order_number,
    coalesce(customer_id, '') AS customer_id,
    coalesce(channel, '') AS channel,
    coalesce(payment_status, '') AS payment_status,
    coalesce(fulfillment_status, '') AS fulfillment_status,
    CASE WHEN regexp_full_match(coalesce(paid_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN timezone('UTC', TRY_CAST(paid_at AS TIMESTAMPTZ)) END AS paid_at,
    CAST(CASE WHEN regexp_full_match(coalesce(total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS total,
    CAST(CASE WHEN regexp_full_match(coalesce(sub_total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(sub_total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS sub_total,
    CAST(CASE WHEN regexp_full_match(coalesce(shipping_total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(shipping_total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS shipping_total,
    CAST(CASE WHEN regexp_full_match(coalesce(tax, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(tax, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS tax,
    CAST(CASE WHEN regexp_full_match(coalesce(discount_total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(discount_total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS discount_total,
    coalesce(discount_codes, '') AS discount_codes,
    CASE WHEN regexp_full_match(coalesce(item_qty, ''), '\s*[+-]?[0-9]+\s*') THEN coalesce(TRY_CAST(regexp_replace(item_qty, '^\s+|\s+$', '', 'g') AS BIGINT), 0) ELSE 0 END AS item_qty,
    coalesce(sales_associate, '') AS sales_associate,
    coalesce(sales_associate_id, '') AS sales_associate_id,
    coalesce(ship_to_state_code, '') AS ship_to_state_code,
    coalesce(ship_to_zip_code, '') AS ship_to_zip_code,
    coalesce(club_title, '') AS club_title
  FROM shop_orders
),
lines_typed AS (
  SELECT
    coalesce(order_id, '') AS order_id,
    coalesce(line_item_id, '') AS line_item_id,
    coalesce(sku, '') AS sku,
    coalesce(product_title, '') AS product_title,
    coalesce(type, '') AS type,
    CASE WHEN regexp_full_match(coalesce(quantity, ''), '\s*[+-]?[0-9]+\s*') THEN coalesce(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT), 0) ELSE 0 END AS quantity,
    CAST(CASE WHEN regexp_full_match(coalesce(original_price, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(original_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS original_price,
    CAST(CASE WHEN regexp_full_match(coalesce(price, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS price,
    CAST(CASE WHEN regexp_full_match(coalesce(original_total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(original_total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS original_total,
    CAST(CASE WHEN regexp_full_match(coalesce(price_total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(price_total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS price_total,
    CAST(CASE WHEN regexp_full_match(coalesce(discount_total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(discount_total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS discount_total,
    CAST(CASE WHEN regexp_full_match(coalesce(tax_total, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN coalesce(TRY_CAST(regexp_replace(tax_total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) ELSE 0 END AS DECIMAL(18,2)) AS tax_total,
    coalesce(vintage, '') AS vintage,
    coalesce(format, '') AS format,
    coalesce(channel, '') AS channel,
    coalesce(sales_associate, '') AS sales_associate,
    CASE WHEN regexp_full_match(coalesce(paid_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN timezone('UTC', TRY_CAST(paid_at AS TIMESTAMPTZ)) END AS paid_at,
    coalesce(ship_to_state_code, '') AS ship_to_state_code,
    coalesce(payment_status, '') AS payment_status
  FROM order_lines
),
orders_t AS (SELECT DISTINCT * FROM orders_typed),
lines_t AS (SELECT DISTINCT * FROM lines_typed),
lines_c AS (
  SELECT *,
    NOT (contains(upper(product_title), 'TASTING') OR contains(upper(product_title), 'TASTE')
         OR contains(upper(product_title), 'GIFT CARD') OR contains(upper(product_title), 'MEMBERSHIP')
         OR contains(upper(product_title), 'SHIPPING') OR contains(upper(product_title), 'EVENT')
         OR contains(upper(product_title), 'TICKET') OR contains(upper(product_title), 'MERCH')) AS is_wine,
    (contains(upper(format), '1.5') OR contains(upper(format), 'MAG') OR contains(upper(product_title), 'MAGNUM')
     OR regexp_matches(upper(product_title), '1\.5\s*L')) AS is_magnum,
    coalesce(nullif(regexp_extract(product_title, '(^|[^\p{L}\p{N}])((19|20)[0-9]{2})($|[^\p{L}\p{N}])', 2), ''),
             regexp_replace(vintage, '^\s+|\s+$', '', 'g')) AS effective_vintage
  FROM lines_t
),
wine_by_order AS (
  SELECT order_id, CAST(sum(quantity) AS BIGINT) AS bottles, sum(price_total) AS wine_rev,
         sum(original_total) AS wine_retail
  FROM lines_c WHERE payment_status = 'Paid' AND is_wine GROUP BY order_id
),
facts AS (
  SELECT o.order_id, o.customer_id, o.channel, o.paid_at, o.total, o.shipping_total, o.ship_to_state_code,
         o.discount_codes, coalesce(w.bottles, 0) AS bottles,
         CAST(coalesce(w.wine_rev, 0) AS DECIMAL(18,2)) AS wine_rev,
         CAST(coalesce(w.wine_retail, 0) AS DECIMAL(18,2)) AS wine_retail
  FROM orders_t o LEFT JOIN wine_by_order w USING (order_id)
  WHERE o.payment_status = 'Paid'
),
flags AS (
  SELECT *,
    regexp_replace(ship_to_state_code, '\s', '', 'g') <> '' AS is_shipped,
    bottles >= 12 AS is_case,
    regexp_replace(ship_to_state_code, '\s', '', 'g') <> '' AND bottles >= 12
      AND shipping_total BETWEEN 0.01 AND 1.50 AS got_promo,
    CASE WHEN bottles < 12 THEN '<12' WHEN bottles <= 14 THEN '12-14' WHEN bottles <= 23 THEN '15-23'
         ELSE '24+' END AS coarse_bucket,
    CASE WHEN bottles <= 0 THEN '0' WHEN bottles <= 3 THEN '1-3' WHEN bottles <= 6 THEN '4-6'
         WHEN bottles <= 11 THEN '7-11' WHEN bottles <= 14 THEN '12-14' WHEN bottles <= 23 THEN '15-23'
         ELSE '24+' END AS fine_bucket,
    CASE WHEN month(paid_at) IN (6, 7, 8, 9) THEN 'summer' ELSE 'winter' END AS season,
    CAST(date_trunc('month', paid_at) AS DATE) AS month
  FROM facts
)
