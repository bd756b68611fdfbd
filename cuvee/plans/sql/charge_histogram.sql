WITH p AS (
  SELECT page_id, fetched_at, CAST(body AS JSON) AS j FROM api_pages WHERE status_code = 200 AND json_valid(body)
),
keyed AS (SELECT page_id, j, unnest(json_keys(j)) AS k, generate_subscripts(json_keys(j), 1) AS i FROM p),
first_array AS (
  SELECT page_id, arg_min(k, i) AS k FROM keyed
  WHERE json_type(json_extract(j, '$."' || replace(k, '"', '\"') || '"')) = 'ARRAY' GROUP BY page_id
),
lists AS (
  SELECT p.page_id, p.fetched_at,
         CASE WHEN json_type(p.j, '$.orders') = 'ARRAY' AND json_array_length(p.j, '$.orders') > 0 THEN json_extract(p.j, '$.orders')
              ELSE json_extract(p.j, '$."' || replace(f.k, '"', '\"') || '"') END AS arr
  FROM p LEFT JOIN first_array f USING (page_id)
),
docs AS (
  SELECT page_id, fetched_at, unnest(CAST(arr AS JSON[])) AS doc, generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS position
  FROM lists WHERE arr IS NOT NULL
),
objs AS (
  SELECT *, CASE WHEN json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(doc, '$.id') END AS order_id
  FROM docs WHERE json_type(doc) = 'OBJECT'
),
latest AS (
  SELECT * FROM objs WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
),
code_src AS (
  SELECT *, CASE
    WHEN json_type(doc, '$.promotions') IS NOT NULL AND json_type(doc, '$.promotions') <> 'NULL'
         AND NOT (json_type(doc, '$.promotions') = 'VARCHAR' AND json_extract_string(doc, '$.promotions') = '')
         AND NOT (json_type(doc, '$.promotions') = 'ARRAY' AND json_array_length(doc, '$.promotions') = 0)
      THEN json_extract(doc, '$.promotions')
    WHEN json_type(doc, '$.discountCodes') IS NOT NULL AND json_type(doc, '$.discountCodes') <> 'NULL'
         AND NOT (json_type(doc, '$.discountCodes') = 'VARCHAR' AND json_extract_string(doc, '$.discountCodes') = '')
         AND NOT (json_type(doc, '$.discountCodes') = 'ARRAY' AND json_array_length(doc, '$.discountCodes') = 0)
      THEN json_extract(doc, '$.discountCodes') END AS codes
  FROM latest
),
addr AS (
  SELECT *, CASE
    WHEN json_type(doc, '$.shipTo') = 'OBJECT' AND len(json_keys(doc, '$.shipTo')) > 0 THEN json_extract(doc, '$.shipTo')
    WHEN json_type(doc, '$.shippingAddress') = 'OBJECT' AND len(json_keys(doc, '$.shippingAddress')) > 0
      THEN json_extract(doc, '$.shippingAddress') END AS a
  FROM code_src
),
labels AS (
SELECT order_id, doc,
  CASE json_type(doc, '$.salesAssociate')
    WHEN 'OBJECT' THEN trim(coalesce(json_extract_string(doc, '$.salesAssociate.firstName'), '') || ' '
                            || coalesce(json_extract_string(doc, '$.salesAssociate.lastName'), ''))
    WHEN 'VARCHAR' THEN json_extract_string(doc, '$.salesAssociate') ELSE '' END AS sales_associate,
  CASE WHEN json_type(doc, '$.salesAssociate') = 'OBJECT'
       THEN coalesce(json_extract_string(doc, '$.salesAssociate.id'), '') ELSE '' END AS sales_associate_id,
  CASE WHEN codes IS NULL THEN ''
       WHEN json_type(codes) = 'ARRAY' THEN array_to_string(list_transform(CAST(codes AS JSON[]), lambda e:
         CASE WHEN json_type(e) = 'OBJECT' THEN coalesce(nullif(json_extract_string(e, '$.title'), ''),
                                                        nullif(json_extract_string(e, '$.code'), ''), '')
              WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') ELSE CAST(e AS VARCHAR) END), '|')
       WHEN json_type(codes) = 'VARCHAR' THEN json_extract_string(codes, '$') ELSE CAST(codes AS VARCHAR) END AS discount_codes,
  coalesce(json_extract_string(a, '$.stateCode'), json_extract_string(a, '$.state'), '') AS ship_to_state_code,
  coalesce(json_extract_string(a, '$.zipCode'), json_extract_string(a, '$.zip'), '') AS ship_to_zip_code
FROM addr
)
, flat AS (
SELECT order_id,
  coalesce(CASE WHEN json_type(doc, '$.orderNumber') IS NOT NULL AND json_type(doc, '$.orderNumber') <> 'NULL' THEN json_extract_string(doc, '$.orderNumber') END, '') AS order_number,
  coalesce(CASE WHEN json_type(doc, '$.customerId') IS NOT NULL AND json_type(doc, '$.customerId') <> 'NULL' THEN json_extract_string(doc, '$.customerId') END, CASE WHEN json_type(doc, '$.customer.id') IS NOT NULL AND json_type(doc, '$.customer.id') <> 'NULL' THEN json_extract_string(doc, '$.customer.id') END, '') AS customer_id,
  coalesce(CASE WHEN json_type(doc, '$.channel') IS NOT NULL AND json_type(doc, '$.channel') <> 'NULL' THEN json_extract_string(doc, '$.channel') END, '') AS channel,
  coalesce(CASE WHEN json_type(doc, '$.paymentStatus') IS NOT NULL AND json_type(doc, '$.paymentStatus') <> 'NULL' THEN json_extract_string(doc, '$.paymentStatus') END, '') AS payment_status,
  coalesce(CASE WHEN json_type(doc, '$.fulfillmentStatus') IS NOT NULL AND json_type(doc, '$.fulfillmentStatus') <> 'NULL' THEN json_extract_string(doc, '$.fulfillmentStatus') END, '') AS fulfillment_status,
  CASE WHEN json_type(doc, '$.orderPaidDate') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.orderPaidDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
       THEN timezone('UTC', TRY_CAST(json_extract_string(doc, '$.orderPaidDate') AS TIMESTAMPTZ)) END AS paid_at,
  coalesce(CASE WHEN json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.total') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.totalAfterTip') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.totalAfterTip') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.totals.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.totals.total') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS total,
  coalesce(CASE WHEN json_type(doc, '$.subTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.subTotal') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.totals.subTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.totals.subTotal') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS sub_total,
  coalesce(CASE WHEN json_type(doc, '$.shipTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.shipTotal') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.shippingTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.shippingTotal') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.totals.shipTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.totals.shipTotal') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.totals.shipping') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.totals.shipping') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS shipping_total,
  coalesce(CASE WHEN json_type(doc, '$.taxTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.taxTotal') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.tax') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.totals.tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.totals.tax') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS tax,
  coalesce(CASE WHEN json_type(doc, '$.discountTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.discountTotal') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CASE WHEN json_type(doc, '$.totals.discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(CAST(json_extract_string(doc, '$.totals.discount') AS DECIMAL(38,6)) / 100, 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS discount_total,
  '' AS discount_pct, discount_codes,
  CAST(coalesce((SELECT sum(CASE WHEN json_type(i, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(i, '$.quantity') AS BIGINT) ELSE 0 END)
                 FROM (SELECT unnest(CAST(json_extract(doc, '$.items') AS JSON[])) AS i) WHERE json_type(doc, '$.items') = 'ARRAY'), 0) AS BIGINT) AS item_qty,
  sales_associate, sales_associate_id, ship_to_state_code, ship_to_zip_code,
  coalesce(CASE WHEN json_type(doc, '$.clubTitle') IS NOT NULL AND json_type(doc, '$.clubTitle') <> 'NULL' THEN json_extract_string(doc, '$.clubTitle') END, '') AS club_title
FROM labels
)
, edges AS (SELECT * FROM (VALUES (1, 0.000, 0.001), (2, 0.001, 1.500), (3, 1.500, 25.000), (4, 25.000, 50.000),
                        (5, 50.000, 75.000), (6, 75.000, 100.000), (7, 100.000, 150.000),
                        (8, 150.000, 1000000000.000)) t(band, lo, hi))
SELECT CAST(e.band AS INTEGER) AS band, CAST(e.lo AS DECIMAL(18,3)) AS lo, CAST(e.hi AS DECIMAL(18,3)) AS hi,
       count(f.order_id) AS orders
FROM edges e LEFT JOIN (SELECT * FROM flat WHERE ship_to_state_code <> '') f
  ON f.shipping_total >= e.lo AND f.shipping_total < e.hi
GROUP BY ALL
