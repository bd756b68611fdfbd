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
)
SELECT order_id,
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
