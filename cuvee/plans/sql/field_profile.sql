WITH p AS (
  SELECT page_id, CAST(body AS JSON) AS j FROM api_pages WHERE status_code = 200 AND json_valid(body)
),
keyed AS (SELECT page_id, j, unnest(json_keys(j)) AS k, generate_subscripts(json_keys(j), 1) AS i FROM p),
first_array AS (
  SELECT page_id, arg_min(k, i) AS k FROM keyed
  WHERE json_type(json_extract(j, '$."' || replace(k, '"', '\"') || '"')) = 'ARRAY' GROUP BY page_id
),
lists AS (
  SELECT p.page_id,
         CASE WHEN json_type(p.j, '$.orders') = 'ARRAY' AND json_array_length(p.j, '$.orders') > 0 THEN json_extract(p.j, '$.orders')
              ELSE json_extract(p.j, '$."' || replace(f.k, '"', '\"') || '"') END AS arr
  FROM p LEFT JOIN first_array f USING (page_id)
),
docs AS (SELECT unnest(CAST(arr AS JSON[])) AS doc FROM lists WHERE arr IS NOT NULL),
objs AS (SELECT doc FROM docs WHERE json_type(doc) = 'OBJECT'),
fields AS (SELECT doc, unnest(json_keys(doc)) AS field FROM objs)
SELECT field, count(*) AS docs,
       count(*) FILTER (WHERE json_type(json_extract(doc, '$."' || replace(field, '"', '\"') || '"')) = 'NULL') AS null_docs
FROM fields GROUP BY field
