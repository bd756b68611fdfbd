WITH held AS (
  SELECT 'shop_orders' AS source, order_id, CAST(NULL AS VARCHAR) AS line_item_id,
         unnest([{'n': 'total', 'v': total}, {'n': 'sub_total', 'v': sub_total}, {'n': 'shipping_total', 'v': shipping_total},
                 {'n': 'tax', 'v': tax}, {'n': 'discount_total', 'v': discount_total},
                 {'n': 'item_qty', 'v': item_qty}, {'n': 'paid_at', 'v': paid_at}]) AS f
  FROM (SELECT DISTINCT * FROM shop_orders)
  UNION ALL
  SELECT 'order_lines', order_id, line_item_id,
         unnest([{'n': 'original_price', 'v': original_price}, {'n': 'price', 'v': price},
                 {'n': 'original_total', 'v': original_total}, {'n': 'price_total', 'v': price_total},
                 {'n': 'discount_total', 'v': discount_total}, {'n': 'tax_total', 'v': tax_total},
                 {'n': 'quantity', 'v': quantity}, {'n': 'paid_at', 'v': paid_at}])
  FROM (SELECT DISTINCT * FROM order_lines)
)
SELECT source, order_id, line_item_id, f.n AS column_name, f.v AS value FROM held
WHERE regexp_matches(f.v, '\S') AND NOT CASE
  WHEN f.n = 'paid_at' THEN regexp_full_match(f.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
                            AND TRY_CAST(f.v AS TIMESTAMPTZ) IS NOT NULL
  WHEN f.n IN ('quantity', 'item_qty') THEN regexp_full_match(f.v, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(f.v) AS BIGINT) IS NOT NULL
  ELSE regexp_full_match(f.v, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') AND TRY_CAST(trim(f.v) AS DECIMAL(18,2)) IS NOT NULL END
