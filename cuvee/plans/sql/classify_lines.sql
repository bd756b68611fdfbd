-- uses: typed exports
SELECT order_id, line_item_id, sku, product_title, is_wine, is_magnum, effective_vintage FROM lines_c
