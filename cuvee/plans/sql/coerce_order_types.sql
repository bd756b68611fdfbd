-- uses: typed exports
SELECT * FROM orders_typed
