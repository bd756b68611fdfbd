-- equals: flatten_orders
