"""Reference SQL for the order-store jobs, in a portable dialect."""

LOOKUP_ORDERS = """
SELECT * FROM store_orders
WHERE order_id IN (SELECT order_id FROM order_requests
                   WHERE kind = 'lookup' AND order_id IS NOT NULL)
"""

LOOKUP_ORDERS_BY_CUSTOMER = """
SELECT * FROM store_orders
WHERE customer_id IN (SELECT customer_id FROM order_requests
                      WHERE kind = 'lookup' AND order_id IS NULL AND customer_id IS NOT NULL)
"""

EMPTY_ORDERS = """
SELECT * FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM store_order_items i WHERE i.order_id = o.id)
"""

STORED_TOTAL_MISMATCHES = """
SELECT o.id, o.order_id, o.total_amount,
       coalesce(CAST(s.items_total AS DOUBLE), 0.0) AS items_total,
       coalesce(s.item_count, 0) AS item_count
FROM store_orders o
LEFT JOIN (SELECT order_id, sum(CAST(line_total AS DECIMAL(38,10))) AS items_total,
                  count(*) AS item_count
           FROM store_order_items WHERE order_id IS NOT NULL GROUP BY order_id) s
  ON s.order_id = o.id
WHERE abs(CAST(o.total_amount AS DECIMAL(38,10)) - coalesce(s.items_total, 0)) > 0.005
"""

CASCADE_DELETE_ORDERS = """
WITH kept AS (
  SELECT id FROM store_orders
  WHERE order_id NOT IN (SELECT order_id FROM order_requests
                         WHERE kind = 'delete' AND order_id IS NOT NULL))
SELECT 'store_orders' AS table_name, id FROM kept
UNION ALL
SELECT 'store_order_items' AS table_name, i.id FROM store_order_items i
WHERE i.order_id IN (SELECT id FROM kept)
"""

CHECK_CONSTRAINTS = """
SELECT 'store_orders' AS table_name, 'not_null(id)' AS rule,
       count(*) FILTER (WHERE id IS NULL) AS violations FROM store_orders
UNION ALL SELECT 'store_orders', 'unique(id)', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM store_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'store_orders', 'not_null(order_id)',
       count(*) FILTER (WHERE order_id IS NULL) FROM store_orders
UNION ALL SELECT 'store_orders', 'unique(order_id)', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM store_orders WHERE order_id IS NOT NULL
  GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'store_orders', 'not_null(customer_id)',
       count(*) FILTER (WHERE customer_id IS NULL) FROM store_orders
UNION ALL SELECT 'store_orders', 'not_null(total_amount)',
       count(*) FILTER (WHERE total_amount IS NULL) FROM store_orders
UNION ALL SELECT 'store_order_items', 'not_null(id)',
       count(*) FILTER (WHERE id IS NULL) FROM store_order_items
UNION ALL SELECT 'store_order_items', 'unique(id)', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM store_order_items WHERE id IS NOT NULL GROUP BY id
  HAVING count(*) > 1)
UNION ALL SELECT 'store_order_items', 'not_null(product_id)',
       count(*) FILTER (WHERE product_id IS NULL) FROM store_order_items
UNION ALL SELECT 'store_order_items', 'not_null(unit_price)',
       count(*) FILTER (WHERE unit_price IS NULL) FROM store_order_items
UNION ALL SELECT 'store_order_items', 'not_null(quantity)',
       count(*) FILTER (WHERE quantity IS NULL) FROM store_order_items
UNION ALL SELECT 'store_order_items', 'not_null(line_total)',
       count(*) FILTER (WHERE line_total IS NULL) FROM store_order_items
UNION ALL SELECT 'store_order_items', 'foreign_key(order_id)', count(*) FROM store_order_items i
  WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.id = i.order_id)
"""
