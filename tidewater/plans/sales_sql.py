"""Plain SQL over the raw tables stating the sales results."""

DAILY_SALES_SQL = """
WITH latest AS (
  SELECT DISTINCT order_id, order_date, product_id, quantity, shop_id
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY order_id) AS top FROM shop_orders) WHERE loaded_at = top
)
SELECT shop_id, order_date, count(*) AS orders, CAST(sum(quantity) AS DECIMAL(38,0)) AS units FROM latest GROUP BY 1, 2
"""

AWAITED_ORDERS_SQL = """
WITH p AS (SELECT product_id, min(loaded_at) AS product_at FROM bike_products GROUP BY 1),
s AS (SELECT shop_id, min(loaded_at) AS shop_at FROM bike_shops GROUP BY 1)
SELECT order_id, order_date, o.product_id, quantity, o.shop_id, loaded_at,
       CASE WHEN product_at IS NOT NULL AND shop_at IS NOT NULL THEN greatest(loaded_at, product_at, shop_at) END AS released_at
FROM shop_orders o LEFT JOIN p ON p.product_id = o.product_id LEFT JOIN s ON s.shop_id = o.shop_id
"""

SALES_WITH_UNKNOWN_SQL = """
WITH p AS (
  SELECT product_id, max(brand) AS brand, max(price) AS price
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY product_id) AS top FROM bike_products)
  WHERE loaded_at = top AND product_id <> -1 GROUP BY 1
  UNION ALL SELECT -1, 'Unknown', NULL
),
s AS (SELECT DISTINCT shop_id FROM bike_shops WHERE shop_id <> -1 UNION ALL SELECT -1),
o AS (SELECT DISTINCT * FROM shop_orders QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)),
placed AS (
  SELECT quantity, CASE WHEN o.shop_id IN (SELECT shop_id FROM s) THEN o.shop_id ELSE -1 END AS shop_id,
         CASE WHEN o.product_id IN (SELECT product_id FROM p) THEN o.product_id ELSE -1 END AS product_id
  FROM o
)
SELECT shop_id, brand, count(*) AS orders, CAST(sum(quantity) AS DECIMAL(38,0)) AS units, CAST(sum(quantity * price) AS DECIMAL(38,0)) AS revenue
FROM placed JOIN p USING (product_id) GROUP BY 1, 2
"""
