"""Plain SQL statements of what the star-schema jobs compute.

Each constant answers the same question as the job of the same name in
``star.py`` directly over the raw tables (``bike_products``, ``bike_shops``,
``shop_orders``). Refreshed targets are written in their closed form: per
key, every row of its earliest batch. The test suite runs them on DuckDB.
"""


def _earliest_batch(table: str, key: str, columns: str, minutes: int) -> str:
    slot = (
        "CASE WHEN loaded_at < TIMESTAMP '2025-01-02 00:00:00' THEN -1 "
        f"ELSE floor(epoch_us(loaded_at - TIMESTAMP '2025-01-01 00:00:00') / ({minutes} * 60000000)) END"
    )
    return f"""
SELECT {columns} FROM (
  SELECT *, {slot} AS slot, min({slot}) OVER (PARTITION BY {key}) AS first_slot FROM {table}
) WHERE slot = first_slot
"""


DIM_PRODUCTS_REFRESHED_SQL = _earliest_batch(
    "bike_products", "product_id", "product_id, brand, model, frame, wheel_size, price", 1
)
DIM_SHOPS_REFRESHED_SQL = _earliest_batch("bike_shops", "shop_id", "shop_id, shop_name, location", 2)
FCT_ORDERS_REFRESHED_SQL = _earliest_batch(
    "shop_orders", "order_id", "order_id, order_date, product_id, quantity, shop_id", 3
)

UNITS_BY_SHOP_SQL = f"""
SELECT s.shop_id, s.shop_name, s.location, sum(f.quantity) AS quantity
FROM ({FCT_ORDERS_REFRESHED_SQL}) f JOIN ({DIM_SHOPS_REFRESHED_SQL}) s ON f.shop_id = s.shop_id
GROUP BY s.shop_id, s.shop_name, s.location
"""

REVENUE_BY_SHOP_SQL = f"""
SELECT s.shop_id, s.shop_name, CAST(sum(f.quantity * p.price) AS DECIMAL(38,0)) AS revenue
FROM ({FCT_ORDERS_REFRESHED_SQL}) f
JOIN ({DIM_SHOPS_REFRESHED_SQL}) s ON f.shop_id = s.shop_id
JOIN ({DIM_PRODUCTS_REFRESHED_SQL}) p ON f.product_id = p.product_id
GROUP BY s.shop_id, s.shop_name
ORDER BY revenue DESC NULLS LAST
"""


def _runs(table: str, task: str, minutes: int) -> str:
    tick = (
        "TIMESTAMP '2025-01-02 00:00:00' + to_microseconds(CAST((floor(epoch_us(loaded_at - TIMESTAMP '2025-01-02 00:00:00') "
        f"/ ({minutes} * 60000000)) + 1) * {minutes} * 60000000 AS BIGINT))"
    )
    return f"""
SELECT '{task}' AS task, {tick} AS run_at, count(*) AS rows_consumed
FROM {table} WHERE loaded_at >= TIMESTAMP '2025-01-02 00:00:00'
GROUP BY run_at HAVING run_at <= TIMESTAMP '2025-07-01 00:00:00'
"""


STAR_REFRESH_RUNS_SQL = (
    _runs("bike_products", "dim_products", 1)
    + " UNION ALL "
    + _runs("bike_shops", "dim_shops", 2)
    + " UNION ALL "
    + _runs("shop_orders", "fct_orders", 3)
)

ORDERS_LATEST_SQL = """
SELECT DISTINCT * FROM shop_orders
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)
"""

DIM_PRODUCTS_CURRENT_SQL = """
SELECT DISTINCT product_id, brand, model, frame, wheel_size, price, loaded_at FROM bike_products
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_id)
"""

LOAD_AUDIT_SQL = """
WITH f AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01 01:00:00', TIMESTAMP '2025-07-01 00:00:00',
                                          INTERVAL 1 HOUR)) AS run_at)
SELECT CAST(row_number() OVER (ORDER BY run_at) AS BIGINT) AS run_id, run_at,
       (SELECT count(*) FROM shop_orders o WHERE o.loaded_at >= f.run_at - INTERVAL 1 HOUR AND o.loaded_at < f.run_at) AS rows_loaded
FROM f
"""

ORDERS_BY_BOUND_PARAMS_SQL = "SELECT * FROM shop_orders WHERE shop_id = 101 AND quantity > 3"

PRODUCTS_DYNAMIC_COLUMN_SQL = "SELECT wheel_size FROM bike_products"

FIRST_ORDER_OF_SHOP_SQL = """
SELECT order_id, loaded_at, quantity FROM shop_orders WHERE shop_id = 101
ORDER BY order_id, loaded_at LIMIT 1
"""

RAW_TABLE_COUNTS_SQL = """
SELECT 'bike_shops' AS table_name, count(*) AS row_count FROM bike_shops
UNION ALL SELECT 'bike_products', count(*) FROM bike_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'bike_changes', count(*) FROM bike_changes
UNION ALL SELECT 'landing_csv', count(*) FROM landing_csv
UNION ALL SELECT 'landing_json', count(*) FROM landing_json
"""

REVENUE_AT_ORDER_TIME_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)),
p AS (SELECT product_id, loaded_at, max(price) AS price FROM bike_products GROUP BY product_id, loaded_at),
priced AS (
  SELECT o.shop_id, o.quantity AS q,
         (SELECT p.price FROM p WHERE p.product_id = o.product_id AND p.loaded_at <= o.loaded_at
          ORDER BY p.loaded_at DESC LIMIT 1) AS price
  FROM o)
SELECT shop_id, CAST(sum(CASE WHEN q IS NOT NULL AND price IS NOT NULL THEN q * price END) AS DECIMAL(38,0)) AS revenue,
       count(*) FILTER (WHERE q IS NOT NULL AND price IS NOT NULL) AS priced_orders,
       count(*) FILTER (WHERE q IS NULL OR price IS NULL) AS unpriced_orders
FROM priced GROUP BY shop_id
"""

ORPHAN_ORDERS_SQL = """
SELECT DISTINCT order_id, loaded_at, 'shop' AS reason FROM shop_orders
WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM bike_shops)
UNION
SELECT DISTINCT order_id, loaded_at, 'product' FROM shop_orders
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM bike_products)
"""

LATE_ORDERS_SQL = """
SELECT shop_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - order_date) AS INTEGER) AS max_days_late
FROM shop_orders
WHERE order_date IS NOT NULL AND CAST(loaded_at AS DATE) - order_date > 1
GROUP BY ALL
"""

ORDERS_DEDUP_SQL = """
WITH g AS (SELECT order_id, order_date, product_id, quantity, shop_id, loaded_at, min(file_name) AS file_name
           FROM shop_orders GROUP BY ALL)
SELECT * FROM g
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY order_id, order_date, product_id, quantity, shop_id)
"""

SHOP_UNITS_DEDUP_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_date, product_id, quantity, shop_id FROM shop_orders)
SELECT shop_id, sum(quantity) AS units, count(*) AS order_rows FROM d GROUP BY shop_id
"""

UNLOADED_ORDERS_SQL = "SELECT * FROM shop_orders"

_TICK3 = (
    "TIMESTAMP '2025-01-02 00:00:00' + to_microseconds(CAST((floor(epoch_us(loaded_at - TIMESTAMP '2025-01-02 00:00:00') "
    "/ (3 * 60000000)) + 1) * 3 * 60000000 AS BIGINT))"
)

CHAIN_FACT_SIZES_SQL = f"""
WITH kept AS (
  SELECT quantity, CASE WHEN loaded_at < TIMESTAMP '2025-01-02 00:00:00' THEN NULL ELSE {_TICK3} END AS tick FROM (
    SELECT *, CASE WHEN loaded_at < TIMESTAMP '2025-01-02 00:00:00' THEN -1
                   ELSE floor(epoch_us(loaded_at - TIMESTAMP '2025-01-01 00:00:00') / 180000000) END AS slot
    FROM shop_orders)
  QUALIFY slot = min(slot) OVER (PARTITION BY order_id)),
runs AS ({_runs("shop_orders", "fct_orders", 3)}),
seed AS (SELECT count(*) AS n, sum(quantity) AS u FROM kept WHERE tick IS NULL),
added AS (SELECT tick AS run_at, count(*) AS n, sum(quantity) AS u FROM kept WHERE tick IS NOT NULL GROUP BY 1),
cum AS (SELECT r.run_at, sum(coalesce(a.n, 0)) OVER w AS n, sum(a.u) OVER w AS u
        FROM runs r LEFT JOIN added a USING (run_at)
        WINDOW w AS (ORDER BY r.run_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT cum.run_at, CAST(cum.n + seed.n AS BIGINT) AS fact_rows,
       CAST(CASE WHEN cum.u IS NULL AND seed.u IS NULL THEN NULL ELSE coalesce(cum.u, 0) + coalesce(seed.u, 0) END
            AS DECIMAL(38,0)) AS total_units
FROM cum, seed
"""

FACT_DIFFERENCES_SQL = f"""
WITH f AS ({FCT_ORDERS_REFRESHED_SQL}),
w AS (SELECT DISTINCT order_id, order_date, product_id, quantity, shop_id
      FROM (SELECT *, max(loaded_at) OVER (PARTITION BY order_id) AS top FROM shop_orders) WHERE loaded_at = top)
SELECT order_id, order_date, product_id, quantity, shop_id, CAST(sum(n) AS BIGINT) AS fact_copies, CAST(sum(m) AS BIGINT) AS wanted_copies
FROM (SELECT *, 1 AS n, 0 AS m FROM f UNION ALL SELECT *, 0, 1 FROM w)
GROUP BY ALL HAVING sum(n) <> sum(m)
"""
