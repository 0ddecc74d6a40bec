"""The bike-shop star schema: raw tables to dimensions, facts and marts.

Raw loaders append to ``bike_products``, ``bike_shops`` and ``shop_orders``.
Three scheduled refreshes keep ``dim_products``, ``dim_shops`` and
``fct_orders`` current from the append-only change feed of their raw table,
every 1, 2 and 3 minutes, each only when rows are pending. Every raw row is a
plain insert, so a refresh adds the rows whose key the target does not hold
yet; rows of one new key in one batch are all added. Applying the batches one
by one therefore equals keeping, per key, every row of its earliest batch,
which is how a catch-up run applies many pending batches in one set-based
merge. The marts read the refreshed tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timestamps import minutes_since, ntz, plus_minutes
from ..operators.joins import maybe_broadcast
from ..operators.keys import assign_sequence, extend_keys
from ..operators.merge import new_keys
from ..operators.runs import RunTable
from ..session import read_table, run_folder, write_table
from ..sources.stage import exists

SEED_END = dt.datetime(2025, 1, 2)
SLOT_ORIGIN = dt.datetime(2025, 1, 1)
SCHEDULE_END = dt.datetime(2025, 7, 1)


class Feed:
    """One raw table feeding one target through a scheduled refresh."""

    def __init__(self, task: str, raw: str, key: str, columns: Sequence[str], minutes: int):
        self.task, self.raw, self.key, self.columns, self.minutes = task, raw, key, list(columns), minutes


PRODUCTS = Feed("dim_products", "bike_products", "product_id", ["product_id", "brand", "model", "frame", "wheel_size", "price"], 1)
SHOPS = Feed("dim_shops", "bike_shops", "shop_id", ["shop_id", "shop_name", "location"], 2)
ORDERS = Feed("fct_orders", "shop_orders", "order_id", ["order_id", "order_date", "product_id", "quantity", "shop_id"], 3)


def batch_slot(loaded_at: Column, minutes: int) -> Column:
    """Batch of a raw row: -1 for the seed, else its slot of ``minutes``
    counted from the slot origin."""
    slot = F.floor(minutes_since(SLOT_ORIGIN, loaded_at) / F.lit(minutes))
    return F.when(loaded_at < ntz(SEED_END), F.lit(-1)).otherwise(slot).cast("bigint")


def run_tick(loaded_at: Column, minutes: int) -> Column:
    """The scheduled tick that consumes a row loaded after the seed: the
    first whole multiple of the interval after the schedule start that lies
    after the row."""
    k = F.floor(minutes_since(SEED_END, loaded_at) / F.lit(minutes)) + 1
    return plus_minutes(SEED_END, k * F.lit(minutes))


def earliest_batch_rows(rows: DataFrame, key: str, slot: Column) -> DataFrame:
    """Per key, every row of its earliest batch.

    The per-key minimum is a partial aggregation; joining it back lets
    adaptive execution split a hot key's partition instead of sending the
    key's rows to one task. The minimum table has one row per key and grows
    with the data, so the join is a sort-merge join, never a broadcast.
    """
    tagged = rows.withColumn("_slot", slot)
    first = tagged.groupBy(key).agg(F.min("_slot").alias("_first"))
    # "<=" the minimum means "==" here; unlike "==" it does not become a
    # second join key, so both sides stay partitioned by the key alone.
    return tagged.join(first.hint("merge"), key).where(F.col("_slot") <= F.col("_first")).drop("_first")


class AppendOnlyRefresh:
    """A target kept current from the append-only feed of a raw table.

    Runs are catch-up runs: each takes the raw rows of all whole batches loaded since the
    last run and adds those whose key the target does not hold, in a folder of their
    own that counts once the run is recorded. Nothing is rewritten, and a run with
    nothing pending writes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.spark, self.feed, self.folder = spark, feed, folder.rstrip("/")
        self.runs = RunTable(spark, f"{self.folder}/runs", "loaded_before timestamp_ntz, rows string")

    def _add(self, rows: DataFrame, loaded_before: dt.datetime) -> None:
        path = f"{self.folder}/rows/{loaded_before:%Y%m%dT%H%M%S%f}"
        rows.select(*self.feed.columns).write.mode("overwrite").parquet(path, compression="zstd")
        self.runs.add(loaded_before=loaded_before, rows=path)

    def seed(self, raw: DataFrame) -> None:
        """Write the rows loaded before the seed end, unless that was done before."""
        if self.runs.last() is None:
            self._add(raw.where(F.col("loaded_at") < ntz(SEED_END)), SEED_END)

    def run(self, raw: DataFrame, until: dt.datetime | None = None) -> bool:
        """Apply the batches that ended by ``until`` and no run took before.

        Rows of a batch that is still open at ``until`` wait for a later run, as rows of
        one new key count together when they share a batch. None takes everything there
        is, for when no batch is open.
        """
        last = self.runs.last()
        if last is None:
            raise RuntimeError("target is not seeded")
        pending = raw.where(F.col("loaded_at") >= ntz(last.loaded_before))
        end = until or pending.agg(F.max("loaded_at")).first()[0]
        if end is None:
            return False
        slot = dt.timedelta(minutes=self.feed.minutes)
        whole = SLOT_ORIGIN + (end - SLOT_ORIGIN) // slot * slot
        if until is None:
            whole += slot
        batch = pending.where(F.col("loaded_at") < ntz(whole))
        if whole <= last.loaded_before or batch.isEmpty():
            return False
        first = earliest_batch_rows(batch, self.feed.key, batch_slot(F.col("loaded_at"), self.feed.minutes))
        self._add(new_keys(self.table(), first, self.feed.key), whole)
        return True

    def table(self) -> DataFrame:
        """The target as of the last recorded run."""
        paths = [r.rows for r in self.runs.entries().select("rows").collect()]
        return self.spark.read.parquet(*paths)


def refreshed(spark: SparkSession, folder: str, feed: Feed, runs: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Seed the target, catch up on the feed and return the final target.

    By default one catch-up run consumes every pending row; any split of
    the feed into runs gives the same target.
    """
    raw = read_table(spark, folder, feed.raw)
    job = AppendOnlyRefresh(spark, run_folder(spark, feed.task), feed)
    job.seed(raw)
    for until in runs or [None]:
        job.run(raw, until)
    return job.table()


def dim_products_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: seeded, then refreshed from the append-only feed."""
    return refreshed(spark, folder, PRODUCTS)


def dim_shops_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Shop dimension: seeded, then refreshed from the append-only feed."""
    return refreshed(spark, folder, SHOPS)


def fct_orders_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact table: seeded, then refreshed from the append-only feed."""
    return refreshed(spark, folder, ORDERS)


# Marts ------------------------------------------------------------------------

def join_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner join of facts to a stored dimension, broadcasting the dimension
    only when its measured size fits; larger dimensions are joined by
    shuffle (with adaptive skew splitting)."""
    return facts.join(maybe_broadcast(dim), key)


def units_by_shop(facts: DataFrame, shops: DataFrame) -> DataFrame:
    """Units per shop group. Facts are summed per shop before the join, so
    only one row per shop meets the dimension."""
    per_shop = facts.groupBy("shop_id").agg(F.sum("quantity").alias("quantity"))
    return (
        join_dimension(per_shop, shops, "shop_id")
        .groupBy("shop_id", "shop_name", "location")
        .agg(F.sum("quantity").alias("quantity"))
    )


def revenue_by_shop(facts: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per shop as quantity times current list price, highest first.

    Quantity is summed per (shop, product) first: the sum of products equals
    the product of the sum for one price, NULL terms skipped either way.
    """
    per_pair = facts.groupBy("shop_id", "product_id").agg(F.sum("quantity").alias("q"))
    priced = join_dimension(per_pair, products.select("product_id", "price"), "product_id")
    with_shop = join_dimension(priced, shops.select("shop_id", "shop_name"), "shop_id")
    return (
        with_shop.groupBy("shop_id", "shop_name")
        .agg(F.sum(F.col("q") * F.col("price")).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def current_target(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """The refreshed target after every pending row is consumed, in closed
    form: per key, every raw row of its earliest batch (the seed counts as
    one batch). Equal to seeding and then running every refresh, without
    writing the intermediate versions."""
    raw = read_table(spark, folder, feed.raw)
    return earliest_batch_rows(raw, feed.key, batch_slot(F.col("loaded_at"), feed.minutes)).select(*feed.columns)


def mart_units_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per shop from the refreshed fact and shop tables."""
    out = run_folder(spark, "mart_units_by_shop")
    facts = current_target(spark, folder, ORDERS)
    shops = write_table(current_target(spark, folder, SHOPS), f"{out}/dim_shops")
    return write_table(units_by_shop(facts, shops), f"{out}/mart")


def mart_revenue_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per shop from the refreshed fact and both dimensions."""
    out = run_folder(spark, "mart_revenue_by_shop")
    facts = current_target(spark, folder, ORDERS)
    shops = write_table(current_target(spark, folder, SHOPS), f"{out}/dim_shops")
    products = write_table(current_target(spark, folder, PRODUCTS), f"{out}/dim_products")
    mart = write_table(revenue_by_shop(facts, shops, products), f"{out}/mart")
    return mart.orderBy(F.col("revenue").desc_nulls_last())


# Scheduled runs ---------------------------------------------------------------

RUN_LOG_COLUMNS = ["task", "run_id", "state", "run_at", "completed_at", "rows_consumed", "error_message"]


def scheduled_runs(raw: DataFrame, feed: Feed) -> DataFrame:
    """Ticks of one task that find pending rows, with the rows consumed."""
    rows = raw.where(F.col("loaded_at") >= ntz(SEED_END)).select(run_tick(F.col("loaded_at"), feed.minutes).alias("run_at"))
    return (
        rows.where(F.col("run_at") <= ntz(SCHEDULE_END))
        .groupBy("run_at")
        .agg(F.count(F.lit(1)).alias("rows_consumed"))
        .select(F.lit(feed.task).alias("task"), "run_at", "rows_consumed")
    )


def star_refresh_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Which ticks of the three refresh tasks find new rows, with the rows consumed."""
    runs = None
    for feed in (PRODUCTS, SHOPS, ORDERS):
        part = scheduled_runs(read_table(spark, folder, feed.raw), feed)
        runs = part if runs is None else runs.unionByName(part)
    return runs.select("task", "run_at", "rows_consumed")



def orders_then_marts_chain(spark: SparkSession, folder: str) -> DataFrame:
    """After each fact refresh run, the fact table's size and total units.

    The parent (the fact refresh) is written first; the child reads the
    written fact table, in which each row carries the tick that added it.
    Running totals over the ticks give the table after every run.
    """
    raw = read_table(spark, folder, ORDERS.raw)
    out = run_folder(spark, "orders_then_marts_chain")
    tick = F.when(F.col("loaded_at") < ntz(SEED_END), F.lit(None)).otherwise(run_tick(F.col("loaded_at"), ORDERS.minutes))
    kept = earliest_batch_rows(raw, ORDERS.key, batch_slot(F.col("loaded_at"), ORDERS.minutes))
    facts = write_table(kept.select(*ORDERS.columns, tick.alias("added_at")), f"{out}/fct_orders")
    runs = scheduled_runs(raw, ORDERS).select("run_at")
    seed = facts.where(F.col("added_at").isNull()).agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"))
    added = facts.where(F.col("added_at").isNotNull()).groupBy(F.col("added_at").alias("run_at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u")
    )
    # One row per run tick: ordering them for running totals is schedule-sized.
    w = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    per_run = runs.join(added, "run_at", "left").select(
        "run_at",
        F.sum(F.coalesce("n", F.lit(0))).over(w).alias("n"),
        F.sum("u").over(w).alias("u"),
    )
    seed_n, seed_u = seed.first()
    child = per_run.select(
        "run_at",
        (F.col("n") + F.lit(seed_n)).cast("bigint").alias("fact_rows"),
        F.when(F.col("u").isNull() & F.lit(seed_u).isNull(), F.lit(None))
        .otherwise(F.coalesce("u", F.lit(Decimal(0))) + F.coalesce(F.lit(seed_u), F.lit(Decimal(0))))
        .cast("decimal(38,0)")
        .alias("total_units"),
    )
    return write_table(child, f"{out}/fact_sizes")


# Raw-table reports --------------------------------------------------------------


def latest_rows(raw: DataFrame, key: str, at: str = "loaded_at") -> DataFrame:
    """Per key, the distinct rows with its greatest ``at``.

    Rows are shuffled by key once: the distinct reuses the window's partitioning.
    """
    top = F.max(at).over(Window.partitionBy(key))
    return raw.where(F.col(key).isNotNull()).withColumn("_top", top).where(F.col(at) == F.col("_top")).drop("_top").distinct()


def dim_products_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest raw row of every product, as an upsert feed would leave it."""
    raw = read_table(spark, folder, "bike_products")
    cols = ["product_id", "brand", "model", "frame", "wheel_size", "price", "loaded_at"]
    current = latest_rows(raw.select(*cols), "product_id")
    return write_table(current, f"{run_folder(spark, 'dim_products_current')}/dim_products")


def orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest distinct version of every raw order."""
    return latest_rows(read_table(spark, folder, "shop_orders"), "order_id")


def product_surrogate_keys(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Surrogate keys above a high-water mark; kept across runs in ``state``.

    The key table is written before anything refers to it; a later run
    keeps every existing key and numbers only new products.
    """
    ids = read_table(spark, folder, "bike_products").select("product_id").distinct()
    schema = "product_id bigint, product_sk bigint"
    runs = RunTable(spark, f"{state or run_folder(spark, 'product_keys')}/runs", "keys string")
    last = runs.last()
    known = spark.read.schema(schema).parquet(last.keys) if last else spark.createDataFrame([], schema)
    # Each run writes a table of its own; the record makes it the current one.
    path = run_folder(spark, "product_keys")
    keys = write_table(extend_keys(known, ids, "product_id", "product_sk", 1_000_000), path)
    runs.add(keys=path)
    return keys


def load_audit_append(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Hourly audit task: one row per firing with rows loaded in the hour.

    Firings already in the audit table are skipped, so a restarted task
    appends each firing once; run ids continue the sequence. ``state`` is the
    folder that holds the audit table between runs.
    """
    first, last = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 7, 1)
    hours = int((last - first).total_seconds() // 3600)
    firings = spark.range(0, hours + 1).select(
        (ntz(first) + F.make_dt_interval(hours=F.col("id").cast("int"))).cast("timestamp_ntz").alias("run_at")
    )
    loaded = (
        read_table(spark, folder, "shop_orders")
        .select(
            # The firing that counts a row: its hour's end, from date and hour (no time zone).
            (F.to_date("loaded_at").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("loaded_at") + 1)).alias("run_at")
        )
        .groupBy("run_at")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    )
    audit_path = f"{state or run_folder(spark, 'load_audit')}/audit"
    schema = "run_id bigint, run_at timestamp_ntz, rows_loaded bigint"
    existing = spark.read.schema(schema).parquet(audit_path) if exists(spark, audit_path) else spark.createDataFrame([], schema)
    todo = firings.join(existing.select("run_at"), "run_at", "left_anti").join(loaded, "run_at", "left")
    start = (existing.agg(F.max("run_id")).first()[0] or 0) + 1
    rows = assign_sequence(todo.fillna(0, ["rows_loaded"]), "run_id", start=start, order_by=["run_at"])
    rows.select("run_id", "run_at", F.col("rows_loaded").cast("bigint")).write.mode("append").parquet(audit_path)
    return spark.read.parquet(audit_path)


def _bigint_param(text: str) -> int:
    value = int(text.strip())
    if not -(2**63) <= value < 2**63:
        raise ValueError(f"{text!r} does not fit bigint")
    return value


def _decimal_param(text: str) -> Decimal:
    value = Decimal(text.strip())
    if not value.is_finite():
        raise ValueError(f"{text!r} is not a number")
    return value


ORDERS_BY_SHOP_AND_QUANTITY = (
    "SELECT * FROM {orders} WHERE shop_id = :shop AND quantity > :min_quantity"
)


def orders_by_bound_params(spark: SparkSession, folder: str, shop: str = "101", min_quantity: str = "3") -> DataFrame:
    """A stored order query run with values bound at run time.

    Values arrive as text and are converted to the columns' types before
    binding; text that does not convert raises an error.
    """
    args = {"shop": _bigint_param(shop), "min_quantity": _decimal_param(min_quantity)}
    return spark.sql(ORDERS_BY_SHOP_AND_QUANTITY, args=args, orders=read_table(spark, folder, "shop_orders"))


def products_dynamic_column(spark: SparkSession, folder: str, column: str = "WHEEL_SIZE") -> DataFrame:
    """The one product column named at run time, matched without case.

    The name is only ever matched against the table's columns, never
    evaluated, so it cannot inject an expression.
    """
    raw = read_table(spark, folder, "bike_products")
    matches = [c for c in raw.columns if c.lower() == column.lower()]
    if not matches:
        raise ValueError(f"unknown column {column!r}")
    return raw.select(F.col(f"`{matches[0]}`"))


def first_order_of_shop(spark: SparkSession, folder: str, shop_id: int = 101) -> DataFrame:
    """The first order of a shop as a one-row result (top-1, no full sort)."""
    orders = read_table(spark, folder, "shop_orders").where(F.col("shop_id") == shop_id)
    return orders.orderBy("order_id", "loaded_at").limit(1).select("order_id", "loaded_at", "quantity")


RAW_TABLES = ["bike_shops", "bike_products", "shop_orders", "bike_changes", "landing_csv", "landing_json"]


def raw_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every raw table."""
    parts = [
        read_table(spark, folder, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shop_rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw shop row as one JSON object; NULL columns are left out."""
    shops = read_table(spark, folder, "bike_shops")
    doc = F.to_json(F.struct("file_name", "location", "shop_id", "shop_name"), {"ignoreNullFields": "true"})
    return shops.select("shop_id", doc.alias("doc"))


def price_intervals(products: DataFrame) -> DataFrame:
    """Per product, list-price intervals [valid_from, valid_to) by load time.

    Rows loaded at the same time give the greatest non-NULL price.
    """
    per_load = products.groupBy("product_id", "loaded_at").agg(F.max("price").alias("price"))
    w = Window.partitionBy("product_id").orderBy("loaded_at")
    return per_load.select(
        "product_id", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(w).alias("valid_to"), "price"
    )


def revenue_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per shop at the price known when each order arrived.

    An as-of join written as an equi-join on product plus a range filter on
    the price intervals: each order meets exactly one interval, and a hot
    product's orders can be split across tasks by adaptive skew handling.
    """
    orders = orders_latest(spark, folder)
    prices = price_intervals(read_table(spark, folder, "bike_products"))
    o, p = orders.alias("o"), prices.alias("p")
    cond = (
        (F.col("o.product_id") == F.col("p.product_id"))
        & (F.col("o.loaded_at") >= F.col("p.valid_from"))
        & (F.col("p.valid_to").isNull() | (F.col("o.loaded_at") < F.col("p.valid_to")))
    )
    priced = o.join(p, cond, "left").select(F.col("o.shop_id").alias("shop_id"), F.col("o.quantity").alias("q"), F.col("p.price").alias("price"))
    ok = F.col("q").isNotNull() & F.col("price").isNotNull()
    return priced.groupBy("shop_id").agg(
        F.sum(F.when(ok, F.col("q") * F.col("price"))).alias("revenue"),
        F.count_if(ok).cast("bigint").alias("priced_orders"),
        F.count_if(~ok).cast("bigint").alias("unpriced_orders"),
    )


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders the star schema's inner joins would hide, with the reason."""
    orders = read_table(spark, folder, "shop_orders").select("order_id", "loaded_at", "shop_id", "product_id")
    shops = read_table(spark, folder, "bike_shops").select("shop_id").distinct()
    products = read_table(spark, folder, "bike_products").select("product_id").distinct()
    no_shop = orders.join(shops, "shop_id", "left_anti").select("order_id", "loaded_at", F.lit("shop").alias("reason"))
    no_product = orders.join(products, "product_id", "left_anti").select(
        "order_id", "loaded_at", F.lit("product").alias("reason")
    )
    return no_shop.unionByName(no_product).distinct()


def late_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that arrived more than a day after they were placed."""
    orders = read_table(spark, folder, "shop_orders")
    late = orders.select(
        "shop_id",
        F.trunc("order_date", "month").alias("order_month"),
        F.datediff(F.to_date("loaded_at"), F.col("order_date")).alias("days_late"),
    ).where(F.col("days_late") > 1)
    return late.groupBy("shop_id", "order_month").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("days_late").cast("int").alias("max_days_late")
    )


def shop_distinct_products_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct products per shop (HyperLogLog++, 1% error)."""
    orders = read_table(spark, folder, "shop_orders").where(F.col("shop_id").isNotNull() & F.col("product_id").isNotNull())
    return orders.groupBy("shop_id").agg(
        F.approx_count_distinct("product_id", rsd=0.01).cast("double").alias("distinct_products")
    )


def unload_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw order table to staged CSV files and read them back."""
    from ..sources.unload import read_unloaded, unload_csv

    orders = read_table(spark, folder, "shop_orders")
    stage_folder = f"{run_folder(spark, 'unload')}/orders"
    unload_csv(orders, stage_folder)
    return read_unloaded(spark, stage_folder, orders.schema)
