"""Star-schema and raw-table jobs against plain SQL over the raw tables."""

import pytest

from tidewater.plans import star
from tidewater.plans import star_sql as S

from .conftest import assert_same, data_dir, rows_of

CASES = [
    (star.dim_products_refresh, S.DIM_PRODUCTS_REFRESHED_SQL),
    (star.dim_shops_refresh, S.DIM_SHOPS_REFRESHED_SQL),
    (star.fct_orders_refresh, S.FCT_ORDERS_REFRESHED_SQL),
    (star.mart_units_by_shop, S.UNITS_BY_SHOP_SQL),
    (star.mart_revenue_by_shop, S.REVENUE_BY_SHOP_SQL),
    (star.star_refresh_runs, S.STAR_REFRESH_RUNS_SQL),
    (star.orders_latest, S.ORDERS_LATEST_SQL),
    (star.dim_products_current, S.DIM_PRODUCTS_CURRENT_SQL),
    (star.load_audit_append, S.LOAD_AUDIT_SQL),
    (star.orders_by_bound_params, S.ORDERS_BY_BOUND_PARAMS_SQL),
    (star.products_dynamic_column, S.PRODUCTS_DYNAMIC_COLUMN_SQL),
    (star.first_order_of_shop, S.FIRST_ORDER_OF_SHOP_SQL),
    (star.raw_table_counts, S.RAW_TABLE_COUNTS_SQL),
    (star.revenue_at_order_time, S.REVENUE_AT_ORDER_TIME_SQL),
    (star.orphan_orders, S.ORPHAN_ORDERS_SQL),
    (star.late_orders_report, S.LATE_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck, sql)


def test_revenue_is_ordered(spark):
    rows = star.mart_revenue_by_shop(spark, data_dir()).collect()
    values = [r["revenue"] for r in rows]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert values[: len(present)] == present


def test_chain_totals_match_refresh(spark):
    chain = star.orders_then_marts_chain(spark, data_dir()).orderBy("run_at").collect()
    facts = star.fct_orders_refresh(spark, data_dir())
    last = chain[-1]
    assert last["fact_rows"] == facts.count()
    assert last["total_units"] == facts.agg({"quantity": "sum"}).first()[0]


def test_approx_distinct_within_five_percent(spark, duck):
    got = {r[0]: r[1] for r in star.shop_distinct_products_approx(spark, data_dir()).collect()}
    exact = dict(
        duck.execute(
            "SELECT shop_id, count(DISTINCT product_id) FROM shop_orders "
            "WHERE shop_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_bound_params_reject_bad_text(spark):
    with pytest.raises(ValueError):
        star.orders_by_bound_params(spark, data_dir(), shop="ten")


def test_dynamic_column_rejects_unknown(spark):
    with pytest.raises(ValueError):
        star.products_dynamic_column(spark, data_dir(), column="price; drop table x")


def test_chain_matches_sql(spark, duck):
    assert_same(star.orders_then_marts_chain(spark, data_dir()), duck, S.CHAIN_FACT_SIZES_SQL)


@pytest.mark.parametrize(
    "job", [star.star_refresh_runs, star.load_audit_append, star.fct_orders_refresh, star.orders_then_marts_chain]
)
def test_results_do_not_depend_on_session_time_zone(spark, job):
    utc = rows_of(job(spark, data_dir()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(job(spark, data_dir())) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
