"""Bike history jobs against plain SQL over the change log."""

import pytest

from tidewater.plans import bikes
from tidewater.plans import bikes_sql as S

from .conftest import assert_same, data_dir

CASES = [
    (bikes.change_log_clean, S.CLEAN_HISTORY_SQL),
    (bikes.bike_changes_net, S.NET_CHANGES_SQL),
    (bikes.bike_changes_append_only, S.APPEND_ONLY_CHANGES_SQL),
    (bikes.bike_changes_classify, S.CLASSIFY_CHANGES_SQL),
    (bikes.bike_changes_multi_consumer, S.MULTI_CONSUMER_CHANGES_SQL),
    (bikes.bike_dim_sync, S.LATEST_SNAPSHOT_SQL),
    (bikes.bike_snapshot_as_of, S.SNAPSHOT_AS_OF_SQL),
    (bikes.bike_snapshot_before, S.SNAPSHOT_BEFORE_SQL),
    (bikes.bike_history_versions, S.VERSION_SUMMARY_SQL),
    (bikes.history_retention, S.FOLDED_HISTORY_SQL),
    (bikes.change_offset_staleness, S.OFFSET_STALENESS_SQL),
    (bikes.bike_price_history, S.PRICE_INTERVALS_SQL),
    (bikes.bike_clone_before_statement, S.CLONE_BEFORE_STATEMENT_SQL),
    (bikes.bike_changes_consume_dimension, S.WEEKLY_DIMENSION_SQL),
    (bikes.bike_undo_statement, S.UNDO_STATEMENT_SQL),
    (bikes.bike_update_where, S.UPDATE_WHERE_SQL),
    (bikes.bike_delete_where, S.DELETE_WHERE_SQL),
    (bikes.change_capture_lag, S.CAPTURE_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck, sql)


def test_consume_runs_match_net_changes(spark, duck):
    runs = bikes.bike_changes_consume(spark, data_dir()).orderBy("run_at").collect()
    assert runs, "no run applied changes"
    assert runs[0]["from_version"] == 1
    for prev, cur in zip(runs, runs[1:]):
        assert cur["from_version"] == prev["to_version"]
        assert cur["run_at"] > prev["run_at"]
    for r in runs:
        want = dict(duck.execute(S.classify_between_sql(r["from_version"], r["to_version"])).fetchall())
        assert (r["inserts"], r["updates"], r["deletes"]) == (want["insert"], want["update"], want["delete"])
