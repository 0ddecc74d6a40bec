"""Property tests on random change histories."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import history as H
from tidewater.operators.merge import merge_changes

from .conftest import rows_of

PAYLOAD = ["name", "amount"]
SCHEMA = "bike_id bigint, version bigint, op string, name string, amount bigint"


@st.composite
def histories(draw):
    """Versions 1..n; each version changes some keys, each key at most once,
    following the key's state: insert when absent, update or delete when present."""
    n_versions = draw(st.integers(min_value=2, max_value=6))
    keys = draw(st.integers(min_value=1, max_value=6))
    present = {}
    rows = []
    for v in range(1, n_versions + 1):
        for k in range(1, keys + 1):
            if not draw(st.booleans()):
                continue
            name = draw(st.sampled_from(["a", "b", None]))
            amount = draw(st.one_of(st.none(), st.integers(min_value=0, max_value=3)))
            if k in present:
                if draw(st.booleans()):
                    rows.append((k, v, "UPDATE", name, amount))
                    present[k] = (name, amount)
                else:
                    old = present.pop(k)
                    rows.append((k, v, "DELETE", *old))
            else:
                rows.append((k, v, "INSERT", name, amount))
                present[k] = (name, amount)
    a = draw(st.integers(min_value=0, max_value=n_versions))
    b = draw(st.integers(min_value=a, max_value=n_versions))
    return rows, a, b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=histories())
def test_net_changes_carry_one_snapshot_to_another(spark, case):
    rows, a, b = case
    hist = spark.createDataFrame(rows, SCHEMA)
    before = H.snapshot(hist, a, "bike_id", PAYLOAD)
    net = H.net_changes(hist, a, b, "bike_id", PAYLOAD)
    assert rows_of(merge_changes(before, net, "bike_id", PAYLOAD)) == rows_of(H.snapshot(hist, b, "bike_id", PAYLOAD))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=histories())
def test_range_counts_equal_classified_net_changes(spark, case):
    rows, a, b = case
    hist = spark.createDataFrame(rows, SCHEMA)
    bounds = sorted({0, a, b, max(b, 1)})
    got = {r["segment"]: (r["inserts"], r["updates"], r["deletes"]) for r in H.net_change_counts(hist, bounds, "bike_id", PAYLOAD).collect()}
    for k, (lo, hi) in enumerate(zip(bounds, bounds[1:]), start=1):
        kinds = {r[0]: r[1] for r in H.classify_changes(H.net_changes(hist, lo, hi, "bike_id", PAYLOAD)).collect()}
        assert got.get(k, (0, 0, 0)) == (kinds["insert"], kinds["update"], kinds["delete"])


FIELD_TEXT = st.sampled_from(["1", " 2 ", "2.5", "x", "", '"3"', '"a,b"', "1e2", "2025-02-30", "2025-01-31"])


@st.composite
def csv_lines(draw):
    """Made-up CSV lines of 0 to 5 fields drawn from good and bad texts."""
    lines = []
    for _ in range(draw(st.integers(min_value=1, max_value=12))):
        n = draw(st.integers(min_value=0, max_value=5))
        lines.append(",".join(draw(FIELD_TEXT) for _ in range(n)))
    return lines


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=csv_lines(), strict=st.booleans())
def test_accepted_and_rejected_rows_partition_the_parsed_rows(spark, tmp_path_factory, lines, strict):
    from tidewater.sources import csv
    from tidewater.sources.load import load

    root = tmp_path_factory.mktemp("stage")
    (root / "f").mkdir()
    (root / "f" / "x.csv").write_text("header\n" + "\n".join(lines) + "\n")
    fields = csv.fields_for([("a", "bigint"), ("b", "decimal(38,0)"), ("c", "date")])
    out = load(spark, str(root), fields, prefix="f/", width=3 if strict else None, scratch=str(root / "_s"), policy="validate")
    accepted = {r["file_row_number"] for r in out.accepted.collect()}
    rejected = {r["file_row_number"] for r in out.rejects.collect()}
    assert not accepted & rejected
    assert accepted | rejected == set(range(1, len(lines) + 1))
    report = out.report.first()
    assert report.rows_parsed == len(lines) and report.errors_seen == len(rejected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=histories())
def test_counts_by_offset_equal_classified_net_changes(spark, case):
    rows, a, b = case
    hist = spark.createDataFrame(rows, SCHEMA)
    got = {(r[0], r[1]): r[2] for r in H.net_change_counts_by_offset(hist, {"c": a, "z": 0}, b, "bike_id", PAYLOAD).collect()}
    for name, start in (("c", a), ("z", 0)):
        kinds = {r[0]: r[1] for r in H.classify_changes(H.net_changes(hist, start, b, "bike_id", PAYLOAD)).collect()}
        assert {k: got[(name, k)] for k in kinds} == kinds
