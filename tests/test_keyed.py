"""Keyed operators against a brute-force sequential application of files."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.keyed import latest_by_key, merge_upsert

ROW = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from(["a", "b", " c "])))
FILES = st.lists(st.lists(ROW, max_size=5, unique_by=lambda r: r[0]), min_size=1, max_size=5)


def sequential(files):
    """Apply each file in order, replacing whole rows by key."""
    state = {}
    for i, rows in enumerate(files):
        for key, value in rows:
            state[key] = (key, value, f"f{i}")
    return sorted(state.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=FILES)
def test_latest_by_key_equals_applying_files_in_order(spark, files):
    rows = [(k, v, f"f{i}") for i, f in enumerate(files) for k, v in f]
    df = spark.createDataFrame(rows, "id int, v string, f string")
    got = sorted(tuple(r) for r in latest_by_key(df, "id", "f").collect())
    assert got == sequential(files)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=FILES)
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, files):
    schema = "id int, v string, f string"
    target = spark.createDataFrame([], schema)
    for i, f in enumerate(files):
        batch = spark.createDataFrame([(k, v, f"f{i}") for k, v in f], schema)
        target = merge_upsert(target, batch, "id")
        again = merge_upsert(target, batch, "id")
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, target.collect()))
    keys = [r["id"] for r in target.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(map(tuple, target.collect())) == sequential(files)


def test_upsert_replaces_with_nulls_and_keeps_unmatched(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    batch = spark.createDataFrame([(1, None), (3, "c")], "id int, v string")
    assert sorted(map(tuple, merge_upsert(target, batch, "id").collect()), key=repr) == sorted(
        [(1, None), (2, "b"), (3, "c")], key=repr)


def test_null_keys_are_not_addressable(spark):
    df = spark.createDataFrame([(None, "x", "f1"), (1, "y", "f1")], "id int, v string, f string")
    assert [tuple(r) for r in latest_by_key(df, "id", "f").collect()] == [(1, "y", "f1")]
