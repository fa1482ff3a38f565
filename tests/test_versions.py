"""Keyed tables: appended batches, merged buckets, and writes that stop half-way."""

import glob

import pytest
from pyspark.sql import functions as F

from strata.operators.keyed import merge_upsert
from strata.plans import monthly, versions
from strata.session import new_run_folder


def rows(spark, ids, value):
    return spark.createDataFrame([(i, f"{value}{i}") for i in ids], "id int, v string")


def table(spark, buckets=4):
    files = versions.KeyedFiles(spark, new_run_folder(spark, "versions") + "/t", rows(spark, [0], "a").schema, ["id"], buckets)
    files.create()
    return files


def content(df):
    return sorted(map(tuple, df.collect()))


def stored(files):
    return set(glob.glob(f"{files.path.removeprefix('file:')}/**/*.parquet", recursive=True))


def test_a_small_batch_leaves_old_files_and_reads_alike_before_and_after_merging(spark):
    files = table(spark)
    assert files.is_empty() and files.read().collect() == []
    expected = rows(spark, range(1000), "a")
    files.replace_all(expected)
    before = stored(files)
    for value, ids in (("b", range(5)), ("c", range(3, 8)), ("d", [2000, 3])):
        batch = rows(spark, ids, value)
        files.upsert(batch)
        expected = merge_upsert(expected, batch, "id")
    assert before < stored(files) and all("/recent/" in path for path in stored(files) - before)
    assert content(files.read()) == content(expected)
    assert {(3, "d3"), (2000, "d2000")} <= set(content(files.read_touched(rows(spark, [3, 2000], "").select("id"))))
    files.merge()
    assert not files.current().recent and content(files.read()) == content(expected)
    assert len(files.superseded()) == 4


def test_only_buckets_with_many_recent_rows_are_rewritten(spark):
    files = table(spark)
    files.replace_all(rows(spark, range(1000), "a"))
    old = files.current()
    bucket = rows(spark, range(1000), "b").withColumn("bucket", files.bucket_of(4))
    files.upsert(bucket.filter("bucket = 2 or id < 20").drop("bucket"))
    new = files.current()
    assert [b for b in range(4) if new.merged[b] != old.merged[b]] == [2]
    assert new.rows == old.rows and new.since[2] == 0 < sum(new.since)
    assert dict(content(files.read())) == {
        r["id"]: ("b" if r["bucket"] == 2 or r["id"] < 20 else "a") + str(r["id"]) for r in bucket.collect()
    }


@pytest.mark.parametrize("stops_at", ["_write_merged", "_switch"])
def test_a_write_that_stops_half_way_changes_nothing(spark, monkeypatch, stops_at):
    files = table(spark)
    files.replace_all(rows(spark, range(50), "a"))
    kept = content(files.read())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(files, stops_at, stop)
        for write in (files.upsert, files.replace_all):
            with pytest.raises(RuntimeError):
                write(rows(spark, range(60), "b"))
    # A task that fails in the middle of the write.
    broken = rows(spark, range(60), "b").withColumn("v", F.when(F.col("id") == 59, F.raise_error(F.lit("broken"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="broken"):
        files.upsert(broken)
    assert content(files.read()) == kept
    files.upsert(rows(spark, range(60), "c"))
    assert content(files.read()) == content(rows(spark, range(60), "c"))


def test_rows_of_the_table_itself_can_be_written_back(spark):
    files = table(spark)
    files.replace_all(rows(spark, range(30), "a"))
    files.upsert(files.read().filter("id < 3").withColumn("v", F.lit("x")))
    files.replace_all(files.read().filter("id < 5"))
    assert content(files.read()) == [(0, "x"), (1, "x"), (2, "x"), (3, "a3"), (4, "a4")]


@pytest.mark.parametrize("buckets", [4, 16])
def test_replacing_all_keeps_the_latest_row_of_each_key(spark, buckets):
    files = table(spark, buckets)
    repeated = rows(spark, range(100), "a").union(rows(spark, range(50, 150), "b")).union(rows(spark, [7], "c"))
    no_key = spark.createDataFrame([(None, "z")], "id int, v string")
    files.replace_all(repeated.union(no_key), latest="v")
    assert content(files.read()) == sorted([(i, f"{'b' if i >= 50 else 'c' if i == 7 else 'a'}{i}") for i in range(150)])
    assert sum(files.current().rows) == 150 and len(stored(files)) == buckets


def test_a_batch_that_reaches_all_buckets_is_merged_without_being_appended_first(spark):
    files = table(spark)
    files.upsert(rows(spark, range(100), "a"))
    files.upsert(rows(spark, range(5), "b"))
    appended = {path for path in stored(files) if "/recent/" in path}
    assert appended and len(files.current().recent) == 1
    repeated = rows(spark, range(3, 60), "c").union(rows(spark, range(50, 120), "d"))
    files.upsert(repeated, latest="v", size=repeated.count())
    assert not files.current().recent and {path for path in stored(files) if "/recent/" in path} == appended
    assert dict(content(files.read())) == {i: f"{'b' if i < 3 else 'c' if i < 50 else 'd'}{i}" for i in range(120)}


def test_months_are_written_without_moving_rows_between_tasks(spark):
    days = spark.range(0, 30, 1, 3).select(F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(cast(id as int))").alias("dia"))
    report = monthly.MonthlyFiles(spark, new_run_folder(spark, "months") + "/t", days.schema, "dia")
    report.replace(days)
    assert len(stored(report)) == 3 and content(report.read().select("dia")) == content(days)
