"""Dense ordered ids and the hot-key split join on skewed input."""

from pyspark.sql import functions as F

from strata.operators.sequence import with_sequence_ids
from strata.operators.skew import hot_keys, split_join
from strata.session import new_run_folder, staged


def test_sequence_ids_are_dense_and_follow_the_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), F.lit("x").alias("v"))
    out = with_sequence_ids(df, ["k"], start=41, partitions=8).collect()
    by_id = sorted((r["id"], r["k"]) for r in out)
    assert [i for i, _ in by_id] == list(range(42, 1042))
    assert [k for _, k in by_id] == sorted(k for _, k in by_id)


def test_split_join_equals_plain_join_on_skewed_keys(spark):
    # Made-up skew: key 1 holds half of the fact rows.
    fact = spark.range(0, 20000).select(F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 500).alias("k"),
                                        F.col("id").alias("row"))
    dim = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("attr"))
    hot = hot_keys(fact, "k")
    assert 1 in hot
    for how in ("inner", "left_semi"):
        got = sorted(map(tuple, split_join(fact, dim, "k", how, hot).collect()))
        want = sorted(map(tuple, fact.join(dim, "k", how).collect()))
        assert got == want


def test_checkpoint_folder_set_on_the_context_is_used(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        assert str(tmp_path) in new_run_folder(spark)
        assert sorted(r["id"] for r in staged(spark.range(3), "numbers").collect()) == [0, 1, 2]
        assert list(tmp_path.rglob("*.parquet"))
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)
