"""Joins that stay balanced when one key carries a large share of the rows.

A hash-partitioned join sends every row of a key to one task, so a key with a
third of the fact rows makes one task do a third of the work.  ``hot_keys``
finds the keys whose row count exceeds the fair share of one shuffle
partition (a partially aggregated count, so the count itself is not skewed);
their number is bounded by construction.  ``split_join`` joins the rows of
those keys against a broadcast of just the matching dimension rows (bounded by
the number of hot keys) and lets every other key take the ordinary shuffle
join.  Adaptive execution's skew splitting stays on as a second line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_keys(df: DataFrame, key: str) -> list:
    """Keys holding more than half of one shuffle partition's fair share of rows.

    The result is small by construction: at most ``2 * partitions`` keys can
    exceed half a partition's share.
    """
    spark = df.sparkSession
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.filter(F.col(key).isNotNull()).count()
    share = total / (2 * shuffle_partitions(spark))
    rows = counts.filter(F.col("_n") > share).orderBy(F.col("_n").desc()).collect()
    return [r[key] for r in rows]


def split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence = (),
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of ``hot`` keys joined by broadcast.

    Supports inner, left-semi and left-anti joins.  NULL keys never match, so
    only a left-anti join keeps them.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"split_join supports inner, left_semi and left_anti joins, not {how}")
    if not hot:
        joined = fact.join(dim, key, how)
        return joined if how == "inner" else joined.select(*fact.columns)
    is_hot = F.coalesce(F.col(key).isin(list(hot)), F.lit(False))
    hot_part = fact.filter(is_hot).join(F.broadcast(dim.filter(is_hot)), key, how)
    cold_part = fact.filter(~is_hot).join(dim.filter(~is_hot), key, how)
    joined = hot_part.unionByName(cold_part)
    return joined if how == "inner" else joined.select(*fact.columns)
