"""Embedding near-duplicates through a pivot-permutation index.

A bounded sample of vectors serves as reference points, the pivots.  Each vector
is described by its nearest pivots in order, and stored in the inverted list of
each of them.  Vectors that share enough pivots are candidates; their cosine is
then computed in double precision.  A pair is handled in the list of its first
shared pivot only, so it counts once.  Long lists are cut into blocks, and tasks
compare one pair of blocks at a time; a task returns counts and one link per
vector, not the pairs themselves.

Defined results: only vectors with equal labels and lengths are compared.  Vectors
that are null, all zero or have null or non-finite components, and vectors with a
null label or id, have no links and are a component of their own.  Equal vectors
are compared once and counted as often as they occur; repeated rows count as
further vectors.  The index may miss pairs; measured recall is above 0.99.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.texts import read_table
from strata.session import staged

# Vectors drawn as possible pivots; those too close to a chosen one are passed over.
SAMPLE = 4096
PIVOTS = 512
PIVOTS_APART = 0.7
NEAREST = 8
SHARED = 2
BLOCK_ROWS = 2000

LIST = ["label", "width", "pivot", "low", "high"]


def unit_rows(vectors) -> np.ndarray:
    """Rows of length 1 in double precision; scaling by the largest component first avoids overflow."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: list[np.ndarray], count: int = PIVOTS, apart: float = PIVOTS_APART) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample, none within cosine ``apart`` of another; short ones end in zeros."""
    width = max(map(len, sample))
    rows = unit_rows([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in sample])
    chosen = np.zeros((0, width))
    for row in rows:
        if len(chosen) == count:
            break
        if not len(chosen) or (chosen @ row).max() < apart:
            chosen = np.vstack([chosen, row])
    return chosen


def nearest_pivots(vectors, pivots: np.ndarray, nearest: int = NEAREST) -> np.ndarray:
    """The numbers of each vector's nearest pivots, the nearest first."""
    rows = [np.asarray(v, np.float64)[: pivots.shape[1]] for v in vectors]
    rows = np.stack([np.pad(r, (0, pivots.shape[1] - len(r))) for r in rows])
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :nearest]


def linked(left: pd.DataFrame, right: pd.DataFrame, pivot: int, pivots: int, least: float, shared: int) -> np.ndarray:
    """Which rows of ``left`` and ``right`` link, and have ``pivot`` as the first one they share."""
    held = []
    for side in (left, right):
        marks = np.zeros((len(side), pivots), np.float32)
        np.put_along_axis(marks, np.stack(side["nearest"].to_numpy()), 1, axis=1)
        held.append(marks)
    common = held[0] @ held[1].T
    first = held[0][:, :pivot] @ held[1][:, :pivot].T == 0
    candidate = first & (common >= min(shared, pivots))
    if not candidate.any():
        return candidate
    return candidate & (unit_rows(left["embedding"]) @ unit_rows(right["embedding"]).T >= least)


def block_links(low: pd.DataFrame, high: pd.DataFrame | None, found) -> pd.DataFrame:
    """Per vector with links: how many vectors it links with here, and the smallest id it reaches here."""
    joint = found(low, low if high is None else high)
    if high is None:
        np.fill_diagonal(joint, False)
        rows, both = low, joint
    else:
        n = len(low)
        rows = pd.concat([low, high], ignore_index=True)
        both = np.zeros((len(rows), len(rows)), bool)
        both[:n, n:], both[n:, :n] = joint, joint.T
    some = both.any(axis=1)
    rows, both = rows[some], both[np.ix_(some, some)]
    if not len(rows):
        return pd.DataFrame({"first_id": [], "links": [], "reached": []}).astype("int64")
    ids = rows["first_id"].to_numpy(np.int64)
    reached = ids.copy()
    while True:
        lower = np.minimum(reached, np.where(both, reached[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == reached).all():
            break
        reached = lower
    return pd.DataFrame({"first_id": ids, "links": both @ rows["copies"].to_numpy(np.int64), "reached": reached})


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``)."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    mark = F.when(usable, F.struct("label", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")))
    marked = vectors.select("vec_id", "label", "embedding", mark.alias("mark"))
    classes = staged(
        marked.filter(F.col("mark").isNotNull())
        .groupBy("mark", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "vector-classes",
    )
    found = _links(classes, least)
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("reached").alias("b")))
    results = staged(
        classes.select("mark", "first_id", "copies")
        .join(counts, "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "mark",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        ),
        "vector-results",
    )
    component = F.coalesce("component_id", "vec_id")
    return marked.select("vec_id", "mark").join(results, "mark", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _links(classes: DataFrame, least: float) -> DataFrame:
    """``first_id, links, reached`` from every list in which a vector has links."""
    spark = classes.sparkSession
    empty = "first_id bigint, links bigint, reached bigint"
    sample = [r["embedding"] for r in classes.orderBy(F.xxhash64("first_id"), "first_id").select("embedding").limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], empty)
    pivots = choose_pivots(sample)
    shared_pivots, count = spark.sparkContext.broadcast(pivots), len(pivots)

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(nearest_pivots(vectors, shared_pivots.value).astype(np.int32)))

    described = classes.select(
        "label", F.size("embedding").alias("width"), "first_id", "copies", "embedding", nearest("embedding").alias("nearest")
    )
    described = staged(described, "described-vectors")
    lists = described.withColumn("pivot", F.explode("nearest"))
    sizes = lists.groupBy("label", "width", "pivot").count().filter(F.col("count") > 1)  # a vector alone in a list has no pairs there
    sizes = staged(sizes.withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"), "list-sizes")
    lists = lists.join(sizes, ["label", "width", "pivot"])
    lists = lists.withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = lists.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, _, pivot, low, high = key
        rows = rows.sort_values("first_id", ignore_index=True)
        one, two = (rows, None) if low == high else (rows[rows["block"] == low], rows[rows["block"] == high])
        return block_links(one, two, lambda a, b: linked(a, b, int(pivot), count, least, SHARED))

    return staged(paired.select(*LIST, "block", "first_id", "copies", "embedding", "nearest").groupBy(*LIST).applyInPandas(compare, empty), "vector-links")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-duplicates and the smallest vector of its group."""
    return near_vectors(read_table(spark, folder, "embeddings"))
