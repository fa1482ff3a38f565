"""Clustering of vectors around centroids (Lloyd's algorithm) in exact integer arithmetic.

Components are scaled to integers, so distances and sums don't depend on the
order in which Spark adds them, and a rerun gives the same clusters.  Each round
assigns every vector to its nearest centroid with array expressions over literal
centroids, then sums each component by cluster.  Only those sums, one row for each
cluster, reach the driver; map-side partial sums keep a cluster with most of the
vectors from filling one task.

Defined results: null vectors and those with another number of components or with
a null or non-finite one are left out; rows with a null or repeated id are
clustered like any other, but a null id seeds a centroid only if ids run out.
With fewer vectors than centroids there are fewer clusters, and none without
vectors.  Scaled components are held within ``LARGEST``, so that distances fit,
and distance sums within ``LONGEST_SUM``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table
from strata.session import staged

LARGEST = 2**27  # sum of 64 squared differences stays below 2**63
LONGEST_SUM = 2**63 - 1

Centroids = list[list[int]]


def integer_components(vector: Column, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector that can't be clustered."""
    value = vector.cast("array<double>")
    sound = (F.size(value) == size) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(
        sound, F.transform(value, lambda x: F.floor(F.least(F.greatest(x * scale, F.lit(-LARGEST)), F.lit(LARGEST))).cast("bigint"))
    )


def first_centroids(vectors: DataFrame, k: int, seed: int) -> Centroids:
    """The ``k`` vectors whose ids hash smallest."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [row[0] for row in vectors.orderBy(order.asc_nulls_last(), "components").limit(k).select("components").collect()]


def nearest(components: Column, centroids: Centroids) -> Column:
    """``struct<distance, cluster>`` of the nearest centroid; the smaller number wins a tie."""

    def distance(centroid: Sequence[int]) -> Column:
        other = F.array(*[F.lit(x).cast("bigint") for x in centroid])
        squares = F.zip_with(components, other, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(j).alias("cluster")) for j, c in enumerate(centroids)
    ]))


def moved_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    assigned = vectors.select(nearest(F.col("components"), centroids)["cluster"].alias("cluster"), "components")
    sums = [F.sum(F.col("components")[i]) for i in range(len(centroids[0]))]
    moved = list(centroids)
    for cluster, count, *totals in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, size: int, scale: int = 256, seed: int = 0, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, Centroids]:
    """(``key, cluster, distance`` of every vector that can be clustered, the final centroids in scaled integers)."""
    components = integer_components(F.col(vector), size, scale)
    whole = staged(
        vectors.select(F.col(key).alias("id"), components.alias("components")).filter(F.col("components").isNotNull()), "components"
    )
    centroids = first_centroids(whole, k, seed)
    if not centroids:
        return whole.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    for _ in range(rounds):
        moved = moved_centroids(whole, centroids)
        if moved == centroids:  # further rounds would change nothing
            break
        centroids = moved
    best = whole.select(F.col("id").alias(key), nearest(F.col("components"), centroids).alias("best"))
    return best.select(key, "best.cluster", "best.distance"), centroids


def embedding_clusters(spark: SparkSession, folder: str, k: int = 40, rounds: int = 5) -> DataFrame:
    """The cluster of every 64-component embedding, with how tight its cluster and the whole clustering are."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), k, rounds, size=64, seed=2)
    found = staged(found, "clusters")
    spread = [(j, int(x)) for j, x in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()]
    total = min(sum(inertia for _, inertia in spread), LONGEST_SUM)
    clusters = spark.createDataFrame(
        [(j, min(inertia, LONGEST_SUM), total, hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for j, inertia in spread],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
