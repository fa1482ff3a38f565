"""Clusters against a plain re-computation of the same rounds."""

import hashlib
import math
import random

from strata.llm import centroids


def plain_clusters(rows, k, rounds):
    """vec_id, cluster and distance of each usable vector, and the centroids, one vector at a time."""
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        best = assign()
        for j in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(kept, best) if c == j]
            if own:
                centres[j] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, c, d) for (i, _), (d, c) in zip(kept, assign())], centres


def vectors(n):
    pick = random.Random(5)
    rows = [(i, [float(round(pick.gauss(i % 3, 1), 2)) for _ in range(64)]) for i in range(n)]
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [float("nan")] * 64, [0.0] * 63 + [float("-inf")]]
    # Ties, a repeated row and rows without an id.
    return rows + list(enumerate(odd, 1000)) + [(2000, [0.5] * 64), (2001, [0.5] * 64), (2001, [0.5] * 64), (None, [-0.001] * 64)]


def table(spark, rows, folder):
    """Embeddings with further columns named like the operator's own."""
    spark.createDataFrame([(i, v, 1, "x", None) for i, v in rows], "vec_id long, embedding array<double>, cluster int, components string, id int").write.parquet(
        f"{folder}/embeddings.parquet"
    )


def test_clusters_equal_plain_recomputation(spark, tmp_path):
    rows = vectors(120)
    table(spark, rows, tmp_path)
    got = centroids.embedding_clusters(spark, str(tmp_path), k=7, rounds=3)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    found, centres = plain_clusters(rows, 7, 3)
    expected = [
        (i, c, d, sum(x for _, o, x in found if o == c), sum(x for _, _, x in found), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
        for i, c, d in found
    ]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_few_or_no_vectors(spark, tmp_path):
    table(spark, [(1, [1.0] * 64), (2, [2.0] * 64), (3, None)], tmp_path / "few")
    assert sorted(r[:3] for r in map(tuple, centroids.embedding_clusters(spark, str(tmp_path / "few")).collect())) in ([(1, 0, 0), (2, 1, 0)], [(1, 1, 0), (2, 0, 0)])
    table(spark, [(3, None)], tmp_path / "none")
    assert centroids.embedding_clusters(spark, str(tmp_path / "none")).collect() == []


def test_huge_components_are_held_within_bounds(spark):
    df = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found, centres = centroids.cluster_vectors(df, 2, 1, size=2)
    assert sorted(map(max, centres)) == [0, centroids.LARGEST] and {r["distance"] for r in found.collect()} == {0}


def test_rounds_use_no_python_workers(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, _ = centroids.cluster_vectors(df, 2, 1, size=2)
    assert "Python" not in found._jdf.queryExecution().toString()
