"""Groups of members linked by cards on each other's accounts (connected components).

Two members are linked when one holds a card on an account the other owns.
Components are found by min-label propagation over the edge list: every
member starts with its own id as label and repeatedly takes the smallest label
among itself and its neighbours.  Each round is a join of edges with labels
plus a partially aggregated ``min`` per member, so a member with very many
links is combined map-side rather than gathered in one task.  Labels are
staged after every round to cut lineage; the loop ends when no label changes,
after at most (longest shortest path) rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import pipeline
from strata.plans.layers import Warehouse
from strata.session import new_run_folder
from strata.sources.deliveries import read_all_raw


def member_links(accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between card holder and account owner, both directions, no self-links."""
    holder_owner = cards.select(F.col("id_conta"), F.col("id_associado").alias("holder")).join(
        accounts.select(F.col("id").alias("id_conta"), F.col("id_associado").alias("owner")), "id_conta"
    ).filter(F.col("holder") != F.col("owner"))
    pairs = holder_owner.select(F.col("holder").alias("src"), F.col("owner").alias("dst")).distinct()
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, wh: Warehouse) -> DataFrame:
    """(node, label) where label is the smallest node id of the node's component; only nodes with edges.

    Every round lowers at least one label or ends the loop, so it stops after
    at most (longest shortest path) rounds; there is no round cap that could
    cut a long chain short.
    """
    labels = wh.stage("cc-labels-0", edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    for i in itertools.count(1):
        offered = edges.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        merged = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        updated = wh.stage(f"cc-labels-{i}", merged)
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels
    return labels


def shared_card_member_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Members in groups of two or more linked by cards on others' accounts: group (smallest id) and size."""
    wh = Warehouse(spark, new_run_folder(spark, "groups"))
    s = pipeline.silver_snapshot(spark, read_all_raw(spark, folder), wh=wh)
    edges = wh.stage("links", member_links(s["conta"], s["cartao"]))
    labels = connected_components(edges, wh)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("int").alias("id_associado"),
        F.col("label").cast("int").alias("grupo"),
        F.col("tamanho").cast("bigint"),
    )
