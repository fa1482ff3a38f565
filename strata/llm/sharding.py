"""Sharding by longest-processing-time scheduling: near-equal bytes, groups kept together.

Groups are taken from the largest to the smallest, each to the shard with the
fewest bytes so far, which a heap yields.  The heap handles a bounded number of
items whatever the corpus: groups over a fixed share of all bytes one by one, all
others in bundles of similar size made by a hash.

Defined results: documents with equal texts are a group; null and empty texts are
one; a group larger than a shard's share fills a shard by itself; repeated rows
each get a slot of their own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.texts import read_table
from strata.session import staged

OVERHEAD_BYTES = 16
# A shard is filled from about so many bundles, and its slots are numbered in so many cells.
BUNDLES_PER_SHARD = 256
CELLS_PER_SHARD = 1024


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: largest first, always to the least-loaded shard; ties go to the first."""
    heap, shard_of = [(0, s) for s in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[i], shard))
        shard_of[i] = shard
    return shard_of


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` in bytes and ``together``, the digest of the text that keeps a group in one shard."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + OVERHEAD_BYTES
    return docs.withColumns({"size": size, "together": F.unhex(F.md5(text.cast("binary")))})


def shard_plan(sized: DataFrame, shards: int) -> DataFrame:
    """``together, bundle, shard``: large groups have their digest, bundles their number; at most twice ``shards * BUNDLES_PER_SHARD`` rows."""
    spark, bundles = sized.sparkSession, shards * BUNDLES_PER_SHARD
    groups = staged(sized.groupBy("together").agg(F.sum("size").alias("size")), "groups")
    share = (groups.agg(F.sum("size")).first()[0] or 0) / bundles
    large = groups.filter(F.col("size") > share).select("together", F.lit(None).cast("bigint").alias("bundle"), "size")
    small = groups.filter(F.col("size") <= share).groupBy(_bundle(bundles).alias("bundle")).agg(F.sum("size").alias("size"))
    small = small.select(F.lit(None).cast("binary").alias("together"), "bundle", "size")
    items = large.unionByName(small).orderBy("together", "bundle").collect()
    shard_of = schedule([r["size"] for r in items], shards)
    rows = [(r["together"], r["bundle"], s) for r, s in zip(items, shard_of)]
    return spark.createDataFrame(rows, "together binary, bundle bigint, shard int")


def _bundle(bundles: int):
    return F.pmod(F.xxhash64("together"), F.lit(bundles))


def with_shard(sized: DataFrame, plan: DataFrame, shards: int) -> DataFrame:
    """``sized`` with ``shard``.  Both sides of the plan are bounded, so they are broadcast."""
    large = plan.filter(F.col("together").isNotNull()).select("together", F.col("shard").alias("_own"))
    small = plan.filter(F.col("together").isNull()).select(F.col("bundle").alias("_bundle"), F.col("shard").alias("_shared"))
    joined = sized.join(F.broadcast(large), "together", "left").withColumn("_bundle", _bundle(shards * BUNDLES_PER_SHARD))
    joined = joined.join(F.broadcast(small), "_bundle", "left")
    return joined.withColumn("shard", F.coalesce("_own", "_shared")).select(*sized.columns, "shard")


def with_slot(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``, counting each shard's rows from 0 without gaps.

    A shard's rows are numbered in cells by a hash of the id, each from where the
    cells before it end, so no task holds a whole shard.
    """
    celled = placed.withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS_PER_SHARD)).cast("int"))
    cells = celled.groupBy("shard", "_cell").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(W.partitionBy("shard").orderBy("_cell").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = cells.select("shard", "_cell", before.alias("_start"))
    numbered = celled.withColumn("_n", F.row_number().over(W.partitionBy("shard", "_cell").orderBy("doc_id")))
    joined = numbered.join(F.broadcast(starts), ["shard", "_cell"])
    return joined.withColumn("slot", F.col("_start") + F.col("_n") - 1).select(*placed.columns, "slot")


def sharded_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` with the shard of each row; the texts are read in place and not exchanged."""
    clean = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    sized = measured(clean).drop("text")
    plan = shard_plan(sized.drop("row"), shards)
    placed = with_shard(sized, plan, shards)
    return placed.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "shard"], "shard")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, by near-equal bytes."""
    docs = read_table(spark, folder, "documents")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    sized = staged(measured(docs).select("doc_id", "size", crc.alias("text_crc32"), "together"), "document-sizes")
    placed = with_slot(staged(with_shard(sized, shard_plan(sized, shards), shards), "placed"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
