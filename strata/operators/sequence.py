"""Dense, ordered ids for appended rows (the load log's generated key)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpointed

_LOCAL_BITS = 33


def with_sequence_ids(
    df: DataFrame, order_by: Sequence[str | Column], start: int, name: str = "id", partitions: int = 8
) -> DataFrame:
    """Prepend ``name`` = start + 1, start + 2, ... following ``order_by``.

    Rows are range-partitioned and sorted on ``order_by``, so partition ``p``
    holds a contiguous run of the order and ``monotonically_increasing_id``
    encodes (p, position in p).  The rows are checkpointed to fix that
    placement, one small job counts the rows of each partition (at most
    ``partitions`` numbers reach the driver), and each row's id is its
    partition's offset plus its position.  No task ever holds more than its
    own partition.  Ties in ``order_by`` get distinct ids in an unspecified
    order.
    """
    cols = list(df.columns)
    placed = (
        df.repartitionByRange(partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    placed = checkpointed(placed)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    sizes = {r["_p"]: r["_n"] for r in placed.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = {}, start
    for p in sorted(sizes):
        offsets[p] = running
        running += sizes[p]
    if not offsets:
        return placed.select(F.lit(None).cast("int").alias(name), *cols)
    offset_map = F.create_map(*[x for p in sorted(offsets) for x in (F.lit(p), F.lit(offsets[p]))])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    ident = (offset_map[part] + local + 1).cast("int")
    return placed.select(ident.alias(name), *cols)
