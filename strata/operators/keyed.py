"""Keyed-table operators: latest version per key, and upsert of a batch.

Applying batches in order, each replacing whole rows by key, leaves for every
key the row of the last batch that carried it.  ``latest_by_key`` computes that
state directly with one partially aggregated ``max_by`` over all batches, so
a history of many files is one shuffle rather than a loop of per-file merges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order_by: str | Column) -> DataFrame:
    """For each key, the row with the largest ``order_by`` value (whole row, NULLs included).

    Rows with a NULL key are dropped: they cannot be addressed.  Ties on
    ``order_by`` within one key are the caller's responsibility (an accepted
    delivery file holds each key once).
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.filter(cond)
        .groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_by) if isinstance(order_by, str) else order_by).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
        .select(*df.columns)
    )


def merge_upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Stored rows not in the batch, plus every batch row: insert new keys, replace matched ones.

    Matched rows are replaced whole, NULLs included; nothing is deleted.  The
    batch must hold each key once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
