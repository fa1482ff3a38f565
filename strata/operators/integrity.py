"""Referential integrity as joins: keep rows with a parent, or list the ones without."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.skew import split_join


def keep_referenced(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_key: str = "id",
    hot: Sequence = (),
) -> DataFrame:
    """Child rows whose ``column`` equals some ``parent_key`` of ``parent``.

    A left-semi join: each child row appears at most once whatever the parent
    holds, and a NULL reference never matches.  ``hot`` lists child key values
    carrying a large share of rows; they are matched against a broadcast of
    just their parents.
    """
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    return split_join(child, keys, column, "left_semi", hot)


def keep_with_all(child: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Child rows that find a parent for every (column, parent, parent_key), each checked independently."""
    out = child
    for column, parent, parent_key in references:
        out = keep_referenced(out, column, parent, parent_key)
    return out


def reference_violations(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    relation: str,
    child_key: str = "id",
    parent_key: str = "id",
    hot: Sequence = (),
) -> DataFrame:
    """(relacao, id_filho, referencia) for non-NULL references matching no parent key; ``hot`` as for ``keep_referenced``."""
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    return (
        split_join(child.filter(F.col(column).isNotNull()), keys, column, "left_anti", hot)
        .select(
            F.lit(relation).alias("relacao"),
            F.col(child_key).alias("id_filho"),
            F.col(column).alias("referencia"),
        )
    )
