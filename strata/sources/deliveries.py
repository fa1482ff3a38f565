"""Raw delivery tables: every delivered row with the file it came in.

A landing folder holds one Parquet table per entity (``associado``, ``conta``,
``cartao``, ``movimento``), each row tagged with ``nome_arquivo`` and, for
transactions, the landing time ``recebido_em``.  Reads select the declared
raw columns by name, so Parquet column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.specs import ENTITIES, LOAD_LOG_SCHEMA, EntitySpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, spec: EntitySpec) -> DataFrame:
    """The raw rows of one entity, in the declared raw types."""
    df = spark.read.parquet(table_path(folder, spec.name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.raw_schema().fields])


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {e.name: read_raw(spark, folder, e) for e in ENTITIES}


def read_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """A load log left by earlier runs, in the stored log types."""
    df = spark.read.parquet(table_path(folder, "metadados_cargas"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOAD_LOG_SCHEMA.fields])


def files_before(raw: DataFrame, cut: str, inclusive: bool = False) -> DataFrame:
    """Rows of files whose name sorts (byte order) before ``cut`` (or at it when inclusive)."""
    c = F.col("nome_arquivo")
    return raw.filter(c <= F.lit(cut) if inclusive else c < F.lit(cut))


def files_from(raw: DataFrame, cut: str) -> DataFrame:
    return raw.filter(F.col("nome_arquivo") >= F.lit(cut))
