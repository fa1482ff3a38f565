"""Delivery-file checks: one verdict per file, and the rows behind each verdict.

A delivery file is one batch.  It is rejected whole when any row has a NULL
key, a key that occurs twice in the file (an exact repeated row included), or
a value its stored column cannot hold.  The checks are two map-side-combined
aggregations, first per (file, key) and then per file, so neither a very large
file nor a key repeated many times pins its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.specs import FILE_COLUMN, LANDED_COLUMN, EntitySpec

NULL_KEY = "id_nulo"
REPEATED_KEY = "id_repetido"
OUT_OF_BOUNDS = "fora_do_limite"


def key_counts(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows per (file, key), with whether any of them holds an unstorable value.

    NULL keys of one file fall into one group.  A row without a file name can't
    be accepted or rejected with its file, so it is an error.
    """
    landed = F.col(LANDED_COLUMN) if spec.landed else F.lit(None).cast("timestamp_ntz")
    flagged = raw.select(
        F.coalesce(F.col(FILE_COLUMN), F.raise_error(F.lit(f"a row of {spec.name} has no delivery file name"))).alias(FILE_COLUMN),
        F.col(spec.key).alias("_key"),
        spec.out_of_bounds().alias("_oob"),
        landed.alias("_landed"),
    )
    return flagged.groupBy(FILE_COLUMN, "_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("_oob").alias("_oob"),
        F.max("_landed").alias("_landed"),
    )


def verdict(null_key: Column, repeated: Column, oob: Column) -> Column:
    """First failing rule, in the order NULL key, repeated key, out of bounds."""
    return (
        F.when(null_key, F.lit(NULL_KEY))
        .when(repeated, F.lit(REPEATED_KEY))
        .when(oob, F.lit(OUT_OF_BOUNDS))
    )


def file_verdicts(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per delivery file of ``raw``.

    Columns: tabela_carga, nome_arquivo, linhas (rows, repeats included),
    ids_distintos (distinct non-NULL keys), aceito, motivo (NULL when accepted)
    and recebido_em (landing time when the table records one, else NULL).
    """
    per_key = key_counts(raw, spec)
    per_file = per_key.groupBy(FILE_COLUMN).agg(
        F.sum("_rows").alias("linhas"),
        F.count("_key").alias("ids_distintos"),
        F.max(F.col("_key").isNull()).alias("_null"),
        F.max(F.col("_key").isNotNull() & (F.col("_rows") > 1)).alias("_rep"),
        F.max("_oob").alias("_oob"),
        F.max("_landed").alias(LANDED_COLUMN),
    )
    motivo = verdict(F.col("_null"), F.col("_rep"), F.col("_oob"))
    out = per_file.select(
        F.lit(spec.bronze_table).alias("tabela_carga"),
        FILE_COLUMN,
        F.col("linhas").cast("bigint").alias("linhas"),
        F.col("ids_distintos").cast("bigint").alias("ids_distintos"),
        motivo.isNull().alias("aceito"),
        motivo.alias("motivo"),
        LANDED_COLUMN,
    )
    return out


def key_violations(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """(tabela, nome_arquivo, id, ocorrencias) for NULL keys and keys repeated within a file."""
    return (
        key_counts(raw, spec)
        .filter(F.col("_key").isNull() | (F.col("_rows") > 1))
        .select(
            F.lit(spec.name).alias("tabela"),
            FILE_COLUMN,
            F.col("_key").cast("bigint").alias("id"),
            F.col("_rows").cast("bigint").alias("ocorrencias"),
        )
    )


def bounds_violations(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per raw row and column whose value cannot be stored.

    Columns: tabela, nome_arquivo, id (raw), coluna, valor (offending value as text).
    """
    cells = []
    for f in spec.bounded_fields():
        value = _value_text(f)
        cells.append(
            F.when(f.out_of_bounds(), F.struct(F.lit(f.name).alias("coluna"), value.alias("valor")))
        )
    found = F.filter(F.array(*cells), lambda x: x.isNotNull())
    return (
        raw.select(F.lit(spec.name).alias("tabela"), FILE_COLUMN, F.col(spec.key).cast("bigint").alias("id"),
                   F.explode(found).alias("_v"))
        .select("tabela", FILE_COLUMN, "id", "_v.coluna", "_v.valor")
    )


def _value_text(f) -> Column:
    c = F.col(f.name)
    if f.money:
        # Shortest decimal text of the double, without exponent notation.
        short = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,10)").cast("string"), r"0+\z", ""), r"\.\z", "")
        # Beyond the decimal type: the digits of "1.5E30" with zeros up to the exponent.
        text, power = c.cast("string"), r"^(-?\d)\.(\d+)E(\d+)$"
        sign = F.when(c < 0, "-").otherwise("")
        digits = F.abs(F.regexp_extract(text, power, 1).try_cast("int")).cast("string")
        whole = F.rpad(F.concat(digits, F.regexp_extract(text, power, 2)), F.regexp_extract(text, power, 3).try_cast("int") + 1, F.lit("0"))
        return F.coalesce(short, F.concat(sign, whole), text)
    return c.cast("string")
