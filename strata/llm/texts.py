"""Shared ground of the text operators: reading tables, mapping texts in tasks, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DDL = {pa.bool_(): "boolean", pa.int32(): "int", pa.int64(): "bigint", pa.float64(): "double", pa.string(): "string", pa.binary(): "binary"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(
    df: DataFrame, start: Callable[[], Callable[[bytes], tuple]], fields: Mapping[str, pa.DataType], text: str = "text"
) -> DataFrame:
    """``df`` with its text column replaced by ``fields``, computed from the text's UTF-8 bytes.

    ``start`` runs once per task and returns the function that maps one text to
    one value per field.  Texts cross to Python as Arrow buffers, are handled
    one at a time, and a null text counts as empty.  A column of ``df`` named like
    a field is replaced by it.
    """
    keys = [c for c in df.columns if c != text and c not in fields]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema])
    added = ", ".join(f"`{name}` {_DDL[kind]}" for name, kind in fields.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = start()
        for batch in batches:
            rows = [value(x.as_py() or b"") for x in batch.column(len(keys))]
            columns = list(zip(*rows)) or [()] * len(fields)
            arrays = [pa.array(c, kind) for c, kind in zip(columns, fields.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *arrays], [*keys, *fields])

    return df.select(*keys, F.col(text).cast("binary").alias(text)).mapInArrow(run, ", ".join(filter(None, [schema, added])))


def text_value(start: Callable[[], Callable[[bytes], object]], kind: pa.DataType, text: str = "text") -> Column:
    """A column with one value for each text, for filters that leave the other columns in the JVM.

    ``start`` and nulls are as for ``map_texts``.
    """

    @F.arrow_udf(_DDL[kind])
    def value(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = start()
        for batch in batches:
            yield pa.array([of(x.as_py() or b"") for x in batch], kind)

    return value(F.col(text).cast("binary"))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of documents whose labels never train a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int
) -> tuple[list[bytes], list[int]]:
    """Up to ``per_class`` labelled texts of either class, in a fixed order, for fitting a model.

    Labels are picked by a hash of their document id, so the sample doesn't
    depend on how the tables are laid out.  Both bounds limit what reaches the
    driver: at most ``2 * per_class`` texts of at most ``longest`` bytes.
    Labels other than 0 and 1 and labels without a document are left out.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.filter(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = [known.filter(F.col("label") == v).orderBy(*order).limit(per_class) for v in (0, 1)]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.octet_length("text") <= longest)
    rows = (
        texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .dropDuplicates(["doc_id", "label"])
        .orderBy(*order)
        .select("text", "label")
        .limit(2 * per_class)
        .collect()
    )
    return [bytes(r["text"]) for r in rows], [r["label"] for r in rows]
