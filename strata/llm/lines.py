"""Line dedup: drop lines that several documents share, but for one copy.

Lines are exploded, normalised and hashed; documents are counted per hash; lines
over the threshold go from every document but the one with the smallest id; the
rest is put together again by position.  Everything is a DataFrame expression.

Defined results: a null or empty text is one empty line; documents with a null id
count as one more document with the largest id; repeated rows of one document
count once and lose the same lines.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table
from strata.session import staged

WHITE_SPACE = " \t\n\v\f\r"
LAST_ID = 2**63 - 1


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for each row of ``docs`` (``doc_id, text``), ``text`` without the dropped lines.

    Lines are compared without white space at their ends and with A-Z in lower
    case; keys under ``min_length`` characters always stay.
    """
    # The text's hash tells rows apart that carry the same id by mistake.
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    lines = keyed.select("id", "mark", F.posexplode(F.split("text", "\n")).alias("place", "line")).select("id", "mark", "place", key.alias("key"))
    # Two hashes with different seeds stand for a key.
    hashed = lines.filter(F.char_length("key") >= min_length).select(
        "id", "mark", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )
    hashed = staged(hashed, "lines")
    documents = hashed.select("h1", "h2", "id").distinct().groupBy("h1", "h2")
    shared = documents.agg(F.count("*").alias("n"), F.min("id").alias("keeper")).filter(F.col("n") >= min_documents)
    shared = staged(shared.drop("n"), "shared-lines")
    extra = hashed.join(shared, ["h1", "h2"]).filter(F.col("id") != F.col("keeper"))
    dropped = extra.groupBy("id", "mark").agg(F.collect_set("place").alias("dropped"))

    def without(lines, dropped):
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n")

    # The outer transform binds the split text to a name, so that it is split once and not for each line.
    rest = F.transform(F.array(F.split("text", "\n")), lambda lines: without(lines, F.col("dropped")))[0]
    joined = keyed.join(dropped.hint("shuffle_hash"), ["id", "mark"], "left")
    return joined.select(
        F.when(F.col("id") < LAST_ID, F.col("id")).alias("doc_id"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, and the digest of what is kept."""
    kept = drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
