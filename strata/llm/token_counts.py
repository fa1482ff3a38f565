"""Token counts through a digest cache: a text is encoded once per tokenizer, ever.

The cache maps (digest of the text, digest of the tokenizer) to a count.  A run
joins its documents to it, encodes one copy of each text that misses, appends
those counts and reads every document's count from the cache.  The tokenizer's
digest covers its vocabulary file and the library's version, so a new version
never reads old counts.

The only normalisation that can't change a count is applied before digesting: a
null text counts as empty.  Rows whose id is null or repeated each get their own
text's count.  A run that stops while appending leaves valid counts behind.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import map_texts, read_table
from strata.session import new_run_folder, staged

CACHE_COLUMNS = "text_digest binary, tokenizer string, n_tokens bigint"


def tokenizer_digest(model: bytes) -> str:
    return hashlib.sha256(f"sentencepiece {sentencepiece.__version__}\n".encode() + model).hexdigest()


def encode_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """``texts`` with ``n_tokens`` in place of ``text``; no begin, end or padding tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def start():
        encode = sentencepiece.SentencePieceProcessor(model_proto=shared.value).encode
        return lambda text: (len(encode(text.decode("utf-8", "replace"))),)

    return map_texts(texts, start, {"n_tokens": pa.int64()})


def token_counts(docs: DataFrame, model: bytes, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (``doc_id, text``), filling the cache at ``cache``."""
    spark, version = docs.sparkSession, tokenizer_digest(model)
    spark.createDataFrame([], CACHE_COLUMNS).write.mode("ignore").parquet(cache)

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_COLUMNS).parquet(cache).filter(F.col("tokenizer") == version)
        return stored.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce("text", F.lit(""))
    digested = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_digest"))
    keys = staged(digested.select("doc_id", "text_digest", F.octet_length("text").cast("bigint").alias("n_bytes")), "text-keys")
    # One row per text before the join, so that a text with many copies doesn't fill a task.
    misses = keys.groupBy("text_digest").agg(F.min("doc_id").alias("first_id")).join(cached(), "text_digest", "left_anti")
    texts = digested.join(
        misses.withColumnRenamed("text_digest", "missing").hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_digest") == F.col("missing")),
        "left_semi",
    )
    counted = encode_counts(texts.select("text_digest", "text"), model)
    counted.select("text_digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    # Staged, because Spark only splits a text with many copies over several tasks if the join reads plain exchanges.
    counts = staged(cached(), "token-counts").hint("merge")
    return keys.join(counts, "text_digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None, cache: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``model_path`` defaults to piece_bpe_32k.model in ``$TOKENIZER_DIR``;
    without ``cache`` a run keeps a cache of its own.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = token_counts(docs, model, cache or new_run_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
