"""Mix sources to target weights by entropy balancing.

Every source has a target of tokens.  Among all document rates that meet the
targets, entropy balancing takes those closest to 1 in relative entropy, each
token counting as one observation.  Its convex dual has one multiplier for each
source, a document's rate is the exponential of its source's multiplier, and
Newton steps find the multipliers for all sources at once.  Rates become whole
copies: each document gets the rate's whole part, and documents in hash order get
one more until the source's tokens are used up; one last document per source is
then added or removed if that comes closer to the target.

Defined results: a null text has no tokens; documents with a null source are a
source of their own, the last; sources without tokens keep one copy of each
document; repeated rows get equal copies; reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.texts import read_table
from strata.operators.sequence import with_sequence_ids
from strata.session import staged

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
# Newton steps from rate 1; each lowers the multiplier by up to 1, so rates down to exp(-60) converge.
NEWTON_STEPS = 64
# Documents have a place between 0 and 2^31 in their source's order, found first by its upper bits.
ORDER_BITS, BUCKET_BITS = 31, 12


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words of the text) and ``place`` (its order among documents, from id and size)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.octet_length("text")), 64 - ORDER_BITS)
    return docs.withColumns({"size": size, "place": place})


def source_targets(sized: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target``: sources in code point order (null last) take ``weights`` in turn.

    Targets add up to all tokens.  None exceeds ``MOST_COPIES`` times its source;
    what a source can't use goes to the others by weight, until all fit.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_sequence_ids(totals, [F.col("source").asc_nulls_last()], start=0, name="rank")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights)).cast("int"))
    sources = staged(ranked.select("source", "source_size", weight.alias("weight")), "sources")
    most = F.col("source_size") * float(MOST_COPIES)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > most
        r = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, most).otherwise(0.0)).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("free"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if r["capped"] == capped or not r["free"]:
            break
        level, capped = ((r["all"] or 0) - r["used"]) / r["free"], r["capped"]
    return sources.select("source", "source_size", F.least(F.col("weight") * level, most).alias("target"))


def balanced_rate(size: Column, target: Column) -> Column:
    """The rate exp(multiplier) that solves the dual for a source: ``size * exp(multiplier) = target``."""

    def newton(multiplier: Column, _: Column) -> Column:
        expected = size * F.exp(multiplier)
        return multiplier - (expected - target) / expected

    rate = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), newton))
    whole = F.round(rate)
    return F.when(size == 0, 1.0).when(F.abs(rate - whole) < 1e-9, whole).otherwise(rate)


def mixing_plan(sized: DataFrame) -> DataFrame:
    """One row per source: its target and how its documents' copies follow from ``size`` and ``place``."""
    rate = balanced_rate(F.col("source_size"), F.col("target"))
    rates = staged(
        source_targets(sized).withColumn("rate", rate).withColumns(
            {"copies": F.floor("rate").cast("bigint"), "goal": (F.col("rate") - F.floor("rate")) * F.col("source_size")}
        ),
        "rates",
    )
    bucket = F.shiftrightunsigned("place", ORDER_BITS - BUCKET_BITS)
    buckets = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("tokens"))
    upto = F.sum("tokens").over(W.partitionBy("source").orderBy("bucket"))
    # The bucket in which the source's extra tokens run out, and what is left of them there.
    last = (
        _with_source(buckets.withColumn("upto", upto), rates.select("source", "goal"))
        .filter((F.col("upto") >= F.col("goal")) & (F.col("upto") - F.col("tokens") < F.col("goal")))
        .groupBy("source")
        .agg(F.min("bucket").alias("bucket"), F.min(F.col("goal") - F.col("upto") + F.col("tokens")).alias("left"))
    )
    last = staged(last, "last-buckets")
    within = _with_source(sized.select("source", "size", "place", bucket.alias("own")), last).filter(F.col("own") == F.col("bucket"))
    running = F.sum("size").over(W.partitionBy("source").orderBy("place")) - F.col("size") / 2
    cut = within.withColumn("fits", running <= F.col("left")).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), F.shiftleft(F.min("own"), ORDER_BITS - BUCKET_BITS) - 1).alias("cut")
    )
    plan = staged(_with_source(rates, cut, "left").withColumn("cut", F.coalesce("cut", F.lit(-1))), "mixing-plan")
    return _with_last_correction(sized, plan)


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null matching null."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _copies() -> Column:
    return F.col("copies") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)


def _with_last_correction(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to the plan the one document of each source whose extra or missing copy brings it closest to the target."""
    drawn = _with_source(sized.select("source", "size", "place"), plan).withColumn("drawn", _copies())
    off = drawn.groupBy("source").agg(F.max("target").alias("goal"), F.sum(F.col("drawn") * F.col("size")).alias("taken"))
    off = staged(off.select("source", F.round(F.col("goal") - F.col("taken")).cast("bigint").alias("off")), "residuals")
    able = F.when(F.col("off") > 0, F.col("drawn") < MOST_COPIES).otherwise(F.col("drawn") > 0)
    miss = F.abs(F.col("size") - F.abs("off"))
    # Distance and place in one number, so that the minimum is found before rows are exchanged.
    ranked = F.shiftleft(miss, ORDER_BITS).bitwiseOR(F.col("place"))
    best = _with_source(drawn, off).filter(able & (miss < F.abs("off"))).groupBy("source", "off").agg(F.min(ranked).alias("best"))
    chosen = best.select(
        "source",
        F.col("best").bitwiseAND(F.lit((1 << ORDER_BITS) - 1)).alias("fix_place"),
        F.signum("off").cast("bigint").alias("fix"),
    )
    return staged(_with_source(plan, chosen, "left"), "mixing-plan")


def apply_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies`` of each document."""
    fix = F.when(F.col("place") == F.col("fix_place"), F.col("fix")).otherwise(0)
    joined = _with_source(sized, plan.withColumnRenamed("copies", "_whole"))
    copies = F.col("_whole") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0) + fix
    copies = F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), copies))
    return joined.select(*sized.columns, "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged."""
    sized = measured(docs.select("doc_id", "source", "text")).select("source", "size", "place")
    plan = mixing_plan(staged(sized, "document-sizes"))
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", "text")
    taken = apply_plan(measured(inner).select("row", "source", "size", "place"), plan)
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, its source's size and target, and the tokens that the mix takes from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = staged(measured(docs).drop("text"), "document-sizes")
    taken = apply_plan(sized, mixing_plan(sized))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
