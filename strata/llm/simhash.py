"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Candidates come from pigeonring filtering.  The 64 bits are cut into a ring of
``max_bits + 2`` segments.  Two fingerprints within ``max_bits`` always have a
segment from which every chain of consecutive segments stays within its
proportional share of the budget: the first segment equal, the first two at most
one bit apart, and so on.  An index on the first segment and either half of the
second finds such pairs; the chain test then prunes them before the full
comparison.

Some index entries hold very many fingerprints, for example those of a text
with thousands of variants.  Emitting their pairs would cost the square of their
number, so such fingerprints are linked exactly through the points between them
instead: two fingerprints within ``max_bits`` share a point half-way.
"""

from __future__ import annotations

from itertools import combinations
from operator import or_
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.texts import map_texts, read_table
from strata.session import staged

BITS = 64
# Index entries with more fingerprints than this are linked through half-way points.
DENSE_ENTRY = 128


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set if over half of the shingles' XXH64 values (seed 42) have it.

    ASCII letters count as lower case and words end at ASCII white space.  A
    text of fewer words is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n, hash64 = min(shingle_words, len(words)), xxhash.xxh64_intdigest
    grams = zip(*(words[i:] for i in range(n)))
    hashes = np.fromiter((hash64(b" ".join(g), 42) for g in grams), np.uint64, len(words) - n + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` (key columns and ``text``) with ``fingerprint`` in place of the text; a null text counts as empty."""
    return map_texts(docs, lambda: lambda text: (fingerprint(text, shingle_words),), {"fingerprint": pa.int64()})


def _segment(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _ring(max_bits: int) -> list[tuple[int, int]]:
    """(start, width) of each segment."""
    count = max_bits + 2
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _entries(value: Column, max_bits: int) -> Column:
    """Index entries of a fingerprint: a segment with either half of the next one."""
    ring, found = _ring(max_bits), []
    for i, (start, width) in enumerate(ring):
        after, size = ring[(i + 1) % len(ring)]
        for half, (a, w) in enumerate(((after, size // 2), (after + size // 2, size - size // 2))):
            both = F.shiftleft(_segment(value, start, width), w).bitwiseOR(_segment(value, a, w))
            found.append(F.struct(F.lit(2 * i + half).alias("place"), both.alias("value")))
    return F.array(*found)


def _chain_holds(difference: Column, max_bits: int) -> Column:
    """Does some segment start chains that all stay within their share of ``max_bits``?"""
    ring = _ring(max_bits)
    apart = [F.bit_count(_segment(difference, *segment)) for segment in ring]
    starts = []
    for i in range(len(ring)):
        total, holds = F.lit(0), F.lit(True)
        for length in range(1, len(ring) + 1):
            total = total + apart[(i + length - 1) % len(ring)]
            holds = holds & (total <= max_bits * length // len(ring))
        starts.append(holds)
    return reduce(or_, starts)


def _masks(radius: int) -> Column:
    """All bit patterns with at most ``radius`` bits set."""
    patterns = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(BITS), r)]
    return F.array(*[F.lit(p - (1 << BITS) if p >> (BITS - 1) else p) for p in patterns])


def _links_through_points(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints of ``marks`` within ``max_bits``, in proportion to their number."""
    near, far = max_bits // 2, max_bits - max_bits // 2

    def points(radius: int) -> DataFrame:
        return marks.select(F.explode(_masks(radius)).alias("mask"), "fingerprint", "first_id").select(
            F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"), "first_id"
        )

    centre = points(near).groupBy("point").agg(F.min("first_id").alias("a"))
    return points(far).join(centre, "point").select("a", F.col("first_id").alias("b")).filter(F.col("a") != F.col("b"))


def fingerprint_links(marks: DataFrame, max_bits: int = 2, dense: int = DENSE_ENTRY) -> DataFrame:
    """Links ``a, b`` between ids of ``marks`` (distinct ``fingerprint`` with ``first_id``).

    Linked fingerprints are connected by these rows, directly or through others,
    if and only if a chain of fingerprints within ``max_bits`` connects them.
    """
    entries = staged(marks.select(F.explode(_entries(F.col("fingerprint"), max_bits)).alias("entry"), "fingerprint", "first_id"), "entries")
    crowded = staged(entries.groupBy("entry").count().filter(F.col("count") > dense).select("entry"), "crowded")
    sparse = entries.join(crowded, "entry", "left_anti")
    other = sparse.select("entry", F.col("fingerprint").alias("other"), F.col("first_id").alias("b"))
    difference = F.col("fingerprint").bitwiseXOR(F.col("other"))
    pairs = sparse.join(
        other,
        (sparse["entry"] == other["entry"])
        & (F.col("first_id") < F.col("b"))
        & _chain_holds(difference, max_bits)
        & (F.bit_count(difference) <= max_bits),
    ).select(F.col("first_id").alias("a"), "b")
    within = entries.join(crowded, "entry", "left_semi").select("fingerprint", "first_id").distinct()
    return pairs.unionByName(_links_through_points(within, max_bits))


def _with_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and further key columns) with ``fingerprint, component_id`` in place of the text."""
    marked = staged(fingerprints(docs, shingle_words), "fingerprints")
    # Fingerprints name the nodes, as ids may be missing or repeat over unrelated texts.  XXH64 maps 64-bit numbers one
    # to one and leaves an order that has nothing to do with the links, which takes fewer rounds.
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    marks = staged(marks.withColumn("first_id", F.xxhash64("fingerprint")), "marks")
    groups = connected_components(fingerprint_links(marks.select("fingerprint", "first_id"), max_bits))
    grouped = staged(
        marks.join(groups, F.col("first_id") == F.col("node"), "left").select(
            "fingerprint", "smallest", F.coalesce("component", "first_id").alias("component")
        ),
        "components",
    )
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return marked.join(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id reachable over fingerprints within
    ``max_bits``.  Rows with a null id get a component but never name one, unless
    all of its rows lack an id: then it is null.
    """
    return _with_components(docs.select("doc_id", "text"), shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def _text_digest() -> Column:
    """Equal for equal texts, which have equal fingerprints; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256))


def distinct_documents(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stand for their group: those with its smallest id, columns unchanged.

    Repeated rows of such a document stay, and so do groups in which no row has an id.
    A row goes only for its own text, never for that of another row with its id or without one.
    """
    found = _with_components(docs.select("doc_id", "text", _text_digest().alias("digest")), shingle_words, max_bits)
    copies = found.filter(F.col("component_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("component_id")))
    copies = copies.select(F.col("doc_id").alias("_copy"), F.col("digest").alias("_digest")).distinct()
    same_row = F.col("doc_id").eqNullSafe(F.col("_copy")) & (_text_digest() == F.col("_digest"))
    return docs.join(copies.hint("shuffle_hash"), same_row, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document of its group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
