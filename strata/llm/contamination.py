"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the benchmark's items.  A document's
words stream through it; after each word it knows the longest run ending there
that some item contains.  A run of at least a window's length, or a whole item
that is shorter than a window, marks its words as hit.  Documents whose hit words
exceed a share of all words are contaminated, and the marked spans can be cut out.

Words are runs of letters, digits and all characters beyond ASCII, A-Z in lower
case.  Defined results: null or empty texts have no words and are clean; items
without words match nothing; items with the same id count once; repeated rows get
equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import map_texts, read_table, text_value

WINDOW_WORDS = 13
# A text is contaminated if at least one word in so many is hit.
SHARE = 20
# Words of the benchmark that one automaton holds; more items go to further automata, which bounds what is broadcast.
AUTOMATON_WORDS = 400_000

# Bytes outside words become spaces, capital letters small ones.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of words of several items, and which items hold each window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, w) for item, text in items if (w := words(text))]
        coded = [(item, [self.numbers.setdefault(x, len(self.numbers)) for x in w]) for item, w in texts]
        for _, sequence in coded:
            last = 0
            for number in sequence:
                last = self._extend(last, number)
        self.shortest = min([window, *(len(s) for _, s in coded)])
        # Items by the state of each of their windows.  A state holds one run of each length, so state and length name it.
        self.items: dict[tuple[int, int], set[str]] = {}
        for item, sequence in coded:
            size = min(window, len(sequence))
            for _, state, length in self.walk(sequence):
                if length >= size:
                    self.items.setdefault((self._holding(state, size), size), set()).add(item)
        self._lengths = sorted({size for _, size in self.items}, reverse=True)
        self._ends: dict[int, list[tuple[int, set[str]]]] = {}

    def _extend(self, last: int, number: int) -> int:
        """Add ``number`` after the run that ends in state ``last``; each item starts anew from state 0."""
        known = self.next[last].get(number)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, number, known)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at != -1 and number not in self.next[at]:
            self.next[at][number] = new
            at = self.link[at]
        if at != -1:
            known = self.next[at][number]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, number, known)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, number: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        short = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = short
        while at != -1 and self.next[at].get(number) == known:
            self.next[at][number] = short
            at = self.link[at]
        return short

    def walk(self, sequence: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length of the longest run ending there) for each word with a match."""
        state = length = 0
        for position, number in enumerate(sequence):
            while state and number not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            following = self.next[state].get(number)
            if following is None:
                state = length = 0
                continue
            state, length = following, length + 1
            yield position, state, length

    def _holding(self, state: int, length: int) -> int:
        """The state of the run's last ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _windows_at(self, state: int) -> list[tuple[int, set[str]]]:
        """Windows that end where ``state`` does, with their length, the longest first."""
        found = self._ends.get(state)
        if found is None:
            fitting = (size for size in self._lengths if size <= self.length[state])
            held = ((size, self.items.get((self._holding(state, size), size))) for size in fitting)
            found = self._ends[state] = [(size, items) for size, items in held if items]
        return found

    def matches(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words, as (first, end), and the items whose windows occur."""
        numbers = np.fromiter(map(self.numbers.get, text_words, _minus_ones()), np.int64, len(text_words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers >= 0, [0]])))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - first < self.shortest:  # no window fits between words that no item has
                continue
            for position, state, length in self.walk(numbers[first:end].tolist()):
                if length < self.shortest:
                    continue
                held = [(size, found) for size, found in self._windows_at(state) if size <= length]
                if held:
                    stop = first + position + 1
                    spans.append((stop - held[0][0], stop))
                    items.update(*(found for _, found in held))
        return merged(spans), items


def _minus_ones() -> Iterator[int]:
    while True:
        yield -1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def item_blocks(benchmark: DataFrame, block_words: int | None = None) -> Iterator[list[tuple[str, bytes]]]:
    """The items (``item_id, text``) in blocks of about ``block_words`` words, streamed through the driver one at a time."""
    block, held = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).filter("text is not null")
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"] or "", bytes(row["text"])))
        held += len(block[-1][1]) // 2
        if held >= (block_words or AUTOMATON_WORDS):
            yield block
            block, held = [], 0
    if block:
        yield block


def _matcher(docs: DataFrame, benchmark: DataFrame, window: int):
    """Makes, in a task, the function from a text's words to its hit spans and the items found."""
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(SuffixAutomaton(block, window)) for block in item_blocks(benchmark)]

    def start():
        automata = [b.value for b in blocks]

        def match(found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
            results = [a.matches(found) for a in automata]
            return merged([s for r in results for s in r[0]]), set().union(*(r[1] for r in results))

        return match

    return start


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (key columns and ``text``) with ``n_words, n_hit, n_items, items`` in place of the text.

    ``items`` has the ids of the items found as text, sorted, with commas between them.
    """
    matcher = _matcher(docs, benchmark, window)

    def start():
        match = matcher()

        def row(text: bytes) -> tuple:
            found = words(text)
            spans, items = match(found)
            return len(found), sum(b - a for a, b in spans), len(items), ",".join(sorted(items))

        return row

    return map_texts(docs, start, {"n_words": pa.int64(), "n_hit": pa.int64(), "n_items": pa.int64(), "items": pa.string()})


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def cut_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, share: int = SHARE) -> DataFrame:
    """``docs`` with the hit spans cut out of contaminated texts; other texts and all other columns are unchanged."""
    matcher = _matcher(docs, benchmark, window)

    def start():
        match = matcher()

        def clean(text: bytes) -> str | None:
            found = words(text)
            spans, _ = match(found)
            hit = sum(b - a for a, b in spans)
            return without_spans(text, spans).decode("utf-8", "replace") if hit and share * hit >= len(found) else None

        return clean

    return docs.withColumn("text", F.coalesce(text_value(start, pa.string()), "text"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, share: int = SHARE) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, columns unchanged."""
    matcher = _matcher(docs, benchmark, window)

    def start():
        match = matcher()

        def clean(text: bytes) -> bool:
            found = words(text)
            hit = sum(b - a for a, b in match(found)[0])
            return not hit or share * hit < len(found)

        return clean

    return docs.filter(text_value(start, pa.bool_()))


def is_contaminated(share: int = SHARE):
    """At least one word in ``share`` is hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and found benchmark items of every document, and whether it is contaminated."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2("items", 256).alias("items_sha256"), is_contaminated().alias("contaminated")
    )
