"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

A text is encoded by a byte-level BPE (side A, with a space put before the text)
and by a sentencepiece model (side B, which adds that space itself).  Every token
then has a byte range.  Looking up each token's start among the other side's
tokens, in both directions, gives all overlapping pairs; where both tokens of a
pair end together, both tokenizations agree on a boundary and a group ends.

Corpus-wide counts of linked ids say which token of A usually stands for a token
of B.  Tokens linked with each other end in the same bytes, so there are no more
distinct pairs than bytes in both vocabularies, whatever the size of the corpus:
the counts can be sent to every task.

Defined results: a null or empty text has no tokens, and neither has one that a
tokenizer can't give back byte for byte; rows with a null or repeated id are each
aligned on their own.  Texts are encoded in pieces of about ``PIECE`` characters,
cut where no token of either side can cross, so a long text needs little memory.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table
from strata.session import staged

# How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between other characters always starts a new token on both sides.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
PIECE = 50_000
# Aligned words are remembered until there are so many, or so many tokens in them.
WORDS_HELD = 400_000
TOKENS_HELD = 4_000_000
# So many characters are aligned, and texts of so many bytes handed back, together.
BLOCK = 1_000_000

ALIGNED = {
    "tokens_a": pa.list_(pa.int32()), "tokens_b": pa.list_(pa.int32()),  # token ids
    "sizes_a": pa.list_(pa.int32()), "sizes_b": pa.list_(pa.int32()),  # tokens in each group
}
_ALIGNED_DDL = ", ".join(f"{name} array<int>" for name in ALIGNED)


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelTokens:
    """The byte-level BPE of a tokenizer file; special tokens' strings are plain text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._encode = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

    def __call__(self, text: str) -> np.ndarray:
        return self._encode(" " + text).astype(np.int32)

    def encode(self, words: list[str]) -> np.ndarray:
        """The ids of all words, one after another."""
        # White space at the edge of a word would go together with the next word's space.
        parts, start = [], 0
        for end in [*(i for i, word in enumerate(words) if word != word.strip()), len(words)]:
            if start < end:
                parts.append(self(" ".join(words[start:end])))
            parts += [self(word) for word in words[end : end + 1]]
            start = end + 1
        return np.concatenate(parts)


class PieceTokens:
    """A sentencepiece model; its space mark stands for a space and <0xHH> for a byte."""

    def __init__(self, model: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces that reach over a space")
        self.bytes = [bytes([int(n[3:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self._encode = pieces.encode

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._encode(texts, num_threads=1)

    def __call__(self, text: str) -> list[int]:
        return self._encode(text)


def overlaps(start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens (numbers on side A and on side B) that share a byte; both sides cover the same bytes in order.

    Of two overlapping tokens one starts inside the other, so it finds its partner.
    """
    of_a = np.searchsorted(start_b, start_a, "right") - 1
    of_b = np.searchsorted(start_a, start_b, "right") - 1
    later = np.flatnonzero(start_a[of_b] != start_b)  # those that start together were found from side A
    return np.concatenate([np.arange(len(start_a)), of_b[later]]), np.concatenate([of_a, later])


class Words:
    """Aligned tokens of texts.  Both sides start a token at each word, so a word is aligned once while it is remembered."""

    def __init__(self, side_a: ByteLevelTokens, side_b: PieceTokens) -> None:
        self.sides = (side_a, side_b)
        self.sizes = [np.array([len(token) for token in side.bytes]) for side in self.sides]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}  # numbers of words
        self._wrong = np.zeros(0, bool)  # by word: side B doesn't give it back
        self._values = [np.zeros(0, np.int32) for _ in ALIGNED]
        self._ends = [np.zeros(1, np.int64) for _ in ALIGNED]  # by word, after a zero

    def _given_back(self, words: list[bytes], ids: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Whether the tokens ``ids`` of side B, which hold ``held`` bytes of each word, are the word's own bytes."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        same = size == held
        found = np.frombuffer(b"".join(map(self.sides[1].bytes.__getitem__, ids.tolist())), np.uint8)[np.repeat(same, held)]
        wanted = np.frombuffer(b"".join(words), np.uint8)[np.repeat(same, size)]
        same[np.repeat(np.flatnonzero(same), size[same])[found != wanted]] = False
        return same

    def _learn(self, words: list[str]) -> None:
        """Align new words; merged bytes always give a word back, side B is checked."""
        raw = [b" " + word.encode() for word in words]
        of_b = self.sides[1].encode(words)
        ids = [self.sides[0].encode(words), np.fromiter(chain.from_iterable(of_b), np.int32)]
        sizes = [size[found] for size, found in zip(self.sizes, ids)]
        word_ends = np.fromiter(map(len, raw), np.int64, len(raw)).cumsum()
        number = [np.searchsorted(word_ends, sizes[0].cumsum()), np.repeat(np.arange(len(words)), list(map(len, of_b)))]
        right = self._given_back(raw, ids[1], np.bincount(number[1], sizes[1], len(words)).astype(np.int64))

        ids, sizes, number = ([x[right[n]] for x, n in zip(both, number)] for both in (ids, sizes, number))
        ends = [size.cumsum() for size in sizes]
        a, b = overlaps(*(end - size for end, size in zip(ends, sizes)))
        together = ends[0][a] == ends[1][b]
        last = [np.sort(x[together]) for x in (a, b)]
        values = [*ids, *(np.diff(x, prepend=-1) for x in last)]
        for column, (new, of_word) in enumerate(zip(values, [*number, *[number[0][last[0]]] * 2])):
            self._values[column] = np.concatenate([self._values[column], new.astype(np.int32)])
            ends_here = self._ends[column][-1] + np.bincount(of_word, minlength=len(words)).cumsum()
            self._ends[column] = np.concatenate([self._ends[column], ends_here])
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._wrong = np.concatenate([self._wrong, ~right])

    def encode_all(self, texts: Sequence[str]) -> list[tuple[np.ndarray, ...] | None]:
        """For each text the columns of ``ALIGNED``, or None if side B doesn't give the text back."""
        split = [WORD_START.split(text) for text in texts]
        words = list(chain.from_iterable(split))
        if len(self._known) > WORDS_HELD or len(self._values[0]) > TOKENS_HELD:
            self._forget()
        if new := list(set(words).difference(self._known)):
            self._learn(new)
        place = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        edges = np.cumsum([0, *map(len, split)])
        columns = []
        for values, ends in zip(self._values, self._ends):
            n = ends[place + 1] - ends[place]
            stop = n.cumsum()
            found = values[np.arange(stop[-1]) + np.repeat(ends[place + 1] - stop, n)]
            cuts = np.concatenate([[0], stop])[edges].tolist()
            columns.append([found[i:j] for i, j in zip(cuts, cuts[1:])])
        wrong = np.logical_or.reduceat(self._wrong[place], edges[:-1])
        return [None if bad else aligned for bad, aligned in zip(wrong, zip(*columns))]

    def encode(self, text: str) -> tuple[np.ndarray, ...] | None:
        return self.encode_all([text])[0]


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` cut at a word after every ``size`` characters, without the spaces at the cuts."""
    start = 0
    while cut := WORD_START.search(text, start + size):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def align_block(texts: Sequence[bytes], words: Words) -> list[tuple[np.ndarray, ...]]:
    """For each text the token ids of both sides and the number of tokens of each side in every group."""
    parts: list[list[tuple[np.ndarray, ...] | None]] = [[] for _ in texts]
    batch, held = [], 0

    def flush() -> None:
        for (number, _), aligned in zip(batch, words.encode_all([piece for _, piece in batch])):
            parts[number].append(aligned)

    for number, raw in enumerate(texts):
        text = raw.decode("utf-8", "replace")
        if not raw or text.encode() != raw:
            continue
        for piece in pieces(text):
            batch.append((number, piece))
            held += len(piece)
            if held >= BLOCK:
                flush()
                batch, held = [], 0
    if batch:
        flush()
    none = (np.zeros(0, np.int32),) * 4
    return [none if not found or None in found else found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found))) for found in parts]


def align_tokens(docs: DataFrame, tokenizer_json: bytes, model: bytes, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys`` of every row with ``tokens_a``, ``tokens_b`` (ids) and ``sizes_a``, ``sizes_b`` (tokens in each group).

    The n-th group holds the next ``sizes_a[n]`` tokens of side A and the next
    ``sizes_b[n]`` of side B; they cover the same bytes.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))
    rows = docs.select(*keys, F.col(text).cast("binary").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(ByteLevelTokens(shared.value[0]), PieceTokens(shared.value[1]))
        for batch in batches:
            held, size = [], 0
            for row, value in enumerate(batch.column(len(keys)), 1):
                held.append(value.as_py() or b"")
                size += len(held[-1])
                if size >= BLOCK or row == batch.num_rows:
                    aligned = align_block(held, words)
                    columns = [pa.array([x[i] for x in aligned], kind) for i, kind in enumerate(ALIGNED.values())]
                    done = batch.slice(row - len(held), len(held)).columns[: len(keys)]
                    yield pa.RecordBatch.from_arrays([*done, *columns], [*keys, *ALIGNED])
                    held, size = [], 0

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop("_text").schema)
    return rows.mapInArrow(run, schema + _ALIGNED_DDL)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK`` tokens of side A, to bound the memory that they need."""
    for batch in batches:
        size = pc.list_value_length(batch.column(batch.schema.get_field_index("tokens_a"))).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(size.cumsum() // BLOCK, prepend=0))
        for i, j in zip([0, *edges], [*edges, batch.num_rows]):
            if i < j:
                yield batch.slice(i, j - i)


def _flat(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Values and row offsets of the four aligned columns of a batch."""
    found = []
    for name in ALIGNED:
        column = batch.column(batch.schema.get_field_index(name))
        found.append((column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False).cumsum()))
    return found


def _links(tokens_a: np.ndarray, tokens_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """One number for the two linked ids at the end of each group."""
    return tokens_a[sizes_a.cumsum() - 1].astype(np.int64) << 32 | tokens_b[sizes_b.cumsum() - 1]


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, links``: how often the ids are linked in all of ``aligned``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            links, n = np.unique(_links(*(values for values, _ in _flat(batch))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links >> 32), pa.array(links & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])

    return aligned.select(*ALIGNED).mapInArrow(run, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("links"))


def group_texts(tokens_a: np.ndarray, tokens_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """All tokens in reading order of ``a1,a2|b1;a3|b2,b3``, as 4 * id + 2 for side B + 1 at the end of a side's part."""
    end_a, end_b = sizes_a.cumsum(), sizes_b.cumsum()
    found = np.empty(len(tokens_a) + len(tokens_b), np.int64)
    code_a, code_b = 4 * tokens_a.astype(np.int64), 4 * tokens_b.astype(np.int64) + 2
    code_a[end_a - 1] += 1
    code_b[end_b - 1] += 1
    found[np.arange(len(tokens_a)) + np.repeat(end_b - sizes_b, sizes_a)] = code_a
    found[np.arange(len(tokens_b)) + np.repeat(end_a, sizes_b)] = code_b
    return found


def describe_alignment(aligned: DataFrame, counts: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Sizes of every alignment, how usual its links are in ``counts``, and a digest of its groups."""
    table = counts.toArrow()
    links = table["a"].to_numpy() << 32 | table["b"].to_numpy()
    order = links.argsort()
    n, b = table["links"].to_numpy()[order], table["b"].to_numpy()[order]
    highest = np.zeros(b.max(initial=-1) + 1, np.int64)
    np.maximum.at(highest, b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((links[order], n, n == highest[b]))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        written = WrittenGroups()
        for batch in _slices(batches):
            flat = _flat(batch)
            values, ends = [v for v, _ in flat], [e for _, e in flat]
            place = np.searchsorted(known, _links(*values))
            sums = [np.concatenate([[0], x[place].astype(np.int64).cumsum()]) for x in (best, count)]
            groups = np.concatenate([[0], ends[2]])
            n_a, n_b, n_groups = (np.diff(e, prepend=0) for e in ends[:3])
            codes, edges = group_texts(*values), np.concatenate([[0], ends[0] + ends[1]])
            digests = [written.digest(codes[i:j]) for i, j in zip(edges, edges[1:])]
            columns = [n_a, n_b, n_groups, n_groups, *(np.diff(s[groups]) for s in sums)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keys)], *(pa.array(c, pa.int64()) for c in columns), pa.array(digests, pa.string())],
                [*keys, *numbers, "groups_sha256"],
            )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in aligned.select(*keys).schema)
    return aligned.select(*keys, *ALIGNED).mapInArrow(run, schema + ", ".join(f"{c} bigint" for c in numbers) + ", groups_sha256 string")


class WrittenGroups:
    """Writes the codes of ``group_texts``; keeps the text of every code up to the largest id seen."""

    def __init__(self) -> None:
        self._letters = np.zeros((0, 1), np.uint8)

    def digest(self, codes: np.ndarray) -> str:
        """SHA-256 of the text, whose last mark is left out; empty without codes."""
        if not len(codes):
            return ""
        if codes.max() >= len(self._letters):
            texts = np.array([f"{i}{mark}" for i in range(codes.max() // 2 + 1) for mark in ",|,;"], "S")
            self._letters = texts.view(np.uint8).reshape(len(texts), -1)
        sha = hashlib.sha256()
        for i in range(0, len(codes), BLOCK):
            letters = self._letters[codes[i : i + BLOCK]]
            text = letters[letters > 0]
            sha.update(text if i + BLOCK < len(codes) else text[:-1])
        return sha.hexdigest()


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs inside read at most ``rows`` rows at a time from files and exchange as many with Python: aligned rows are long."""
    settings = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = [spark.conf.get(setting) for setting in settings]
    for setting in settings:
        spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        for setting, value in zip(settings, before):
            spark.conf.set(setting, value)


def document_token_alignment(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Per document, how the tokens of two tokenizers line up.

    The files default to byte_bpe_50k.json and piece_bpe_32k.model in
    ``$TOKENIZER_DIR``.  ``n_best`` counts links whose pair of ids is the most
    frequent of all pairs with that id of B; ``count_sum`` adds up the links'
    corpus-wide counts.
    """
    content = []
    for path, name in ((tokenizer_path, "byte_bpe_50k.json"), (model_path, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            content.append(file.read())
    with rows_per_batch(spark, 500):
        aligned = staged(align_tokens(read_table(spark, folder, "documents"), *content), "token-alignment")
        return staged(describe_alignment(aligned, link_counts(aligned)), "alignment-figures")
