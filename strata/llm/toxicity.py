"""Toxicity by compression distance: does a text compress better next to toxic or to ordinary text?

Two zstandard dictionaries are trained, one on toxic and one on ordinary texts.
A text is cut into windows of a few words, each window is compressed with either
dictionary, and the savings of the toxic over the ordinary one are compared with a
threshold calibrated on texts that the dictionaries weren't trained on.  Savings are
added up over the windows and divided by the square root of their number: one insult
counts in a long text too, while chance savings don't make long texts toxic.  Where
only a stem is telling, texts of few words need more of it to be marked.

Compression works on a code stream, not on letters: each word becomes four codes of
eight bytes, one for each length of its beginning.  zstandard gains nothing from
matches of under six bytes, and so would miss insulting stems with changing endings;
as codes they are long enough.  A dictionary holds the codes typical of its class:
what both classes share would only add noise to the difference.

Defined results: a null or empty text, or one without letters and digits, saves nothing
and scores as such; repeated rows get equal scores; if the labels hold one class only,
every score is 1 or 0 as that class is, and 0.5 without any labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.calibration import fit_logistic, logistic
from strata.llm.texts import held_out, labelled_sample, map_texts, read_table

# At most so many texts of either class, and of so many bytes each, train the dictionaries.
SAMPLE_PER_CLASS = 2000
SAMPLE_LONGEST = 50_000
DICTIONARY_BYTES = 24_576
WINDOW_WORDS = 16
# Word beginnings of these lengths, in bytes, get a code each.
BEGINNINGS = (4, 5, 6, 8)
# A code is typical of a class if it is in so many of its texts, and surely so many times likelier there.
TYPICAL_TEXTS = 4
TYPICAL_RATIO = 3.0

_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def codes(text: bytes) -> np.ndarray:
    """One row for each word of the lower-cased text, with a mixed 64-bit code for each length of its beginning."""
    data = np.frombuffer(text.lower() + bytes(8), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    first = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view("<u8").reshape(-1, 1)
    sizes = np.array(BEGINNINGS, np.uint64)
    mixed = (first & _FIRST_BYTES[np.minimum(lengths[:, None], BEGINNINGS)]) + sizes * np.uint64(0x9E3779B97F4A7C15)
    for _ in range(2):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def typical_codes(own: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Codes that are in clearly more texts of ``own`` than of ``other``, two standard errors allowed for."""
    (seen, often), (elsewhere, there) = (
        np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True) for texts in (own, other)
    )
    in_other = np.zeros(len(seen))
    _, at, place = np.intersect1d(seen, elsewhere, assume_unique=True, return_indices=True)
    in_other[at] = there[place]
    surely = (often - 2 * np.sqrt(often)) / len(own)
    need = min(TYPICAL_TEXTS, max(1, len(own) // 20))
    return seen[(often >= need) & (surely > TYPICAL_RATIO * (in_other + 1) / len(other))]


def train_dictionary(own: list[np.ndarray], other: list[np.ndarray], size: int = DICTIONARY_BYTES) -> bytes:
    """Dictionary content: the typical codes of ``own``'s words, the most frequent words last, where matches cost least."""
    typical = typical_codes(own, other)
    found: Counter[bytes] = Counter()
    for text in own:
        hits = np.isin(text, typical)
        found.update(text[i][hits[i]].tobytes() for i in np.flatnonzero(hits.any(axis=1)))
    chosen, used = [], 8
    for word, _ in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        if used + len(word) <= size:
            chosen.append(word)
            used += len(word)
    return b"".join(reversed(chosen)) + bytes(8)


class Compressor:
    """Compressed length of a window next to a dictionary."""

    def __init__(self, dictionary: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, window_log=16, hash_log=13, min_match=6,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        self._compress = zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress

    def __call__(self, window: bytes) -> int:
        return len(self._compress(window))


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    slope: float
    intercept: float

    def scorer(self):
        """A function from a text to its score; holds compressors, so make it where it is used."""
        distance = saving(self.toxic, self.ordinary)
        return lambda text: logistic(self.slope * distance(codes(text)) + self.intercept)


def saving(toxic: bytes, ordinary: bytes):
    """Bytes that the toxic dictionary saves over the ordinary one, by the square root of the number of windows."""
    by_toxic, by_ordinary = Compressor(toxic), Compressor(ordinary)

    def distance(words: np.ndarray) -> float:
        windows = [words[i : i + WINDOW_WORDS].tobytes() for i in range(0, len(words), WINDOW_WORDS)]
        return sum(by_ordinary(w) - by_toxic(w) for w in windows) / max(1, len(windows)) ** 0.5

    return distance


def fit_toxicity(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Train the dictionaries on four of five texts and calibrate the threshold on the fifth."""
    if len(set(labels)) < 2:
        return ToxicityModel(bytes(8), bytes(8), 0.0, 0.0 if not labels else 30.0 * (2 * labels[0] - 1))
    streams, y = [codes(t) for t in texts], np.array(labels)
    turn = np.zeros(len(y), int)
    for label in (0, 1):
        turn[y == label] = np.arange((y == label).sum()) % 5
    part = [[streams[i] for i in np.flatnonzero((y == label) & (turn != 4))] for label in (0, 1)]
    toxic, ordinary = (train_dictionary(part[a], part[1 - a]) for a in (1, 0))
    distance = saving(toxic, ordinary)
    rest = np.flatnonzero(turn == 4)
    seen = rest if len(set(y[rest])) == 2 else np.arange(len(y))
    return ToxicityModel(toxic, ordinary, *fit_logistic(np.array([distance(streams[i]) for i in seen]), y[seen]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (key columns and ``text``) with ``score`` in place of the text."""

    def start():
        score = model.scorer()
        return lambda text: (score(text),)

    return map_texts(docs, start, {"score": pa.float64()})


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learnt from the labels outside the held-out fold."""
    known = labels.filter(~held_out(F.col("doc_id")))
    return fit_toxicity(*labelled_sample(docs, known, "toxic", SAMPLE_PER_CLASS, SAMPLE_LONGEST))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Score and verdict of every document, with the held-out fold marked for measuring the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
