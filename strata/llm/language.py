"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads a window of bytes forwards and another backwards; at every
position both states together give a probability for each language.  A document's
probabilities are the means over all its positions, so every part of a long text
counts.  Windows are read independently of each other, many at a time.

The network is trained by backpropagation through time on excerpts of at most
``EXCERPT`` characters from at most about ``EXCERPTS`` documents of each language,
picked by a hash of their ids and taken from any part of the text.

Defined results: a null text and one without a letter are ``und`` with score 0, and
so is every text if no language could be learnt; rows with a null or repeated id are
scored like any other, but a document without an id never trains the network.  At
most the ``LANGUAGES`` most frequent languages are learnt.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table

EXCERPTS = 2000
EXCERPT = 400
LANGUAGES = 200
WINDOW = 64  # bytes that the network reads at a time
UNITS = 12  # state size of each direction
STEPS = 200
BATCH = 256
UNKNOWN = "und"

# Capital letters A-Z count as small ones.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


@dataclass(frozen=True)
class Network:
    """``table``: what each byte adds to the gates, forwards then backwards; ``state``: what the last state adds."""

    table: np.ndarray  # (2 * 256, 3 * units): reset gate, update gate, candidate
    state: np.ndarray  # (2, 3 * units, units)
    output: np.ndarray  # (languages, 2 * units)
    bias: np.ndarray  # (languages, 1)

    @classmethod
    def start(cls, languages: int, rng: np.random.Generator, units: int = UNITS) -> Network:
        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, units**-0.5, shape).astype(np.float32)

        return cls(normal(512, 3 * units), normal(2, 3 * units, units), normal(languages, 2 * units), np.zeros((languages, 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.table, self.state, self.output, self.bias]

    def read(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States at all positions, (position, direction, unit, window), for ``windows`` of (window, position)."""
        n, length = windows.shape
        units = self.state.shape[2]
        both = np.stack([windows.T, windows.T[::-1].astype(np.int32) + 256], 1)  # step, direction, window
        states = np.empty((length, 2, units, n), np.float32)
        h = np.zeros((2, units, n), np.float32)
        for t in range(length):
            gates = np.ascontiguousarray(self.table[both[t]].transpose(0, 2, 1))
            past = self.state @ h
            rz, new = gates[:, : 2 * units], gates[:, 2 * units :]
            rz += past[:, : 2 * units]
            rz *= 0.5
            np.tanh(rz, out=rz)
            rz += 1
            rz *= 0.5
            new += rz[:, :units] * past[:, 2 * units :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((both[t], h, rz, new, past[:, 2 * units :]))
            h = new + rz[:, units:] * (h - new)
            states[t, 0], states[length - 1 - t, 1] = h[0], h[1]
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at all positions, (position, language, window)."""
        length, _, units, n = states.shape
        score = self.output @ states.reshape(length, 2 * units, n) + self.bias
        score -= score.max(1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(1, keepdims=True)
        return score

    def gradients(self, windows: np.ndarray, known: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over the ``known`` positions, by backpropagation through time."""
        trace: list = []
        states = self.read(windows, trace)
        length, _, units, n = states.shape
        error = self.label(states)
        error[:, languages, np.arange(n)] -= 1
        error *= (known.T / known.sum())[:, None]
        flat = states.reshape(length, 2 * units, n)
        output = np.einsum("tln,tun->lu", error, flat, optimize=True)
        from_output = (self.output.T @ error).reshape(states.shape)
        table, state = np.zeros_like(self.table), np.zeros_like(self.state)
        flow = np.zeros((2, units, n), np.float32)
        entered = np.empty((length, 2, 3 * units, n), np.float32)
        for t in reversed(range(length)):
            _, before, rz, new, past = trace[t]
            reset, update = rz[:, :units], rz[:, units:]
            flow[0] += from_output[t, 0]
            flow[1] += from_output[length - 1 - t, 1]
            d_new = flow * (1 - update) * (1 - new * new)
            d_update = flow * (before - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            entered[t] = np.concatenate([d_reset, d_update, d_new], 1)
            d_past = np.concatenate([d_reset, d_update, d_new * reset], 1)
            state += d_past @ before.transpose(0, 2, 1)
            flow = flow * update + self.state.transpose(0, 2, 1) @ d_past
        symbols = np.stack([s for s, *_ in trace]).ravel()
        for k in range(3 * units):
            table[:, k] = np.bincount(symbols, entered[:, :, k].ravel(), 512)
        return [table, state, output, error.sum((0, 2))[:, None]]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network | None

    def probabilities(self, texts: Sequence[bytes], block: int = 512) -> np.ndarray:
        """Mean probability of each language over all positions of every text; zeros for an empty text."""
        count = np.array([-(-len(t) // WINDOW) for t in texts], int)
        padded = np.zeros((count.sum(), WINDOW), np.uint8)
        flat, start = padded.reshape(-1), 0
        for text, n in zip(texts, count):
            flat[start : start + len(text)] = FOLD[np.frombuffer(text, np.uint8)]
            start += n * WINDOW
        owner = np.repeat(np.arange(len(texts)), count)
        sizes = np.array([len(t) for t in texts])
        inside = np.minimum(WINDOW, sizes[owner] - WINDOW * (np.arange(len(owner)) - (count.cumsum() - count)[owner]))
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(padded), block):
            labels = self.network.label(self.network.read(padded[i : i + block]))
            labels *= (np.arange(WINDOW)[:, None] < inside[i : i + block])[:, None]
            np.add.at(total, owner[i : i + block], labels.sum(0).T)
        return total / np.maximum(sizes, 1)[:, None]


def fit_language(texts: Sequence[bytes], languages: Sequence[str], steps: int = STEPS, seed: int = 0) -> LanguageModel:
    """Train the network on windows drawn from ``texts``, every language as often, with Adam."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel((), None)
    rng = np.random.default_rng(seed)
    own = [[FOLD[np.frombuffer(t, np.uint8)] for t, lang in zip(texts, languages) if lang == name and t] for name in names]
    network = Network.start(len(names), rng)
    mean, spread = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        windows, known = np.zeros((BATCH, WINDOW), np.uint8), np.zeros((BATCH, WINDOW), np.float32)
        picked = rng.integers(len(names), size=BATCH)
        for row, name in enumerate(picked):
            text = own[name][rng.integers(len(own[name]))]
            start = rng.integers(max(1, len(text) - WINDOW + 1))
            # A quarter of the windows is short, like those at the ends of texts.
            part = text[start : start + (WINDOW if row % 4 else rng.integers(1, WINDOW + 1))]
            windows[row, : len(part)] = part
            known[row, : len(part)] = 1
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(network.weights(), network.gradients(windows, known, picked), mean, spread):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(tuple(names), network)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that never trains the network, and for those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def train_language(docs: DataFrame, per_language: int = EXCERPTS) -> LanguageModel:
    """The model learnt from ``docs`` (``doc_id, text, lang``) outside the held-out quarter.

    Excerpts of all languages together reach the driver: at most about
    ``LANGUAGES * per_language * EXCERPT`` characters.
    """
    known = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    known = known.filter(F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counts:
        return LanguageModel((), None)
    share = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, min(1.0, per_language / n))])
    draw, place = (F.pmod(F.xxhash64("doc_id", F.lit(use)), F.lit(1_000_003)) / 1_000_003 for use in ("draw", "place"))
    start = 1 + F.floor(place * F.greatest(F.length("text") - EXCERPT, F.lit(0))).cast("int")
    rows = (
        known.filter(draw < F.try_element_at(share, F.col("lang")))
        .select(F.col("text").substr(start, F.lit(EXCERPT)).cast("binary").alias("text"), "lang")
        .orderBy("lang", "text")
        .collect()
    )
    return fit_language([bytes(r["text"]) for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys`` of every row with ``lang_pred`` and the probability ``score``; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    written = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(model.network is not None)
    rows = docs.select(*keys, F.when(written, F.col(text).cast("binary")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts, found, size = [], [], 0
            for row, value in enumerate(batch.column(len(keys)), 1):
                texts.append(value.as_py() or b"")
                size += len(texts[-1])
                if size >= 1_000_000 or row == batch.num_rows:
                    if known.network is None:
                        found += [(UNKNOWN, 0.0)] * len(texts)
                    else:
                        means = known.probabilities(texts)
                        found += [
                            (known.languages[m.argmax()], min(float(m.max()), 1.0)) if t else (UNKNOWN, 0.0) for t, m in zip(texts, means)
                        ]
                    texts, size = [], 0
            names, scores = zip(*found) if found else ((), ())
            columns = [*batch.columns[: len(keys)], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "lang_pred", "score"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop("_text").schema)
    return rows.mapInArrow(run, schema + "lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked for measuring the model."""
    docs = read_table(spark, folder, "documents")
    found = predict_language(docs, train_language(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
