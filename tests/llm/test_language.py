"""Language identification: gradients, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
from made_up import ODD, documents
from pyspark.sql import functions as F

from strata.llm import language

# Made up for the test: syllables of three invented languages that share some of their letters.
SYLLABLES = {"aa": "ta ko mi ra ne".split(), "bb": "sch öst üng ber te".split(), "cc": "qué ción ta los ñar".split()}


def text(name, seed, words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[name], k=pick.randint(1, 3))) for _ in range(words))


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    network = language.Network.start(3, rng, units=4)
    network = language.Network(*(w.astype(np.float64) for w in network.weights()))
    windows, known = rng.integers(97, 101, (5, 6)).astype(np.uint8), np.ones((5, 6))
    known[0, 3:] = 0
    truth = np.array([0, 1, 2, 1, 0])

    def loss():
        p = network.label(network.read(windows).astype(np.float64))
        return -(np.log(p[:, truth, np.arange(5)]) * known.T).sum() / known.sum()

    for weight, gradient in zip(network.weights(), network.gradients(windows, known, truth)):
        for place in [np.unravel_index(np.abs(gradient).argmax(), weight.shape), (0,) * weight.ndim]:
            kept = weight[place]
            weight[place] = kept + 1e-2
            high = loss()
            weight[place] = kept - 1e-2
            low = loss()
            weight[place] = kept
            assert gradient[place] == pytest.approx((high - low) / 2e-2, abs=2e-3)


def test_held_out_documents_are_recognised(spark, tmp_path):
    rows = [(i, text(name, i, 5 + i % 90), name) for i, name in enumerate(list(SYLLABLES) * 100)]
    # Rows that never train: no language, no id, no letter; the last one names a language of its own.
    odd = [(i, t, None) for i, t in ODD] + [(None, text("aa", 1), "zz"), (2000, "12 34!", "yy"), (2001, text("bb", 1, 20_000), None)]
    table = spark.createDataFrame([(*r, "x", 0.5) for r in rows + odd], "doc_id long, text string, lang string, lang_pred string, score double")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = language.document_languages(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    found = got.collect()
    assert len(found) == len(rows + odd) and all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in found} <= {*SYLLABLES, "und"}
    truth = {i: name for i, _, name in rows}
    tested = [r["lang_pred"] == truth[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 50 and np.mean(tested) > 0.97
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [by_id[i] for i in (900, 901, 902, 2000)] == ["und"] * 4 and by_id[2001] == "bb"


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ODD, "lang string, score double, shard int, size string")
    for table in (docs, docs.limit(0)):
        model = language.train_language(table.withColumn("lang", F.lit(None).cast("string")))
        assert {(r["lang_pred"], r["score"]) for r in language.predict_language(table, model).collect()} <= {("und", 0.0)}


def test_every_part_of_a_text_counts():
    texts = [text(name, i).encode() for i, name in enumerate(list(SYLLABLES) * 60)]
    model = language.fit_language(texts, list(SYLLABLES) * 60)
    mixed = (text("aa", 901, 500) + " " + text("bb", 902, 500) * 3).encode()
    (found,) = model.probabilities([mixed])
    assert found.sum() == pytest.approx(1, abs=1e-4)
    assert model.languages[found.argmax()] == "bb" and found[0] > 0.1
