import random

import numpy as np
import pytest
from made_up import ODD, documents, sentence
from pyspark.sql import functions as F

from strata.llm import quality, toxicity
from strata.llm.texts import held_out

# Made up for the test: words that mark a text as insulting, and noise that marks it as poor.
INSULTS = ["zorgface", "blunkhead", "grobnik"]


def labelled(marked, n=400):
    rows = []
    for i in range(n):
        words, label = sentence(i, 80).split(), i % 3 == 0
        if label:
            for k in range(0, len(words), 9):
                words[k] = marked(words[k], random.Random(i + k))
        rows.append((i, " ".join(words), int(label)))
    return rows


def accuracy(scored, truth, threshold):
    rows = [r for r in scored.collect() if r["doc_id"] in truth and r["held_out"]]
    assert len(rows) > 50
    return np.mean([(r["score"] >= threshold) == truth[r["doc_id"]] for r in rows])


@pytest.mark.parametrize(
    "train, score, column, marked, bad_is",
    [
        (quality.train_quality, quality.score_quality, "quality", lambda w, r: w.upper() + "!!", 0),
        (toxicity.train_toxicity, toxicity.score_toxicity, "toxic", lambda w, r: r.choice(INSULTS), 1),
    ],
)
def test_classifier_separates_held_out_texts(spark, train, score, column, marked, bad_is):
    rows = labelled(marked)
    docs = documents(spark, [(i, t) for i, t, _ in rows] + ODD)
    truth = {i: bool(v if bad_is else 1 - v) for i, _, v in rows}
    labels = spark.createDataFrame([(i, int(v)) for i, v in truth.items()] + [(5000, 1), (900, None), (None, 0)], f"doc_id long, {column} int")
    model = train(docs, labels)
    scored = score(docs.select("doc_id", "text"), model).withColumn("held_out", held_out(F.col("doc_id")))
    assert accuracy(scored, truth, 0.5) > 0.95
    odd = [r["score"] for r in scored.filter("doc_id >= 900").collect()]
    assert len(odd) == len(ODD) and all(0 <= s <= 1 for s in odd)


@pytest.mark.parametrize("fit, text", [(quality.fit_quality, b"abc def"), (toxicity.fit_toxicity, b"abc def")])
def test_one_class_or_none_gives_a_constant(fit, text):
    def score(model):
        return model.scorer()(text) if hasattr(model, "scorer") else model.score(quality.Indicators()(text))

    assert score(fit([], [])) == 0.5
    assert score(fit([text], [1])) > 0.999
    assert score(fit([text], [0])) < 0.001


def test_indicators_count_each_ngram_once():
    indicators = quality.Indicators()
    assert len(indicators(b"")) == 0
    assert len(set(indicators(b"ababababab"))) == len(indicators(b"ababababab"))
    assert set(indicators(b"abab abab abab")) == set(indicators(b"abab abab"))


def test_good_documents_keep_their_columns(spark):
    docs = documents(spark, ODD)
    kept = quality.good_documents(docs, quality.fit_quality([b"x"], [1]))
    assert kept.columns == docs.columns and kept.count() == len(ODD)


def test_insulting_stems_are_found_with_any_ending_in_short_and_long_texts():
    # Made up for the test: "zorgf" is an insulting stem whose endings change; ordinary texts hold it now and then.
    def text(i, toxic, words):
        pick = random.Random(i)
        own = sentence(i, words).split()
        for k in range(0, words, 12 if toxic else 150):
            if toxic or i % 6 == 0:
                own[k] = "zorgf" + sentence(pick.random(), 1)
        return " ".join(own).encode()

    labels = [int(i % 4 == 0) for i in range(600)]
    score = toxicity.fit_toxicity([text(i, y, 40 + i) for i, y in enumerate(labels)], labels).scorer()
    for words in (200, 600, 6000):
        assert np.mean([score(text(i, True, words)) >= 0.5 for i in range(1000, 1040)]) > 0.95
        assert np.mean([score(text(i, False, words)) >= 0.5 for i in range(1000, 1040)]) < 0.1
