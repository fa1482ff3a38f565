"""Columns named like an operator's results are replaced by them."""

import pytest
from made_up import ODD, documents

from strata.llm import contamination, quality, simhash, toxicity


@pytest.mark.parametrize("operator, results", [
    (lambda docs, _: quality.score_quality(docs, quality.fit_quality([b"x"], [1])), ["score"]),
    (lambda docs, _: toxicity.score_toxicity(docs, toxicity.fit_toxicity([b"x"], [1])), ["score"]),
    (lambda docs, _: simhash.fingerprints(docs), ["fingerprint"]),
    (lambda docs, benchmark: contamination.benchmark_matches(docs, benchmark), ["n_words", "n_hit", "n_items", "items"]),
])
def test_results_replace_columns_of_their_name(spark, operator, results):
    rows = [r for r in ODD if r[0] != 904]
    benchmark = spark.createDataFrame([("a", "one"), ("b", None)], "item_id string, text string")
    columns = {"score": "long", "fingerprint": "double", "n_words": "int", "items": "string"}
    docs = documents(spark, rows, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    plain = operator(docs.select("doc_id", "text"), benchmark).select("doc_id", *results).collect()
    found = operator(docs, benchmark)
    assert set(found.columns) == {"doc_id", *columns, *results}
    assert sorted(map(tuple, found.select("doc_id", *results).collect()), key=repr) == sorted(map(tuple, plain), key=repr)
