import re

import numpy as np
import xxhash
from made_up import ODD, documents, sentence

from strata.llm import near_vectors, simhash
from strata.llm.components import connected_components


def groups(nodes, linked):
    """Smallest node reachable from each node, by brute force."""
    nodes = sorted(nodes)
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            if lowest[a] != low or lowest[b] != low:
                lowest[a] = lowest[b] = low
                changed = True
    return lowest


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 60)] + [(7, 7), (None, 3), (200, 199), (200, 199)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    sound = [(a, b) for a, b in links if a is not None and a != b]
    assert found == groups({n for link in sound for n in link}, sound)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_brute_force(spark):
    rows = [(i, sentence(i)) for i in range(30)] + [(50 + i, sentence(i, 900)) for i in range(6)]
    rows += [(100 + i, sentence(i)) for i in range(10)] + [(200 + i, sentence(i % 6, 900) + f" extra{i}") for i in range(12)]
    rows += [r for r in ODD if r[0] != 904]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    marks = {i: slow_fingerprint(t) for i, t in rows}
    linked = [(a, b) for a in marks for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in found.items()} == groups(marks, linked)
    assert {i: r["fingerprint"] & (2**64 - 1) for i, r in found.items()} == marks
    kept = simhash.distinct_documents(documents(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == set(groups(marks, linked).values())
    assert kept.columns == documents(spark, rows).columns


def test_crowded_entries_lose_no_link(spark):
    pick = np.random.default_rng(3)
    marks = {0}
    for _ in range(600):  # fingerprints that wander one to three bits at a time
        flips = pick.choice(64, pick.integers(1, 4), replace=False)
        marks.add(int(pick.choice(list(marks)) if len(marks) < 2 else list(marks)[pick.integers(len(marks))]) ^ sum(1 << int(b) for b in flips))
    numbered = dict(enumerate(sorted(marks)))
    table = spark.createDataFrame([(m - (1 << 64) if m >> 63 else m, i) for i, m in numbered.items()], "fingerprint long, first_id long")
    for bits, dense in ((2, 2), (2, 10_000), (3, 2)):
        linked = [(a, b) for a in numbered for b in range(a) if (numbered[a] ^ numbered[b]).bit_count() <= bits]
        links = [(r["a"], r["b"]) for r in simhash.fingerprint_links(table, bits, dense).collect()]
        assert groups(numbered, links) == groups(numbered, linked)


def test_documents_without_ids_or_rows(spark):
    found = simhash.near_duplicates(documents(spark, [(None, "a b c d"), (3, "a b c d"), (None, sentence(1))])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 3), (3, 3)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_only_copies_go_when_ids_are_missing_repeated_or_large(spark):
    copied, alone, other, large = sentence(1), sentence(2), sentence(3), 2**62
    for rows, kept in (
        ([(3, copied), (None, copied), (None, alone), (None, None)], {(3, copied), (None, alone), (None, None)}),
        ([(3, copied), (5, copied), (5, alone), (7, other), (9, alone)], {(3, copied), (5, alone), (7, other)}),
        ([(large, copied), (large + 1, copied), (2**63 - 1, alone)], {(large, copied), (2**63 - 1, alone)}),
    ):
        found = simhash.distinct_documents(documents(spark, rows)).collect()
        assert len(found) == len(kept) and {(r["doc_id"], r["text"]) for r in found} == kept


def test_near_vectors_match_brute_force(spark):
    pick = np.random.default_rng(5)
    base = pick.normal(size=(60, 16))
    near = np.repeat(base[:12], 8, axis=0) + pick.normal(size=(96, 16)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.vstack([base, near, base[:5], base[:5]]))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000 + i, base[0].tolist(), None) for i in range(2)]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [(i, near_vectors.unit_rows([v])[0], label) for i, v, label in rows if i < 1000]
    linked = [(a, b) for a, x, k in sound for b, y, m in sound if a != b and k == m and x @ y >= 0.93]
    total = sum(r["n_links"] for r in found.values())
    assert len(found) == len(rows) and 0.9 * len(linked) <= total <= len(linked) and len(linked) > 100
    truth = groups([i for i, _, _ in rows], linked)
    assert np.mean([found[i]["component_id"] == c for i, c in truth.items()]) > 0.95
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in found if i >= 1000)
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_long_lists_compare_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 7)
    pick = np.random.default_rng(6)
    rows = [(i, (np.ones(8) + pick.normal(size=8) * 0.01).tolist(), 1) for i in range(60)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert all(r["n_links"] == 59 and r["component_id"] == 0 for r in found)
