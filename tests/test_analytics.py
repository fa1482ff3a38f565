"""Member groups, fraud velocity and approximate reports against exact brute-force answers."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from strata.plans import fraud, graphs, pipeline
from strata.plans.layers import Warehouse
from strata.session import new_run_folder
from strata.sources.deliveries import read_all_raw


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 3)]
    df = spark.createDataFrame([(a, b) for a, b in edges if a != b] + [(b, a) for a, b in edges if a != b], "src int, dst int")
    wh = Warehouse(spark, new_run_folder(spark, "cc-test"))
    labels = {r["node"]: r["label"] for r in graphs.connected_components(df, wh).collect()}
    expected = _components([(a, b) for a, b in edges if a != b])
    assert labels == {k: v[0] for k, v in expected.items()}


def test_member_groups_on_real_links(spark, odd):
    got = {r["id_associado"]: (r["grupo"], r["tamanho"]) for r in graphs.shared_card_member_groups(spark, odd).collect()}
    s = pipeline.silver_snapshot(spark, read_all_raw(spark, odd))
    owner = {r["id"]: r["id_associado"] for r in s["conta"].collect()}
    edges = [(r["id_associado"], owner[r["id_conta"]]) for r in s["cartao"].collect()
             if owner.get(r["id_conta"]) is not None and r["id_associado"] != owner[r["id_conta"]]]
    assert got == _components(edges)


def test_velocity_counts_transactions_in_the_last_ten_minutes(spark):
    base = dt.datetime(2024, 1, 1, 10, 55, 0)
    # Made-up burst across an hour boundary, plus one charge on another card.
    times = [base, base + dt.timedelta(minutes=3), base + dt.timedelta(minutes=6), base + dt.timedelta(minutes=9),
             base + dt.timedelta(minutes=9, seconds=59), base + dt.timedelta(minutes=30)]
    rows = [(i, 1, t) for i, t in enumerate(times)] + [(99, 2, base)]
    tx = spark.createDataFrame(rows, "id int, id_cartao int, evento timestamp_ntz")
    got = {r["id"]: r["recentes_10min"] for r in fraud.velocity(tx).collect()}
    expected = {}
    for i, card, t in rows:
        expected[i] = sum(1 for _, c, u in rows if c == card and t - dt.timedelta(seconds=600) < u <= t)
    assert got == expected


def test_fraud_scores_are_bounded(spark, small):
    df = fraud.transaction_fraud_scoring(spark, small)
    lo, hi, n = df.agg(F.min("risco"), F.max("risco"), F.count(F.lit(1))).first()
    assert n > 0 and 0 <= lo <= hi <= 1
