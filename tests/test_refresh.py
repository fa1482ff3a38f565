"""Refreshing only what changed leaves the same silver tables as cleaning everything."""

import datetime as dt

import pytest
from cards_fixture import ACCOUNT_ROWS, CARD_ROWS, MEMBER_ROWS, deliveries
from pyspark.sql import functions as F

from strata.plans import cards, pipeline, versions
from strata.plans.layers import GOLD_FLAT, Warehouse
from strata.session import new_run_folder
from strata.specs import ENTITIES
from strata.testing import diff

TABLES = [*(f"silver.{e.name}" for e in ENTITIES), GOLD_FLAT]


def warehouses(spark):
    return [Warehouse(spark, new_run_folder(spark, "refresh"), buckets=2) for _ in range(2)]


def run_both(spark, both, raw, as_of):
    """The same run on both warehouses, cleaning everything on the first and changes on the second."""
    results = [pipeline.run(spark, raw, wh, as_of=as_of, only_changes=i == 1, keep_stages=True) for i, wh in enumerate(both)]
    for table in TABLES:
        assert diff(both[1].read(table), [tuple(r) for r in both[0].read(table).collect()]) == ([], []), table
    return results[1]


def test_two_runs_give_the_same_report(spark, small):
    expected = [tuple(r) for r in cards.two_run_refresh(spark, small).collect()]
    assert expected and diff(cards.incremental_refresh(spark, small), expected) == ([], [])


def test_changes_pass_down_from_members_to_transactions(spark):
    both, as_of = warehouses(spark), dt.datetime(2025, 1, 1)
    run_both(spark, both, deliveries(spark), as_of)
    nothing = {"accounts": [], "cards": [], "transactions": []}
    # Member 1 turns invalid while a transaction arrives on its card, then valid again, and 3 turns valid for the first time.
    lost = deliveries(spark, "202403010000_000", members=[(1, "ana", "silva", 30, "none")], accounts=[], cards=[],
                      transactions=[(2000, 7.0, "loja", "01/03/2024 10:00:00", 100)])
    assert [run_both(spark, both, lost, as_of).kept[e.name].count() for e in ENTITIES] == [0] * 4
    back = deliveries(spark, "202404010000_000", members=[MEMBER_ROWS[0], (3, "caio", "lima", 40, "caio@example.com")], **nothing)
    assert run_both(spark, both, back, as_of).kept["movimento"].filter("id = 2000").count() == 1


def test_bronze_changed_without_a_refresh_is_cleaned_in_full(spark):
    wh, as_of = warehouses(spark)[0], dt.datetime(2025, 1, 1)
    pipeline.run(spark, deliveries(spark, members=MEMBER_ROWS[2:]), wh, as_of=as_of, only_changes=True)
    late = deliveries(spark, "202402010000_000", members=MEMBER_ROWS[:2], accounts=ACCOUNT_ROWS[:1], cards=CARD_ROWS[:1], transactions=[])
    pipeline.load_all_bronze(wh, late, as_of, pipeline.RunResult(wh))  # a run that stops after its load
    pipeline.run(spark, deliveries(spark, "202403010000_000", members=[], accounts=[], cards=[], transactions=[]), wh, as_of=as_of, only_changes=True)
    assert wh.read("silver.associado").filter("id = 1").count() == 1


def test_a_changed_member_reads_only_its_own_buckets(spark, monkeypatch):
    _, wh = warehouses(spark)
    pipeline.run(spark, deliveries(spark), wh, as_of=dt.datetime(2025, 1, 1), only_changes=True)
    read, found = versions.KeyedFiles._rows, []

    def noted(files, current, among=None):
        found.append((files.path.removeprefix(wh.root), among))
        return read(files, current, among)

    monkeypatch.setattr(versions.KeyedFiles, "_rows", noted)
    monkeypatch.setattr(pipeline, "publish_gold", lambda *_, **__: None)
    monkeypatch.setattr(pipeline, "log_silver", lambda *_: None)
    change = deliveries(spark, "202402010000_000", members=MEMBER_ROWS[:1], accounts=[], cards=[], transactions=[])
    result = pipeline.run(spark, change, wh, as_of=dt.datetime(2025, 1, 1), only_changes=True, keep_stages=True)
    assert [result.kept[e.name].count() for e in ENTITIES] == [1, 0, 0, 0]
    touched = [len(among) for path, among in found if path == "/bronze/associado" and among is not None]
    assert touched and max(touched) == 1
    assert all(not among for path, among in found if path == "/silver/movimento")


def test_only_months_that_look_different_are_rebuilt(spark, monkeypatch):
    wh, as_of = warehouses(spark)[0], dt.datetime(2025, 1, 1)
    pipeline.run(spark, deliveries(spark), wh, as_of=as_of, only_changes=True)

    def rebuilt(suffix, **rows):
        before = wh.monthly(GOLD_FLAT).current().versions
        rows = {"members": [], "accounts": [], "cards": [], "transactions": []} | rows
        pipeline.run(spark, deliveries(spark, suffix, **rows), wh, as_of=as_of, only_changes=True)
        after = wh.monthly(GOLD_FLAT).current().versions
        return {m for m in before | after if before.get(m) != after.get(m)}

    assert sorted(wh.monthly(GOLD_FLAT).current().versions) == ["2024-02", "2025-01"]
    # Member 1 differs in the e-mail alone, which the report doesn't show; a transaction arrives in March.
    march = [(2000, 7.0, "loja", "01/03/2024 10:00:00", 100)]
    assert rebuilt("202402010000_000", members=[(1, "ana", "silva", 30, "new@example.com")], transactions=march) == {"2024-03"}
    # It moves to April, and member 2, who owns the account of a card used in February only, has a new name.
    april = [(2000, 7.0, "loja", "01/04/2024 10:00:00", 100)]
    renamed = [(2, "joana", None, None, "joao+x@mail.example.com")]
    assert rebuilt("202402020000_000", members=renamed, transactions=april) == {"2024-02", "2024-03", "2024-04"}
    assert sorted(wh.monthly(GOLD_FLAT).current().versions) == ["2024-02", "2024-04", "2025-01"]
    patched = [tuple(r) for r in wh.read(GOLD_FLAT).collect()]
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "publish_gold", lambda *_, **__: None)  # a run that stops before its report
        rebuilt("202402030000_000", transactions=march)
    assert rebuilt("202402040000_000") == {"2024-02", "2024-03", "2024-04", "2025-01"}
    pipeline.run(spark, deliveries(spark, "202402050000_000", **{"members": [], "accounts": [], "cards": [], "transactions": april}), wh, as_of=as_of)
    assert diff(wh.read(GOLD_FLAT), patched) == ([], [])


def test_a_failing_report_leaves_the_stored_one(spark):
    wh = warehouses(spark)[0]
    pipeline.run(spark, deliveries(spark), wh, as_of=dt.datetime(2025, 1, 1))
    rows = wh.read(GOLD_FLAT).count()
    failing = wh.read(GOLD_FLAT).withColumn("des_transacao_movimento", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        wh.monthly(GOLD_FLAT).replace(failing)
    assert wh.read(GOLD_FLAT).count() == rows > 0
    assert wh.monthly(GOLD_FLAT).superseded() == []
