"""The card pipeline on a made-up fixture: cleaning rules, cascades, reruns and rejected files."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import pipeline
from strata.plans.layers import GOLD_FLAT, LOAD_LOG, SILVER_LOG, Warehouse
from strata.session import new_run_folder

from cards_fixture import MEMBER_ROWS, TRANSACTION_ROWS, deliveries


# The fixture's dates lie around this run time.
AS_OF = dt.datetime(2025, 1, 1)


def _wh(spark):
    return Warehouse(spark, new_run_folder(spark, "test"))


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.fixture(scope="module")
def first_run(spark):
    wh = _wh(spark)
    pipeline.run(spark, deliveries(spark), wh, as_of=AS_OF)
    return wh


def test_silver_rules(first_run):
    wh = first_run
    assert ids(wh.read("silver.associado")) == [1, 2, 5]
    assert ids(wh.read("silver.conta")) == [10, 11]
    assert ids(wh.read("silver.cartao")) == [100, 101, 102]
    assert ids(wh.read("silver.movimento")) == [1000, 1001, 1002, 1003]


def test_silver_values_are_cleaned(first_run):
    m = {r["id"]: r for r in first_run.read("silver.associado").collect()}
    assert m[1]["nome"] == "ANA" and m[1]["email"] == "Ana@Example.com"
    assert m[2]["nome"] == "JOÃO" and m[2]["sobrenome"] is None and m[2]["idade"] is None
    assert m[5]["idade"] == -1
    t = {r["id"]: r for r in first_run.read("silver.movimento").collect()}
    assert t[1002]["vlr_transacao"] == Decimal("1.01")
    assert t[1003]["vlr_transacao"] == Decimal("0.01") and t[1003]["des_transacao"] is None
    assert t[1000]["data_movimento"] == dt.datetime(2024, 2, 1)


def test_gold_attributes_spending_to_the_account_owner(first_run):
    rows = sorted(
        (r["nome_associado"], str(r["vlr_transacao_movimento"]), r["nome_impresso_cartao"], r["tipo_conta"])
        for r in first_run.read(GOLD_FLAT).collect()
    )
    assert rows == [("ANA", "1.01", "ELI M", "CORRENTE"), ("ANA", "10.50", "ANA S", "CORRENTE"),
                    ("ANA", "10.50", "ANA S", "CORRENTE"), ("JOÃO", "0.01", "JOAO", "POUPANCA")]


def test_gold_keeps_16_digit_card_numbers_exact(first_run):
    numbers = {r["numero_cartao"] for r in first_run.read(GOLD_FLAT).collect()}
    assert numbers == {9900000000000001, 9900000000000003, None}


def test_log_has_one_row_per_accepted_file_with_growing_ids(first_run):
    log = first_run.read(LOAD_LOG).orderBy("id").collect()
    assert [r["tabela_carga"] for r in log] == ["bronze.associado", "bronze.conta", "bronze.cartao", "bronze.movimento"]
    assert [r["id"] for r in log] == [1, 2, 3, 4]


def test_same_files_again_change_no_table_and_log_again(spark):
    wh = _wh(spark)
    raw = deliveries(spark)
    pipeline.run(spark, raw, wh, as_of=AS_OF)
    before = {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in ("bronze.movimento", "silver.cartao")}
    pipeline.run(spark, raw, wh, as_of=AS_OF, gold_mode="append")
    for t, rows in before.items():
        assert sorted(map(tuple, wh.read(t).collect()), key=repr) == rows
    assert wh.read(LOAD_LOG).count() == 8
    assert sorted(r["id"] for r in wh.read(LOAD_LOG).collect()) == list(range(1, 9))
    assert wh.read(GOLD_FLAT).count() == 8


def test_upsert_replaces_whole_rows_and_never_deletes(spark):
    wh = _wh(spark)
    pipeline.run(spark, deliveries(spark), wh, as_of=AS_OF)
    second_members = [(1, " ana ", None, 30, " Ana@Example.com "), (3, "caio", "lima", 40, "caio@example.com")]
    second = deliveries(spark, "202402010000_000", members=second_members, accounts=[], cards=[], transactions=[])
    pipeline.run(spark, second, wh, as_of=AS_OF)
    bronze = {r["id"]: r for r in wh.read("bronze.associado").collect()}
    assert bronze[1]["sobrenome"] is None
    assert 2 in bronze
    # Member 3 now valid: its account and card enter silver because all of bronze is cleaned again.
    assert 3 in ids(wh.read("silver.associado"))
    assert 15 in ids(wh.read("silver.conta"))
    assert 104 in ids(wh.read("silver.cartao"))


def test_a_member_turning_invalid_keeps_old_silver_and_gold_rows(spark):
    wh = _wh(spark)
    pipeline.run(spark, deliveries(spark), wh, as_of=AS_OF)
    bad_email = [(1, " ana ", "silva", 30, "not-an-email")]
    new_tx = [(1009, 7.0, "loja", "03/02/2024 10:00:00", 100)]
    second = deliveries(spark, "202402010000_000", members=bad_email, accounts=[], cards=[], transactions=new_tx)
    pipeline.run(spark, second, wh, as_of=AS_OF)
    assert wh.read("bronze.associado").filter("id = 1").first()["email"] == "not-an-email"
    assert wh.read("silver.associado").filter("id = 1").first()["email"] == "Ana@Example.com"
    assert 1009 not in ids(wh.read("silver.movimento"))
    assert wh.read(GOLD_FLAT).filter(F.col("nome_associado") == "ANA").count() == 3


@pytest.mark.parametrize("bad_row", [
    (None, "x", "y", 1, "a@b.com"),
    (1, "x", "y", 1, "a@b.com"),
    (3_000_000_000, "x", "y", 1, "a@b.com"),
    (7, "x" * 101, "y", 1, "a@b.com"),
])
def test_a_defective_file_changes_nothing(spark, bad_row):
    wh = _wh(spark)
    pipeline.run(spark, deliveries(spark), wh, as_of=AS_OF)
    before = sorted(map(tuple, wh.read("bronze.associado").collect()), key=repr)
    rows = [(1, "changed", "changed", 1, "changed@example.com"), bad_row]
    second = deliveries(spark, "202402010000_000", members=rows, accounts=[], cards=[], transactions=[])
    result = pipeline.run(spark, second, wh, as_of=AS_OF, keep_stages=True)
    assert sorted(map(tuple, wh.read("bronze.associado").collect()), key=repr) == before
    verdict = result.verdicts["associado"].first()
    assert verdict["aceito"] is False
    assert wh.read(LOAD_LOG).filter(F.col("nome_arquivo").startswith("associado_2024020")).count() == 0


def test_amount_too_large_rejects_the_transaction_file(spark):
    wh = _wh(spark)
    rows = TRANSACTION_ROWS + [(2000, 1e8, "x", "01/02/2024 10:00:00", 100)]
    result = pipeline.run(spark, deliveries(spark, transactions=rows), wh, as_of=AS_OF, keep_stages=True)
    assert result.verdicts["movimento"].first()["motivo"] == "fora_do_limite"
    assert wh.read("bronze.movimento").count() == 0


def test_without_a_run_time_the_clock_decides(spark):
    wh = _wh(spark)
    today = dt.datetime.now()
    days = [(3000, today - dt.timedelta(days=1)), (3001, today + dt.timedelta(days=2))]
    rows = [(i, 5.0, "x", d.strftime("%d/%m/%Y %H:%M:%S"), 100) for i, d in days]
    pipeline.run(spark, deliveries(spark, transactions=rows), wh)
    assert ids(wh.read("silver.movimento")) == [3000]


def test_silver_log_names_the_files_that_kept_rows_rest_on(spark):
    wh = _wh(spark)
    for _ in range(2):
        pipeline.run(spark, deliveries(spark), wh, as_of=AS_OF)
    # A later delivery replaces members 1 and 2 but not 5.
    pipeline.run(spark, deliveries(spark, suffix="202402010000_000", members=MEMBER_ROWS[:2], accounts=[], cards=[], transactions=[]), wh, as_of=AS_OF)
    log = [r for r in wh.read(SILVER_LOG).orderBy("id").collect() if r["tabela_carga"] == "silver.associado"]
    assert [r["nome_arquivo"][10:16] for r in log] == ["202401", "202401", "202401", "202402"]
    assert len({r["id"] for r in log}) == 4


def test_only_a_missing_path_counts_as_an_empty_table(spark, monkeypatch):
    wh = _wh(spark)
    assert not wh.exists("silver.conta") and wh.read("silver.conta").count() == 0
    monkeypatch.setattr(wh, "path", lambda table: "nosuchstore:" + table)  # fails for another reason than a missing path
    with pytest.raises(Exception):
        wh.read("silver.conta").count()
