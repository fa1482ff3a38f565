"""Silver: normalise text, validate values, and drop rows whose parents did not survive.

Each ``clean_*`` function takes the bronze rows and this run's kept parents
and returns the kept rows; rejected parents cascade down to every child.
``reject_reasons`` explains every bronze row that does not make it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import rules, text
from strata.operators.integrity import keep_referenced
from strata.specs import ACCOUNTS, CARDS, MEMBERS, TRANSACTIONS


def _stored(df: DataFrame, spec, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*spec.columns, *keep)


def normalized_members(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stored(bronze, MEMBERS, keep).withColumns(
        {
            "nome": text.upper_stripped("nome"),
            "sobrenome": text.upper_stripped("sobrenome"),
            "email": text.strip_spaces("email"),
        }
    )


def member_rule() -> Column:
    return rules.valid_email("email")


def clean_members(bronze: DataFrame) -> DataFrame:
    """Members with a well-formed e-mail; names upper-cased and stripped, e-mail stripped."""
    return normalized_members(bronze).filter(member_rule())


def normalized_accounts(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stored(bronze, ACCOUNTS, keep).withColumn("tipo", text.upper_stripped("tipo"))


def account_rules(as_of: Column) -> list[tuple[str, Column]]:
    return [
        ("tipo_invalido", F.coalesce(rules.known_account_type("tipo"), F.lit(False))),
        ("data_invalida", rules.not_after("data_criacao", as_of)),
    ]


def clean_accounts(bronze: DataFrame, kept_members: DataFrame, as_of: Column) -> DataFrame:
    """Accounts of a known type, opened by the run time, owned by a kept member."""
    df = normalized_accounts(bronze)
    for _, rule in account_rules(as_of):
        df = df.filter(rule)
    return keep_referenced(df, "id_associado", kept_members)


def normalized_cards(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stored(bronze, CARDS, keep).withColumn("nom_impresso", text.upper_stripped("nom_impresso"))


def clean_cards(bronze: DataFrame, kept_members: DataFrame, kept_accounts: DataFrame) -> DataFrame:
    """Cards whose holder is a kept member and whose account is a kept account, checked independently."""
    df = normalized_cards(bronze)
    df = keep_referenced(df, "id_associado", kept_members)
    return keep_referenced(df, "id_conta", kept_accounts)


def normalized_transactions(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stored(bronze, TRANSACTIONS, keep).withColumn("des_transacao", text.upper_stripped("des_transacao"))


def transaction_rules(as_of: Column) -> list[tuple[str, Column]]:
    return [
        ("valor_nao_positivo", rules.positive("vlr_transacao")),
        ("data_invalida", rules.not_after("data_movimento", as_of)),
    ]


def clean_transactions(
    bronze: DataFrame, kept_cards: DataFrame, as_of: Column, hot_cards: Sequence = ()
) -> DataFrame:
    """Positive, dated, not-future transactions on kept cards; description upper-cased and stripped."""
    df = normalized_transactions(bronze)
    for _, rule in transaction_rules(as_of):
        df = df.filter(rule)
    return keep_referenced(df, "id_cartao", kept_cards, hot=hot_cards)


def clean_all(
    members: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    as_of: Column,
    hot_cards: Sequence = (),
) -> dict[str, DataFrame]:
    """The four silver tables of one run from the given bronze tables, as lazy DataFrames."""
    m = clean_members(members)
    a = clean_accounts(accounts, m, as_of)
    c = clean_cards(cards, m, a)
    t = clean_transactions(transactions, c, as_of, hot_cards)
    return {"associado": m, "conta": a, "cartao": c, "movimento": t}


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, passes in checks:
        fails = ~F.coalesce(passes, F.lit(False))
        out = F.when(fails, F.lit(reason)) if out is None else out.when(fails, F.lit(reason))
    return out


def _parent_flag(child: DataFrame, column: str, parent: DataFrame, flag: str) -> DataFrame:
    keys = parent.select(F.col("id").alias(column), F.lit(True).alias(flag))
    return child.join(keys, column, "left")


def reject_reasons(
    bronze: dict[str, DataFrame], silver: dict[str, DataFrame], as_of: Column
) -> DataFrame:
    """(entidade, id, motivo) for every bronze row absent from silver, with the first rule it fails.

    Own-value rules come first, then parents; a parent counts as absent when
    it is not kept in this run, whatever the reason.
    """
    m = normalized_members(bronze["associado"]).select(
        F.lit("associado").alias("entidade"), "id",
        _first_failure([("email_invalido", member_rule())]).alias("motivo"),
    )

    a = normalized_accounts(bronze["conta"])
    a = _parent_flag(a, "id_associado", silver["associado"], "_m")
    a = a.select(
        F.lit("conta").alias("entidade"), "id",
        _first_failure(account_rules(as_of) + [("associado_ausente", F.col("_m").isNotNull())]).alias("motivo"),
    )

    c = normalized_cards(bronze["cartao"])
    c = _parent_flag(c, "id_associado", silver["associado"], "_m")
    c = _parent_flag(c, "id_conta", silver["conta"], "_a")
    c = c.select(
        F.lit("cartao").alias("entidade"), "id",
        _first_failure(
            [("associado_ausente", F.col("_m").isNotNull()), ("conta_ausente", F.col("_a").isNotNull())]
        ).alias("motivo"),
    )

    t = normalized_transactions(bronze["movimento"])
    t = _parent_flag(t, "id_cartao", silver["cartao"], "_c")
    t = t.select(
        F.lit("movimento").alias("entidade"), "id",
        _first_failure(transaction_rules(as_of) + [("cartao_ausente", F.col("_c").isNotNull())]).alias("motivo"),
    )
    return m.unionByName(a).unionByName(c).unionByName(t).filter(F.col("motivo").isNotNull())


# Reference SQL (DuckDB) for the silver tables of one run, following the
# bronze views of ``strata.plans.bronze.BRONZE_STATE_SQL``; run time
# 2025-01-01 00:00:00.  Used by the tests as an independent statement of the rules.
SILVER_TABLES_SQL = r"""
silver_associado AS (
  SELECT id, upper(trim(nome, ' ')) AS nome, upper(trim(sobrenome, ' ')) AS sobrenome, idade,
         trim(email, ' ') AS email
  FROM bronze_associado
  WHERE regexp_full_match(trim(email, ' '), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')),
silver_conta AS (
  SELECT id, upper(trim(tipo, ' ')) AS tipo, data_criacao, id_associado
  FROM bronze_conta
  WHERE upper(trim(tipo, ' ')) IN ('CORRENTE', 'POUPANCA', 'EMPRESARIAL')
    AND data_criacao <= TIMESTAMP '2025-01-01 00:00:00'
    AND id_associado IN (SELECT id FROM silver_associado)),
silver_cartao AS (
  SELECT id, num_cartao, upper(trim(nom_impresso, ' ')) AS nom_impresso, data_criacao, id_conta, id_associado
  FROM bronze_cartao
  WHERE id_associado IN (SELECT id FROM silver_associado)
    AND id_conta IN (SELECT id FROM silver_conta)),
silver_movimento AS (
  SELECT id, vlr_transacao, upper(trim(des_transacao, ' ')) AS des_transacao, data_movimento, id_cartao
  FROM bronze_movimento
  WHERE vlr_transacao > 0
    AND data_movimento <= TIMESTAMP '2025-01-01 00:00:00'
    AND id_cartao IN (SELECT id FROM silver_cartao))
"""
