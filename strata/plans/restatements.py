"""How the spending reported for a month changed at later month ends, as late and corrected rows arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.rules import DEFAULT_AS_OF, as_of_literal
from strata.operators.acceptance import file_verdicts
from strata.operators.keyed import latest_by_key
from strata.plans.bronze import BRONZE_STATE_SQL, accepted_files
from strata.plans.cards import silver_cards
from strata.plans.silver import SILVER_TABLES_SQL, transaction_rules
from strata.session import staged
from strata.sources.deliveries import read_raw
from strata.specs import FILE_COLUMN, LANDED_COLUMN, TRANSACTIONS


def month_changes(raw: DataFrame, cards: DataFrame, as_of) -> DataFrame:
    """``mes, fechamento, transacoes, valor``: what each month end adds to a month's spending or takes from it.

    A transaction's version counts from the month it landed in until a version
    from a later file lands.  Amounts are added up per card before the cards are
    looked up, so a busy card is a few rows there.
    """
    accepted = raw.join(accepted_files(file_verdicts(raw, TRANSACTIONS)), FILE_COLUMN, "left_semi")
    landed = F.trunc(LANDED_COLUMN, "month").alias("_from")
    versions = accepted.select(*[f.conformed() for f in TRANSACTIONS.fields], FILE_COLUMN, landed)
    monthly = latest_by_key(versions, ["id", "_from"], FILE_COLUMN)
    by_month = Window.partitionBy("id").orderBy("_from")
    newest = F.max(FILE_COLUMN).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    shown = monthly.withColumn("_newest", newest).filter(F.col("_newest").isNull() | (F.col(FILE_COLUMN) > F.col("_newest")))
    shown = shown.withColumn("_until", F.lead("_from").over(by_month))
    for _, rule in transaction_rules(as_of):
        shown = shown.filter(rule)

    def change(month: str, sign: int):
        return F.struct(
            F.col(month).alias("fechamento"), F.lit(sign).alias("transacoes"), (F.col("vlr_transacao") * sign).alias("valor")
        )

    steps = shown.select("id_cartao", F.trunc("data_movimento", "month").alias("mes"),
                         F.inline(F.array(change("_from", 1), change("_until", -1)))).filter("fechamento is not null")

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("transacoes").alias("transacoes"), F.sum("valor").alias("valor"))

    per_card = totals(steps, "id_cartao", "mes", "fechamento")
    valid = per_card.join(cards.select(F.col("id").alias("id_cartao")), "id_cartao", "left_semi")
    return totals(valid, "mes", "fechamento")


def month_close_restatements(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each month's transactions and amount as known at every month end since it first had any."""
    raw = read_raw(spark, folder, TRANSACTIONS)
    changes = staged(month_changes(raw, silver_cards(spark, folder), as_of_literal(as_of)), "month-changes")
    last = F.lit(raw.agg(F.max(F.trunc(LANDED_COLUMN, "month"))).first()[0]).cast("date")
    month_ends = F.explode(F.sequence(F.min("fechamento"), last, F.expr("INTERVAL 1 MONTH"))).alias("fechamento")
    known = changes.groupBy("mes").agg(month_ends).join(changes, ["mes", "fechamento"], "left")
    by_close = Window.partitionBy("mes").orderBy("fechamento")
    total = F.sum(F.coalesce("valor", F.lit(0))).over(by_close).cast("decimal(20,2)")
    closed = known.select(
        "mes", "fechamento", F.sum(F.coalesce("transacoes", F.lit(0))).over(by_close).alias("transacoes"), total.alias("valor_total")
    )
    return closed.select(
        F.date_format("mes", "yyyy-MM").alias("mes"),
        F.date_format("fechamento", "yyyy-MM").alias("fechamento"),
        "transacoes",
        "valor_total",
        (F.col("valor_total") - F.lag("valor_total").over(by_close)).cast("decimal(20,2)").alias("variacao"),
    )


# Reference SQL (DuckDB): every month end looks at all versions known by then.
MONTH_CLOSE_RESTATEMENTS_SQL = "WITH " + BRONZE_STATE_SQL + "," + SILVER_TABLES_SQL + """,
landed AS (
  SELECT r.*, date_trunc('month', m.recebido_em) AS landed_month
  FROM movimento_rows r JOIN movimento m ON m.nome_arquivo = r.nome_arquivo AND m.id = r.id),
closes AS (
  SELECT unnest(generate_series(min(date_trunc('month', recebido_em))::TIMESTAMP, max(date_trunc('month', recebido_em))::TIMESTAMP,
                                INTERVAL 1 MONTH)) AS month_end FROM movimento),
known AS (
  SELECT month_end, landed.* FROM closes JOIN landed ON landed_month <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, id ORDER BY nome_arquivo DESC) = 1),
counted AS (
  SELECT date_trunc('month', data_movimento) AS spent, month_end, count(*) AS n, sum(vlr_transacao) AS v FROM known
  WHERE vlr_transacao > 0 AND data_movimento <= TIMESTAMP '2025-01-01 00:00:00' AND id_cartao IN (SELECT id FROM silver_cartao)
  GROUP BY ALL),
firsts AS (SELECT spent, min(month_end) AS first_end FROM counted GROUP BY spent),
grid AS (
  SELECT f.spent, c.month_end, coalesce(n, 0)::BIGINT AS n, coalesce(v, 0)::DECIMAL(20,2) AS v
  FROM firsts f JOIN closes c ON c.month_end >= f.first_end
  LEFT JOIN counted k ON k.spent = f.spent AND k.month_end = c.month_end)
SELECT strftime(spent, '%Y-%m') AS mes, strftime(month_end, '%Y-%m') AS fechamento, n AS transacoes, v AS valor_total,
       (v - lag(v) OVER (PARTITION BY spent ORDER BY month_end))::DECIMAL(20,2) AS variacao
FROM grid"""
