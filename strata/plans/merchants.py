"""Reports on merchants and card numbers: net spending, likely places of card theft, reissued cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.bronze import BRONZE_STATE_SQL, accepted_rows, bronze_state
from strata.plans.pipeline import silver_snapshot
from strata.plans.silver import SILVER_TABLES_SQL
from strata.session import staged
from strata.sources.deliveries import read_all_raw, read_raw, table_path
from strata.specs import CARDS, FILE_COLUMN, TRANSACTIONS

MONEY_TOTAL = "decimal(20,2)"


def merchant_name(description: Column) -> Column:
    """One name for all spellings: upper case, single spaces, without the kind of charge and the instalment number."""
    name = F.trim(F.regexp_replace(F.upper(description), r"(?U)\s+", " "))
    name = F.regexp_replace(name, r"^(COMPRA|PGTO|ESTORNO)( |$)", "")
    return F.regexp_replace(name, r"(^| )PARC [0-9]{2}/[0-9]{2}$", "")


def merchant_net_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: purchases, refunds and what is left, whatever way its name is written."""
    rows = bronze_state(read_raw(spark, folder, TRANSACTIONS), TRANSACTIONS).filter(F.col("des_transacao").isNotNull())
    amount = F.col("vlr_transacao")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).cast(MONEY_TOTAL)

    return rows.groupBy(merchant_name(F.col("des_transacao")).alias("estabelecimento")).agg(
        F.count_if(amount > 0).alias("compras"),
        total(amount > 0).alias("valor_compras"),
        F.count_if(amount < 0).alias("estornos"),
        total(amount < 0).alias("valor_estornos"),
        total(amount != 0).alias("valor_liquido"),
    )


def exposure_by_merchant(transactions: DataFrame, reviews: DataFrame, days: int = 90) -> DataFrame:
    """Per merchant: its cards, and those used there in the ``days`` days before their first confirmed fraud.

    ``transactions`` are cleaned ones, ``reviews`` has ``id_movimento, fraude``.
    A merchant with a high share of such cards is a likely place of card theft.
    """
    frauds = reviews.filter("fraude").select(F.col("id_movimento").alias("id"))
    first_fraud = transactions.join(frauds, "id", "left_semi").groupBy("id_cartao").agg(
        F.min(F.to_date("data_movimento")).alias("_fraud_day")
    )
    visits = transactions.filter(F.col("des_transacao").isNotNull()).select(
        merchant_name(F.col("des_transacao")).alias("estabelecimento"), "id_cartao", F.to_date("data_movimento").alias("_day")
    )
    # One row per merchant, card and day, so that busy cards are small before the join.
    joined = visits.distinct().join(first_fraud, "id_cartao", "left")
    before = F.datediff("_fraud_day", "_day").between(1, days)
    cards = joined.groupBy("estabelecimento", "id_cartao").agg(F.coalesce(F.bool_or(before), F.lit(False)).alias("_exposed"))
    counted = cards.groupBy("estabelecimento").agg(F.count("*").alias("cartoes"), F.count_if("_exposed").alias("expostos"))
    return counted.withColumn("taxa", F.col("expostos") / F.col("cartoes"))


def fraud_exposure_by_merchant(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Merchants where cards were used shortly before their first confirmed fraud."""
    silver = silver_snapshot(spark, read_all_raw(spark, folder))["movimento"]
    # Staged, because both the frauds and the visits come from it.
    transactions = staged(silver.select("id", "id_cartao", "des_transacao", "data_movimento"), "cleaned")
    return exposure_by_merchant(transactions, spark.read.parquet(table_path(folder, "analises_fraude")), days)


def card_reissue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per card number: the card ids that ever carried it, by issue time, and which of them still do."""
    rows = accepted_rows(read_raw(spark, folder, CARDS), CARDS)
    carried = rows.filter(F.col("num_cartao").isNotNull()).groupBy("num_cartao", "id").agg(
        F.max_by("data_criacao", FILE_COLUMN).alias("data_criacao"),
        F.min(FILE_COLUMN).alias("primeiro_arquivo"),
        F.max(FILE_COLUMN).alias("ultimo_arquivo"),
    )
    # An accepted file holds an id once, so the id's last file tells which number it carries now.
    last = rows.groupBy("id").agg(F.max(FILE_COLUMN).alias("_last"))
    number = Window.partitionBy("num_cartao")
    return carried.join(last, "id").select(
        "num_cartao",
        "id",
        F.row_number().over(number.orderBy(F.col("data_criacao").asc_nulls_last(), "id")).alias("posicao"),
        F.count("*").over(number).alias("cartoes"),
        "data_criacao",
        "primeiro_arquivo",
        "ultimo_arquivo",
        (F.col("ultimo_arquivo") == F.col("_last")).alias("atual"),
    )


# -- reference SQL (DuckDB over the raw tables registered under their names) --
MERCHANT_NET_SPEND_SQL = "WITH " + BRONZE_STATE_SQL + r""",
spelled AS (SELECT trim(regexp_replace(upper(des_transacao), '[\s\x{00A0}]+', ' ', 'g')) AS d, vlr_transacao AS v
            FROM bronze_movimento WHERE des_transacao IS NOT NULL),
named AS (SELECT regexp_replace(regexp_replace(d, '^(COMPRA|PGTO|ESTORNO)( |$)', ''), '(^| )PARC [0-9]{2}/[0-9]{2}$', '')
                 AS estabelecimento, v FROM spelled)
SELECT estabelecimento, count(*) FILTER (v > 0) AS compras, coalesce(sum(v) FILTER (v > 0), 0)::DECIMAL(20,2) AS valor_compras,
       count(*) FILTER (v < 0) AS estornos, coalesce(sum(v) FILTER (v < 0), 0)::DECIMAL(20,2) AS valor_estornos,
       coalesce(sum(v), 0)::DECIMAL(20,2) AS valor_liquido
FROM named GROUP BY 1"""

FRAUD_EXPOSURE_BY_MERCHANT_SQL = "WITH " + BRONZE_STATE_SQL + "," + SILVER_TABLES_SQL + r""",
first_fraud AS (SELECT id_cartao, min(data_movimento)::DATE AS f FROM silver_movimento
                WHERE id IN (SELECT id_movimento FROM analises_fraude WHERE fraude) GROUP BY 1),
spelled AS (SELECT trim(regexp_replace(upper(des_transacao), '[\s\x{00A0}]+', ' ', 'g')) AS d, id_cartao, data_movimento::DATE AS v
            FROM silver_movimento WHERE des_transacao IS NOT NULL),
named AS (SELECT regexp_replace(regexp_replace(d, '^(COMPRA|PGTO|ESTORNO)( |$)', ''), '(^| )PARC [0-9]{2}/[0-9]{2}$', '')
                 AS estabelecimento, id_cartao, v FROM spelled)
SELECT estabelecimento, count(DISTINCT id_cartao) AS cartoes,
       count(DISTINCT id_cartao) FILTER (v >= f - 90 AND v < f) AS expostos, expostos / cartoes AS taxa
FROM named LEFT JOIN first_fraud USING (id_cartao) GROUP BY 1"""

CARD_REISSUE_HISTORY_SQL = "WITH " + BRONZE_STATE_SQL + """,
carried AS (SELECT num_cartao, id, arg_max(coalesce(data_criacao, TIMESTAMP '9999-01-01'), nome_arquivo) AS issued,
                   min(nome_arquivo) AS primeiro_arquivo, max(nome_arquivo) AS ultimo_arquivo
            FROM cartao_rows WHERE num_cartao IS NOT NULL GROUP BY ALL)
SELECT c.num_cartao, c.id, (row_number() OVER (PARTITION BY c.num_cartao ORDER BY issued, c.id))::INTEGER AS posicao,
       count(*) OVER (PARTITION BY c.num_cartao) AS cartoes, nullif(issued, TIMESTAMP '9999-01-01') AS data_criacao,
       primeiro_arquivo, ultimo_arquivo, coalesce(b.num_cartao = c.num_cartao, false) AS atual
FROM carried c JOIN bronze_cartao b USING (id)"""
