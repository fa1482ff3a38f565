"""Fraud-risk score for each valid transaction, from card velocity, amount spikes and card ownership.

Features, all computed per transaction with its event time of day:

- ``recentes_10min``: transactions on the same card in the 10 minutes up to
  and including this one (bursts of charges are the classic card-testing
  pattern);
- ``razao_media_30d``: the amount over the card's average daily-transaction
  amount in the 30 days before the event day;
- ``portador_diferente``: the card holder is not the account owner.

The velocity window is evaluated per (card, hour): each transaction also
appears, as context only, in the next hour when it lies in the last 10
minutes of its own hour.  So every window partition holds one hour of one
card at most (plus a 10-minute carry-over), and even a card with a third of
all rows never lands in a single task.  Averages come from per-(card, day)
pre-aggregates, one short series per card.

The score is a weighted sum in [0, 1]; ``alerta`` marks scores of 0.5 or more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parsing import parse_dmy_datetime
from strata.functions.rules import DEFAULT_AS_OF, as_of_literal
from strata.functions.text import upper_stripped
from strata.operators.acceptance import file_verdicts
from strata.operators.integrity import keep_referenced
from strata.operators.keyed import latest_by_key
from strata.operators.skew import split_join
from strata.plans import bronze as bronze_plan
from strata.plans import pipeline
from strata.plans import silver as silver_plan
from strata.session import staged
from strata.sources.deliveries import read_all_raw
from strata.specs import FILE_COLUMN, TRANSACTIONS

VELOCITY_SECONDS = 600
AVERAGE_DAYS = 30
WEIGHTS = {"velocity": 0.5, "amount": 0.35, "holder": 0.15}
ALERT_AT = 0.5


def _epoch_seconds(c):
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


def valid_transactions_with_time(raw: DataFrame, cards: DataFrame, as_of, hot: Sequence = ()) -> DataFrame:
    """Bronze-state transactions that pass the silver rules, keeping the event's time of day."""
    verdicts = file_verdicts(raw, TRANSACTIONS)
    accepted = raw.join(bronze_plan.accepted_files(verdicts), FILE_COLUMN, "left_semi")
    rows = accepted.select(
        *[f.conformed() for f in TRANSACTIONS.fields], FILE_COLUMN,
        parse_dmy_datetime("data_movimento").alias("evento"),
    )
    latest = latest_by_key(rows, "id", FILE_COLUMN)
    latest = latest.withColumn("des_transacao", upper_stripped("des_transacao"))
    for _, rule in silver_plan.transaction_rules(as_of):
        latest = latest.filter(rule)
    return keep_referenced(latest, "id_cartao", cards, hot=hot)


def velocity(tx: DataFrame) -> DataFrame:
    """(id, recentes_10min): transactions of the same card within the 10 minutes up to each one."""
    t = tx.select("id", "id_cartao", _epoch_seconds("evento").alias("_s"))
    t = t.withColumn("_hour", F.floor(F.col("_s") / 3600))
    own = t.withColumn("_own", F.lit(True))
    carry = (
        t.filter(F.col("_s") - F.col("_hour") * 3600 >= 3600 - VELOCITY_SECONDS)
        .withColumn("_hour", F.col("_hour") + 1)
        .withColumn("_own", F.lit(False))
    )
    w = Window.partitionBy("id_cartao", "_hour").orderBy("_s").rangeBetween(-VELOCITY_SECONDS + 1, 0)
    counted = own.unionByName(carry).withColumn("recentes_10min", F.count(F.lit(1)).over(w))
    # Equal timestamps: a range frame counts every row at the same second, which is what a burst is.
    return counted.filter("_own").select("id", "recentes_10min")


def trailing_average(tx: DataFrame) -> DataFrame:
    """(id_cartao, dia, media_30d): the card's average amount over the 30 days before each day."""
    daily = tx.groupBy("id_cartao", F.col("evento").cast("date").alias("dia")).agg(
        F.sum("vlr_transacao").alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    day_number = F.datediff(F.col("dia"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("id_cartao").orderBy(day_number).rangeBetween(-AVERAGE_DAYS, -1)
    return daily.select(
        "id_cartao", "dia", (F.sum("_v").over(w) / F.sum("_n").over(w)).cast("double").alias("media_30d")
    )


def score(tx: DataFrame, cards: DataFrame, accounts: DataFrame, hot: Sequence = ()) -> DataFrame:
    holder = cards.select(F.col("id").alias("id_cartao"), "id_conta", F.col("id_associado").alias("_holder")).join(
        accounts.select(F.col("id").alias("id_conta"), F.col("id_associado").alias("_owner")), "id_conta"
    )
    base = tx.select("id", "id_cartao", "vlr_transacao", "des_transacao", "evento",
                     F.col("evento").cast("date").alias("dia"))
    other_holder = holder.select("id_cartao", (F.col("_holder") != F.col("_owner")).alias("portador_diferente"))
    features = base.join(velocity(tx), "id").join(trailing_average(tx), ["id_cartao", "dia"], "left")
    features = split_join(features, other_holder, "id_cartao", hot=hot)
    ratio = (F.col("vlr_transacao").cast("double") / F.col("media_30d"))
    s_velocity = F.least(F.lit(1.0), (F.col("recentes_10min") - 1) / 4.0)
    s_amount = F.coalesce(F.least(F.lit(1.0), F.greatest(F.lit(0.0), (ratio - 1.0) / 4.0)), F.lit(0.0))
    s_holder = F.col("portador_diferente").cast("double")
    total = WEIGHTS["velocity"] * s_velocity + WEIGHTS["amount"] * s_amount + WEIGHTS["holder"] * s_holder
    return features.select(
        F.col("id").alias("id_movimento"), "id_cartao", F.col("evento").alias("momento"), "vlr_transacao",
        "recentes_10min", ratio.alias("razao_media_30d"), "portador_diferente",
        F.round(total, 4).alias("risco"), (total >= ALERT_AT).alias("alerta"),
    )


def transaction_fraud_scoring(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Risk score for every valid transaction of one run, with the features behind it."""
    raw = read_all_raw(spark, folder)
    s = pipeline.silver_snapshot(spark, raw, as_of)
    # The scored transactions are staged: velocity, averages and the score all read them.
    tx = staged(valid_transactions_with_time(raw["movimento"], s["cartao"], as_of_literal(as_of), s["_hot"]), "scored")
    return score(tx, s["cartao"], s["conta"], s["_hot"])
