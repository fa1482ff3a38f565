"""Replay of the delivery history as one full run per delivery day, computed without looping over runs.

A daily run applies that day's accepted files to bronze, cleans all of
bronze with the run time ``day + 1`` (the run happens at the end of the
delivery day) and this run's kept parents, upserts silver (never deleting)
and rebuilds gold from silver.  After the last day, each silver row is the
version kept by the latest run that kept its id.

Instead of running every day, each bronze version gets the interval of run
days on which it is the stored version (from its file's day until the next
accepted version's day).  A version is kept on the days of that interval
where its own rules hold (date rules hold from a first day on) and where its
parents are kept: interval intersections through equi-joins on the parent
key.  The final silver row of an id is the kept interval holding the latest
run day.  Work grows with the number of versions, not with versions times
days; only the calendar of run days (bounded by the length of the history)
is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.acceptance import file_verdicts
from strata.operators.keyed import latest_by_key
from strata.operators.skew import hot_keys, split_join
from strata.plans import bronze as bronze_plan
from strata.plans import gold as gold_plan
from strata.plans import silver as silver_plan
from strata.plans.layers import Warehouse
from strata.session import new_run_folder
from strata.sources.deliveries import read_all_raw
from strata.specs import ENTITIES, FILE_COLUMN, EntitySpec

# Delivery slot in file names: <entity>_<yyyyMMddHHmm>_<sender>.<ext>; the day is the first 8 digits.
SLOT_DAY = r"_(\d{8})\d{4}_"
OPEN_END = dt.date(9999, 12, 31)


def delivery_day(c: str = FILE_COLUMN) -> Column:
    """The delivery day encoded in a file name (NULL when the name has no slot)."""
    return F.try_to_date(F.regexp_extract(F.col(c), SLOT_DAY, 1), "yyyyMMdd")


def run_days(raw: dict[str, DataFrame]) -> list[dt.date]:
    """Distinct delivery days over every file of every entity; bounded by the length of the history."""
    days = None
    for e in ENTITIES:
        d = raw[e.name].select(delivery_day().alias("dia")).distinct()
        days = d if days is None else days.unionByName(d)
    return sorted(r["dia"] for r in days.distinct().collect() if r["dia"] is not None)


def first_run_day_on_or_after(ts: Column) -> Column:
    """First run day d whose run time (d + 1 day, midnight) is not before ``ts``."""
    before = ts - F.expr("INTERVAL 1 DAY")
    return F.when(before == F.to_date(before).cast("timestamp_ntz"), F.to_date(before)).otherwise(
        F.date_add(F.to_date(before), 1)
    )


def versions(raw: DataFrame, spec: EntitySpec, last_day: dt.date) -> DataFrame:
    """Accepted, typed rows with the run days [_from, _to) on which each is the stored version.

    Same-day versions are ordered by file name; one superseded the same day is never stored by a run.
    """
    rows = bronze_plan.accepted_rows(raw, spec, file_verdicts(raw, spec)).filter(F.col(spec.key).isNotNull())
    rows = rows.withColumn("_from", F.coalesce(delivery_day(), F.lit(last_day)))
    w = Window.partitionBy(spec.key).orderBy("_from", FILE_COLUMN)
    nxt = F.lead("_from").over(w)
    return rows.withColumn("_to", F.coalesce(nxt, F.lit(OPEN_END))).filter(F.col("_to") > F.col("_from"))


def _intersect(child: DataFrame, column: str, parent: DataFrame, hot=()) -> DataFrame:
    """Narrow each child interval to the days its parent is kept (one row per overlapping parent interval)."""
    p = parent.select(F.col("id").alias(column), F.col("_from").alias("_pf"), F.col("_to").alias("_pt"))
    joined = split_join(child, p, column, "inner", hot) if hot else child.join(p, column)
    return (
        joined.withColumn("_from", F.greatest("_from", "_pf"))
        .withColumn("_to", F.least("_to", "_pt"))
        .drop("_pf", "_pt")
        .filter(F.col("_to") > F.col("_from"))
    )


def _own_from(df: DataFrame, ts: str) -> DataFrame:
    return df.filter(F.col(ts).isNotNull()).withColumn("_from", F.greatest("_from", first_run_day_on_or_after(F.col(ts))))


def kept_intervals(raw: dict[str, DataFrame], last_day: dt.date) -> dict[str, DataFrame]:
    """Per entity, the cleaned rows with the run-day intervals on which a daily run keeps them."""
    v = {e.name: versions(raw[e.name], e, last_day) for e in ENTITIES}
    m = _cleaned(v["associado"], silver_plan.normalized_members, [silver_plan.member_rule()])
    a = _cleaned(v["conta"], silver_plan.normalized_accounts,
                 [F.coalesce(silver_plan.rules.known_account_type("tipo"), F.lit(False))])
    a = _intersect(_own_from(a, "data_criacao"), "id_associado", m)
    c = _cleaned(v["cartao"], silver_plan.normalized_cards, [])
    c = _intersect(_intersect(c, "id_associado", m), "id_conta", a)
    t = _cleaned(v["movimento"], silver_plan.normalized_transactions, [silver_plan.rules.positive("vlr_transacao")])
    hot = hot_keys(t, "id_cartao")
    t = _intersect(_own_from(t, "data_movimento"), "id_cartao", c, hot)
    return {"associado": m, "conta": a, "cartao": c, "movimento": t}


def _cleaned(versions_df: DataFrame, normalize, checks: list[Column]) -> DataFrame:
    """Normalised values of each version, keeping its interval, filtered by rules that do not depend on time."""
    out = normalize(versions_df, keep=("_from", "_to"))
    for check in checks:
        out = out.filter(check)
    return out


def final_silver(kept: DataFrame, spec: EntitySpec, calendar: DataFrame, last_run: dt.date) -> DataFrame:
    """For each id, the version kept by the latest run day; columns of the silver table."""
    last_day_in = F.when(F.col("_to") == F.lit(OPEN_END), F.lit(last_run)).otherwise(F.date_sub("_to", 1))
    placed = kept.withColumn("_probe", F.least(last_day_in, F.lit(last_run))).join(
        F.broadcast(calendar), F.col("_probe") == calendar["dia"]
    )
    placed = placed.filter(F.col("_last_run") >= F.col("_from"))
    return latest_by_key(placed.select(*spec.columns, "_last_run"), spec.key, "_last_run").select(*spec.columns)


def calendar_of(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    """(dia, _last_run): for every calendar day of the history, the latest run day on or before it."""
    rows, j = [], 0
    day = days[0]
    while day <= days[-1]:
        while j + 1 < len(days) and days[j + 1] <= day:
            j += 1
        rows.append((day, days[j]))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "dia date, _last_run date")


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The flat report after replaying every delivery day as one run (run time: the next midnight)."""
    raw = read_all_raw(spark, folder)
    days = run_days(raw)
    if not days:
        return gold_plan.flat_transactions(*[spark.createDataFrame([], e.stored_schema()) for e in ENTITIES])
    wh = Warehouse(spark, new_run_folder(spark, "replay"))
    calendar = calendar_of(spark, days)
    kept = kept_intervals(raw, days[-1])
    final = {e.name: wh.stage(f"replay-{e.name}", final_silver(kept[e.name], e, calendar, days[-1])) for e in ENTITIES}
    return gold_plan.flat_transactions(final["associado"], final["conta"], final["cartao"], final["movimento"])
