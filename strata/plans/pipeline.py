"""One application run: raw deliveries to bronze, silver, gold and the CSV export.

Stages run in order and any exception stops the run before later stages
start.  A rejected delivery file is an expected outcome, recorded in the
verdicts, not a failure.  Silver is refreshed from the whole stored bronze
state with the parents kept in this run, and upserted (never deleted), so a
row that was valid in an earlier run keeps its old silver version; gold is
built from stored silver.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rules import DEFAULT_AS_OF, as_of_literal
from strata.operators.acceptance import file_verdicts
from strata.operators.skew import hot_keys
from strata.plans import bronze as bronze_plan
from strata.plans import gold as gold_plan
from strata.plans import silver as silver_plan
from strata.plans.layers import GOLD_FLAT, LOAD_LOG, SILVER_LOG, Warehouse
from strata.plans.monthly import month_of
from strata.specs import ENTITIES, FILE_COLUMN


@dataclass
class RunResult:
    warehouse: Warehouse
    verdicts: dict[str, DataFrame] = field(default_factory=dict)
    kept: dict[str, DataFrame] = field(default_factory=dict)
    log_rows: list[DataFrame] = field(default_factory=list)
    hot_cards: list = field(default_factory=list)
    loaded: dict[str, DataFrame] = field(default_factory=dict)  # keys in the files loaded into each table

    def gold(self) -> DataFrame:
        return self.warehouse.read(GOLD_FLAT)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name)


def run_started() -> dt.datetime:
    """Wall-clock time of the run start, the load time written to the log."""
    return dt.datetime.now()


def load_all_bronze(
    wh: Warehouse,
    raw: dict[str, DataFrame],
    load_time: dt.datetime,
    result: RunResult,
    skip_logged: bool = False,
) -> None:
    """The four bronze loads, then one load-log row per accepted file.

    The loads touch different tables, so they run as concurrent Spark jobs
    and share the cluster's cores; if any fails the stage raises once all
    have finished and nothing is logged.  Log ids follow load order (parents
    first, then file name).  A load that succeeded next to a failed one stays
    unlogged, and applying its files again on restart gives the same state.
    With ``skip_logged`` only files absent from the stored log are read.
    """
    logged = wh.read(LOAD_LOG).select(FILE_COLUMN).distinct() if skip_logged else None

    def load(spec) -> DataFrame:
        rows = raw[spec.name]
        if logged is not None:
            rows = rows.join(logged, FILE_COLUMN, "left_anti")
        verdicts = wh.stage(f"verdicts-{spec.name}", file_verdicts(rows, spec))
        result.loaded[spec.name] = bronze_plan.load_bronze(wh, rows, spec, verdicts, from_empty=wh.is_empty(spec.bronze_table))
        return verdicts

    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        futures = [pool.submit(load, spec) for spec in ENTITIES]
    for spec, future in zip(ENTITIES, futures):
        result.verdicts[spec.name] = future.result()
    every = None
    for spec in ENTITIES:
        v = result.verdicts[spec.name]
        every = v if every is None else every.unionByName(v)
    result.log_rows.append(bronze_plan.append_log(wh, every, load_time))


def refresh_silver(wh: Warehouse, as_of: Column, result: RunResult) -> None:
    """Clean all of stored bronze with this run's kept parents and upsert each silver table.

    Children are checked against the parents kept in this run, never against
    stored silver, which may still hold versions that fail today.  When a
    silver table is empty the kept rows are written to it directly and read
    back from there; otherwise they are staged first and upserted.
    """
    b = {e.name: wh.read(e.bronze_table) for e in ENTITIES}
    hot = hot_keys(b["movimento"], "id_cartao")
    result.hot_cards = hot

    def keep(name: str, rows: DataFrame) -> DataFrame:
        table = f"silver.{name}"
        if wh.is_empty(table):
            wh.replace_keyed(table, rows)
            kept = wh.read(table)
        else:
            kept = wh.stage(f"kept-{name}", rows)
            wh.upsert(table, kept, size=kept.count())
        result.kept[name] = kept
        return kept

    m = keep("associado", silver_plan.clean_members(b["associado"]))
    a = keep("conta", silver_plan.clean_accounts(b["conta"], m, as_of))
    c = keep("cartao", silver_plan.clean_cards(b["cartao"], m, a))
    keep("movimento", silver_plan.clean_transactions(b["movimento"], c, as_of, hot))


def log_silver(wh: Warehouse, result: RunResult, load_time: dt.datetime) -> None:
    """Append to silver's own log the delivery files on which the rows kept in this run rest.

    A row rests on the file whose version of it bronze holds.
    """
    files = None
    for e in ENTITIES:
        kept = result.kept[e.name].select(e.key)
        own = wh.read(e.bronze_table).select(e.key, FILE_COLUMN).join(kept, e.key, "left_semi").select(FILE_COLUMN).distinct()
        own = own.withColumn("tabela_carga", F.lit(f"silver.{e.name}"))
        files = own if files is None else files.unionByName(own)
    wh.append(SILVER_LOG, bronze_plan.log_rows(files, bronze_plan.next_log_id(wh, SILVER_LOG), load_time))


def silver_versions(wh: Warehouse) -> str:
    """Changes with every write to silver."""
    return wh.versions([f"silver.{e.name}" for e in ENTITIES])


def publish_gold(wh: Warehouse, mode: str = "overwrite", hot_cards: Sequence | None = None,
                 months: Collection[str] | None = None) -> None:
    """Rebuild the flat report from stored silver; ``append`` keeps earlier reports (N runs, N copies).

    ``hot_cards`` may pass the heavy card ids already found for this run.  With
    ``months`` (``yyyy-MM``) only those months are built and replaced.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"gold mode must be 'overwrite' or 'append', not {mode!r}")
    s, built_from = {e.name: wh.read(f"silver.{e.name}") for e in ENTITIES}, silver_versions(wh)
    transactions = s["movimento"]
    if months is not None:
        transactions = transactions.filter(month_of(F.col("data_movimento")).isin(list(months)))
    hot = list(hot_cards) if hot_cards is not None else hot_keys(transactions, "id_cartao")
    flat = gold_plan.flat_transactions(s["associado"], s["conta"], s["cartao"], transactions, hot)
    if mode == "overwrite":
        wh.monthly(GOLD_FLAT).replace(flat, months, built_from)
    else:
        wh.append(GOLD_FLAT, flat)


def run(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    wh: Warehouse,
    as_of: dt.datetime | str | None = None,
    gold_mode: str = "overwrite",
    export_path: str | None = None,
    single_file: bool = False,
    load_time: dt.datetime | None = None,
    skip_logged: bool = False,
    keep_stages: bool = False,
    only_changes: bool = False,
) -> RunResult:
    """Create layers, load bronze with the log, refresh silver, publish gold, export CSV.

    ``as_of`` is the time that the date rules compare with; the clock at the
    start of the refresh by default.

    ``only_changes`` cleans only the rows that this load, or the time since the
    last refresh, can have changed, and rebuilds only the months of the report that
    they touch; silver and gold end up the same.

    The run's staged intermediates are deleted at the end unless
    ``keep_stages`` is set (``RunResult.verdicts`` and ``kept`` read them).
    """
    from strata.plans.refresh import Refresh
    from strata.sinks.csv import export_csv

    result = RunResult(wh)
    wh.create_layers()
    load_time = load_time or run_started()
    refresh = Refresh(wh, as_of or load_time) if only_changes else None
    load_all_bronze(wh, raw, load_time, result, skip_logged=skip_logged)
    if refresh is None:
        refresh_silver(wh, as_of_literal(as_of), result)
    else:
        refresh.run(result)
    log_silver(wh, result, load_time)
    if refresh is None or refresh.months is None or gold_mode == "append":
        publish_gold(wh, gold_mode, hot_cards=result.hot_cards if refresh is None else None)
    else:
        publish_gold(wh, months=refresh.months)
    if export_path is not None:
        export_csv(wh.read(GOLD_FLAT), export_path, single_file=single_file)
    if not keep_stages:
        wh.drop_stages()
    return result


def resume_load(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    wh: Warehouse,
    as_of: dt.datetime | str | None = None,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Restart the bronze load on stored state: apply only files absent from the stored log.

    Unlogged files apply in name order on top of what the logged files left
    (an old file found late overwrites newer versions of its keys); accepted
    ones get log ids above the stored maximum.  Silver and gold are then
    refreshed.  Returns one row per file this run processed: tabela_carga,
    nome_arquivo, linhas, aceito.
    """
    result = RunResult(wh)
    wh.create_layers()
    load_time = load_time or run_started()
    load_all_bronze(wh, raw, load_time, result, skip_logged=True)
    refresh_silver(wh, as_of_literal(as_of), result)
    log_silver(wh, result, load_time)
    publish_gold(wh, hot_cards=result.hot_cards)
    report = None
    for e in ENTITIES:
        v = result.verdicts[e.name].select("tabela_carga", FILE_COLUMN, "linhas", "aceito")
        report = v if report is None else report.unionByName(v)
    return report


def silver_snapshot(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
    wh: Warehouse | None = None,
) -> dict[str, DataFrame]:
    """Silver tables of one run from empty storage, for reports.

    The kept members, accounts and cards are staged (written once) because
    every later join reuses them and they are small next to the
    transactions; without staging, each join would re-plan their whole
    lineage.  Silver transactions stay a lazy plan over the raw deliveries,
    read once by each report, so their columns are pruned for what that
    report needs.  ``_bronze`` holds the lazy bronze states and ``_hot`` the
    cards that carry a large share of the deliveries' transactions, found from
    the card column alone; joins on the card treat them apart.
    """
    from strata.session import new_run_folder

    wh = wh or Warehouse(spark, new_run_folder(spark, "snapshot"))
    run_time = as_of_literal(as_of)
    b = {e.name: bronze_plan.bronze_state(raw[e.name], e) for e in ENTITIES}
    # The three small bronze states are independent: stage them as concurrent jobs.
    dims = [e for e in ENTITIES if e.name != "movimento"]
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        staged = dict(zip([e.name for e in dims],
                          pool.map(lambda e: wh.stage(f"bronze-{e.name}", b[e.name]), dims)))
    b.update(staged)
    m = wh.stage("silver-associado", silver_plan.clean_members(b["associado"]))
    a = wh.stage("silver-conta", silver_plan.clean_accounts(b["conta"], m, run_time))
    c = wh.stage("silver-cartao", silver_plan.clean_cards(b["cartao"], m, a))
    hot = hot_keys(raw["movimento"], "id_cartao")
    t = silver_plan.clean_transactions(b["movimento"], c, run_time, hot)
    return {"associado": m, "conta": a, "cartao": c, "movimento": t, "_bronze": b, "_hot": hot}
