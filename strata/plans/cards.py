"""Card-pipeline jobs over a landing folder of raw deliveries.

Each job takes a Spark session and the folder holding the raw tables
(``associado``, ``conta``, ``cartao``, ``movimento`` and an optional load log
``metadados_cargas``), does its work on Spark, and returns a DataFrame.  Jobs
that store layers create a fresh warehouse under the session's shared
checkpoint folder, so repeated calls never see each other's tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rules import DEFAULT_AS_OF, as_of_literal
from strata.operators.acceptance import file_verdicts
from strata.operators.skew import hot_keys
from strata.plans import bronze as bronze_plan
from strata.plans import pipeline
from strata.plans import silver as silver_plan
from strata.plans.bronze import BRONZE_STATE_SQL
from strata.plans.layers import GOLD_FLAT, LOAD_LOG, SILVER_LOG, Warehouse
from strata.plans.silver import SILVER_TABLES_SQL
from strata.session import new_run_folder
from strata.sources import files as file_sources
from strata.sources.deliveries import read_all_raw, read_raw
from strata.specs import ACCOUNTS, CARDS, ENTITIES, FILE_COLUMN, MEMBERS, TRANSACTIONS, EntitySpec


# The columns of all bronze tables next to each other.
LANDED_BRONZE_COLUMNS = (
    "tabela", "id", "nome", "sobrenome", "idade", "email", "tipo", "num_cartao", "nom_impresso", "data_criacao",
    "id_conta", "id_associado", "vlr_transacao", "des_transacao", "data_movimento", "id_cartao",
)


def new_warehouse(spark: SparkSession, label: str, buckets: int = 16) -> Warehouse:
    wh = Warehouse(spark, new_run_folder(spark, label), buckets=buckets)
    wh.create_layers()
    return wh


# -- bronze -----------------------------------------------------------------
def _load_one(spark: SparkSession, folder: str, spec: EntitySpec) -> DataFrame:
    wh = Warehouse(spark, new_run_folder(spark, f"bronze-{spec.name}"))
    raw = read_raw(spark, folder, spec)
    verdicts = wh.stage(f"verdicts-{spec.name}", file_verdicts(raw, spec))
    bronze_plan.load_bronze(wh, raw, spec, verdicts, from_empty=True)
    bronze_plan.append_log(wh, verdicts, pipeline.run_started())
    return wh.read(spec.bronze_table).select(*spec.columns)


def bronze_load_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load every member delivery into bronze.associado (defective files rejected whole) and log it."""
    return _load_one(spark, folder, MEMBERS)


def bronze_load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load every account delivery into bronze.conta, parsing the opening time, and log it."""
    return _load_one(spark, folder, ACCOUNTS)


def bronze_load_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Load every card delivery into bronze.cartao with exact card numbers, and log it."""
    return _load_one(spark, folder, CARDS)


def bronze_load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load every transaction delivery into bronze.movimento, amounts rounded and dates cut to the day."""
    return _load_one(spark, folder, TRANSACTIONS)


def bronze_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The load log after a full bronze load from empty tables: one row per accepted file."""
    wh = new_warehouse(spark, "bronze-log")
    result = pipeline.RunResult(wh)
    pipeline.load_all_bronze(wh, read_all_raw(spark, folder), pipeline.run_started(), result)
    return wh.read(LOAD_LOG)


def bronze_from_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Load a folder of CSV, XML, JSON and Parquet deliveries into bronze; the stored rows of all four tables.

    Each row names its table in ``tabela``; columns that a table lacks are NULL.
    """
    wh = Warehouse(spark, new_run_folder(spark, "bronze-landing"))
    wh.create_layers()
    # Opening many small files takes longer than reading them, so that is done once.
    raw = {name: wh.stage(f"landed-{name}", rows) for name, rows in file_sources.read_landing(spark, landing).items()}
    pipeline.load_all_bronze(wh, raw, pipeline.run_started(), pipeline.RunResult(wh))
    out = None
    for e in ENTITIES:
        rows = wh.read(e.bronze_table).select(F.lit(e.name).alias("tabela"), *e.columns)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(*LANDED_BRONZE_COLUMNS)


def all_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_all_raw(spark, folder)
    out = None
    for e in ENTITIES:
        v = file_verdicts(raw[e.name], e)
        out = v if out is None else out.unionByName(v)
    return out


def file_acceptance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery file with its row count and whether (and why not) the bronze load accepts it."""
    return all_verdicts(spark, folder).select("tabela_carga", FILE_COLUMN, "linhas", "aceito", "motivo")


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The (file, target table) list the load works from, with row and key counts and landing time."""
    return all_verdicts(spark, folder).select(
        "tabela_carga", FILE_COLUMN, "linhas", "ids_distintos", "recebido_em"
    )


def bronze_members_as_of(spark: SparkSession, folder: str, corte: str = "associado_2024070100") -> DataFrame:
    """The bronze member table as it stood after file ``corte``, with the file of each row's version."""
    raw = read_raw(spark, folder, MEMBERS).filter(F.col(FILE_COLUMN) <= F.lit(corte))
    return bronze_plan.bronze_state(raw, MEMBERS).select(*MEMBERS.columns, FILE_COLUMN)


# -- full runs -----------------------------------------------------------------
def stored_run(spark: SparkSession, folder: str, label: str, **options) -> pipeline.RunResult:
    wh = Warehouse(spark, new_run_folder(spark, label))
    return pipeline.run(spark, read_all_raw(spark, folder), wh, as_of=DEFAULT_AS_OF, **options)


def _bronze(spark: SparkSession, folder: str, spec) -> DataFrame:
    return bronze_plan.bronze_state(read_raw(spark, folder, spec), spec)


def _kept(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Upsert the kept rows into their silver table and read it back."""
    table = f"silver.{name}"
    if wh.is_empty(table):
        wh.replace_keyed(table, rows)
    else:
        wh.upsert(table, rows)
    return wh.read(table)


def _silver_up_to(spark: SparkSession, folder: str, last: EntitySpec) -> DataFrame:
    """The silver table of ``last`` after one run from empty layers; only it and its parents are read and stored."""
    wh, as_of = Warehouse(spark, new_run_folder(spark, f"silver-{last.name}")), as_of_literal(DEFAULT_AS_OF)
    kept = {"associado": _kept(wh, "associado", silver_plan.clean_members(_bronze(spark, folder, MEMBERS)))}
    if last is not MEMBERS:
        kept["conta"] = _kept(wh, "conta", silver_plan.clean_accounts(_bronze(spark, folder, ACCOUNTS), kept["associado"], as_of))
    if last in (CARDS, TRANSACTIONS):
        kept["cartao"] = _kept(wh, "cartao", silver_plan.clean_cards(_bronze(spark, folder, CARDS), kept["associado"], kept["conta"]))
    if last is TRANSACTIONS:
        busy = hot_keys(read_raw(spark, folder, TRANSACTIONS), "id_cartao")
        rows = silver_plan.clean_transactions(_bronze(spark, folder, TRANSACTIONS), kept["cartao"], as_of, busy)
        kept["movimento"] = _kept(wh, "movimento", rows)
    return kept[last.name]


def silver_members(spark: SparkSession, folder: str) -> DataFrame:
    """silver.associado after one run from empty layers; reads member deliveries only."""
    return _silver_up_to(spark, folder, MEMBERS)


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """silver.conta after one run from empty layers; reads accounts and their owners."""
    return _silver_up_to(spark, folder, ACCOUNTS)


def silver_cards(spark: SparkSession, folder: str) -> DataFrame:
    """silver.cartao after one run from empty layers; reads cards, accounts and members."""
    return _silver_up_to(spark, folder, CARDS)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """silver.movimento after one run from empty layers, without building the report."""
    return _silver_up_to(spark, folder, TRANSACTIONS)


def silver_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Silver's own load log after one run from empty layers: the files its rows rest on."""
    return stored_run(spark, folder, "silver-log").table(SILVER_LOG)


def gold_flat_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The flat report after one run from empty layers: every valid transaction with card, account, owner."""
    return stored_run(spark, folder, "gold").gold()


def run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """A whole application run ending in the CSV export; returns the gold rows."""
    wh = Warehouse(spark, new_run_folder(spark, "e2e"))
    result = pipeline.run(spark, read_all_raw(spark, folder), wh, as_of=DEFAULT_AS_OF,
                          export_path=f"{wh.root}/export/movimento_flat")
    return result.gold()


def gold_flat_append_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs over the same deliveries with gold in append mode: every report row twice."""
    wh = Warehouse(spark, new_run_folder(spark, "append"))
    raw = read_all_raw(spark, folder)
    pipeline.run(spark, raw, wh, as_of=DEFAULT_AS_OF, gold_mode="append")
    pipeline.run(spark, raw, wh, as_of=DEFAULT_AS_OF, gold_mode="append")
    return wh.read(GOLD_FLAT)


def two_run_refresh(spark: SparkSession, folder: str, only_changes: bool = False) -> DataFrame:
    """Early deliveries as of 2024-07-01, then the rest as of the default run time; gold from stored silver."""
    wh = Warehouse(spark, new_run_folder(spark, "two-run"))
    raw = read_all_raw(spark, folder)
    early, late = {}, {}
    for e in ENTITIES:
        cut = F.lit(f"{e.name}_2024070100")
        early[e.name] = raw[e.name].filter(F.col(FILE_COLUMN) < cut)
        late[e.name] = raw[e.name].filter(F.col(FILE_COLUMN) >= cut)
    pipeline.run(spark, early, wh, as_of=dt.datetime(2024, 7, 1), only_changes=only_changes)
    pipeline.run(spark, late, wh, as_of=DEFAULT_AS_OF, only_changes=only_changes)
    return wh.read(GOLD_FLAT)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The report of ``two_run_refresh``, whose second run cleans only what the late deliveries can have changed."""
    return two_run_refresh(spark, folder, only_changes=True)


def export_flat_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the flat report as headed CSV and read the written records back as text."""
    from strata.sinks.csv import export_csv, read_csv_text
    from strata.specs import GOLD_COLUMNS

    result = stored_run(spark, folder, "export")
    path = f"{result.warehouse.root}/export/movimento_flat"
    export_csv(result.gold(), path)
    return read_csv_text(spark, path, [n for n, _ in GOLD_COLUMNS])


def gold_partitioned_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat report partitioned by transaction month; rows and exact amount per month written."""
    result = stored_run(spark, folder, "gold-month")
    path = f"{result.warehouse.root}/gold/movimento_flat_by_month"
    gold = result.gold().withColumn("mes", F.date_format(F.col("data_movimento").cast("date"), "yyyy-MM"))
    # The report is stored by month, so a task reads few months and needs no rows of other tasks.
    gold.write.mode("overwrite").partitionBy("mes").parquet(path)
    schema = result.gold().schema.add("mes", "string")
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy("mes").agg(
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
        F.sum("vlr_transacao_movimento").cast("decimal(20,2)").alias("valor_total"),
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (and, for transactions, amounts) per entity across raw, bronze, silver and gold after one run."""
    result = stored_run(spark, folder, "reconcile", keep_stages=True)
    raw = read_all_raw(spark, folder)
    wh = result.warehouse
    gold = wh.read(GOLD_FLAT).agg(
        F.count(F.lit(1)).alias("linhas_gold"), F.sum("vlr_transacao_movimento").alias("total_gold")
    )
    frames = []
    for e in ENTITIES:
        verdicts = result.verdicts[e.name].agg(
            F.count(F.lit(1)).alias("arquivos"), F.count_if("aceito").alias("arquivos_aceitos"),
            F.sum("linhas").alias("linhas_brutas"),
        )
        b = wh.read(e.bronze_table)
        s = wh.read(f"silver.{e.name}")
        is_tx = e.name == "movimento"
        row = verdicts.select(
            F.lit(e.name).alias("entidade"),
            F.coalesce(F.col("linhas_brutas"), F.lit(0)).cast("bigint").alias("linhas_brutas"),
            F.col("arquivos").cast("bigint"),
            F.col("arquivos_aceitos").cast("bigint"),
            F.lit(b.agg(F.count(F.lit(1))).scalar()).cast("bigint").alias("linhas_bronze"),
            F.lit(s.agg(F.count(F.lit(1))).scalar()).cast("bigint").alias("linhas_silver"),
            (F.lit(gold.select("linhas_gold").scalar()) if is_tx else F.lit(None)).cast("bigint").alias("linhas_gold"),
            (F.lit(b.agg(F.sum("vlr_transacao")).scalar()) if is_tx else F.lit(None)).cast("decimal(20,2)").alias("total_bronze"),
            (F.lit(s.agg(F.sum("vlr_transacao")).scalar()) if is_tx else F.lit(None)).cast("decimal(20,2)").alias("total_silver"),
            (F.lit(gold.select("total_gold").scalar()) if is_tx else F.lit(None)).cast("decimal(20,2)").alias("total_gold"),
        )
        frames.append(row)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- reference SQL (DuckDB over the raw tables registered under their names) --
_PREFIX = "WITH " + BRONZE_STATE_SQL + "," + SILVER_TABLES_SQL

BRONZE_MEMBERS_SQL = "WITH " + BRONZE_STATE_SQL + " SELECT id, nome, sobrenome, idade, email FROM bronze_associado"
BRONZE_ACCOUNTS_SQL = "WITH " + BRONZE_STATE_SQL + " SELECT id, tipo, data_criacao, id_associado FROM bronze_conta"
BRONZE_CARDS_SQL = (
    "WITH " + BRONZE_STATE_SQL
    + " SELECT id, num_cartao, nom_impresso, data_criacao, id_conta, id_associado FROM bronze_cartao"
)
BRONZE_TRANSACTIONS_SQL = (
    "WITH " + BRONZE_STATE_SQL
    + " SELECT id, vlr_transacao, des_transacao, data_movimento, id_cartao FROM bronze_movimento"
)
BRONZE_FROM_LANDING_SQL = "WITH " + BRONZE_STATE_SQL + "SELECT " + ", ".join(LANDED_BRONZE_COLUMNS) + """ FROM (
  SELECT 'associado' AS tabela, * FROM bronze_associado UNION ALL BY NAME SELECT 'conta' AS tabela, * FROM bronze_conta
  UNION ALL BY NAME SELECT 'cartao' AS tabela, * FROM bronze_cartao
  UNION ALL BY NAME SELECT 'movimento' AS tabela, * FROM bronze_movimento)"""
FILE_ACCEPTANCE_SQL = (
    "WITH " + BRONZE_STATE_SQL
    + " SELECT tabela_carga, nome_arquivo, linhas, motivo IS NULL AS aceito, motivo FROM file_verdicts"
)
LANDING_MANIFEST_SQL = (
    "WITH " + BRONZE_STATE_SQL
    + """, landed AS (SELECT nome_arquivo, max(recebido_em) AS recebido_em FROM movimento GROUP BY nome_arquivo)
 SELECT v.tabela_carga, v.nome_arquivo, v.linhas, v.ids_distintos, l.recebido_em
 FROM file_verdicts v LEFT JOIN landed l USING (nome_arquivo)"""
)
BRONZE_MEMBERS_AS_OF_SQL = (
    "WITH " + BRONZE_STATE_SQL.replace("FROM associado ", "FROM (SELECT * FROM associado WHERE nome_arquivo <= 'associado_2024070100') ")
    + " SELECT id, nome, sobrenome, idade, email, nome_arquivo FROM bronze_associado"
)
SILVER_MEMBERS_SQL = _PREFIX + " SELECT * FROM silver_associado"
SILVER_ACCOUNTS_SQL = _PREFIX + " SELECT * FROM silver_conta"
SILVER_CARDS_SQL = _PREFIX + " SELECT * FROM silver_cartao"
SILVER_TRANSACTIONS_SQL = _PREFIX + " SELECT * FROM silver_movimento"
GOLD_FLAT_TRANSACTIONS_SQL = _PREFIX + """
SELECT m.nome AS nome_associado, m.sobrenome AS sobrenome_associado, m.idade::BIGINT AS idade_associado,
       t.vlr_transacao AS vlr_transacao_movimento, t.des_transacao AS des_transacao_movimento,
       t.data_movimento, c.num_cartao AS numero_cartao, c.nom_impresso AS nome_impresso_cartao,
       c.data_criacao AS data_criacao_cartao, a.tipo AS tipo_conta, a.data_criacao AS data_criacao_conta
FROM silver_movimento t
JOIN silver_cartao c ON c.id = t.id_cartao
JOIN silver_conta a ON a.id = c.id_conta
JOIN silver_associado m ON m.id = a.id_associado
"""
GOLD_FLAT_APPEND_RUNS_SQL = (
    "SELECT * FROM (" + GOLD_FLAT_TRANSACTIONS_SQL + ") UNION ALL SELECT * FROM (" + GOLD_FLAT_TRANSACTIONS_SQL + ")"
)

GOLD_PARTITIONED_BY_MONTH_SQL = """
SELECT strftime(data_movimento, '%Y-%m') AS mes, count(*)::BIGINT AS linhas,
       sum(vlr_transacao_movimento)::DECIMAL(20,2) AS valor_total
FROM (""" + GOLD_FLAT_TRANSACTIONS_SQL + """) GROUP BY ALL"""

LAYER_RECONCILIATION_SQL = _PREFIX + """,
gold AS (SELECT t.vlr_transacao FROM silver_movimento t JOIN silver_cartao c ON c.id = t.id_cartao
         JOIN silver_conta a ON a.id = c.id_conta JOIN silver_associado m ON m.id = a.id_associado),
f AS (SELECT tabela_carga, count(*) AS arquivos, count(*) FILTER (WHERE motivo IS NULL) AS aceitos, sum(linhas) AS linhas
      FROM file_verdicts GROUP BY tabela_carga)
SELECT 'associado' AS entidade, (SELECT linhas FROM f WHERE tabela_carga = 'bronze.associado')::BIGINT AS linhas_brutas,
       (SELECT arquivos FROM f WHERE tabela_carga = 'bronze.associado')::BIGINT AS arquivos,
       (SELECT aceitos FROM f WHERE tabela_carga = 'bronze.associado')::BIGINT AS arquivos_aceitos,
       (SELECT count(*) FROM bronze_associado)::BIGINT AS linhas_bronze, (SELECT count(*) FROM silver_associado)::BIGINT AS linhas_silver,
       NULL::BIGINT AS linhas_gold, NULL::DECIMAL(20,2) AS total_bronze, NULL::DECIMAL(20,2) AS total_silver, NULL::DECIMAL(20,2) AS total_gold
UNION ALL
SELECT 'conta', (SELECT linhas FROM f WHERE tabela_carga = 'bronze.conta'), (SELECT arquivos FROM f WHERE tabela_carga = 'bronze.conta'),
       (SELECT aceitos FROM f WHERE tabela_carga = 'bronze.conta'),
       (SELECT count(*) FROM bronze_conta), (SELECT count(*) FROM silver_conta), NULL, NULL, NULL, NULL
UNION ALL
SELECT 'cartao', (SELECT linhas FROM f WHERE tabela_carga = 'bronze.cartao'), (SELECT arquivos FROM f WHERE tabela_carga = 'bronze.cartao'),
       (SELECT aceitos FROM f WHERE tabela_carga = 'bronze.cartao'),
       (SELECT count(*) FROM bronze_cartao), (SELECT count(*) FROM silver_cartao), NULL, NULL, NULL, NULL
UNION ALL
SELECT 'movimento', (SELECT linhas FROM f WHERE tabela_carga = 'bronze.movimento'), (SELECT arquivos FROM f WHERE tabela_carga = 'bronze.movimento'),
       (SELECT aceitos FROM f WHERE tabela_carga = 'bronze.movimento'),
       (SELECT count(*) FROM bronze_movimento), (SELECT count(*) FROM silver_movimento),
       (SELECT count(*) FROM gold), (SELECT sum(vlr_transacao) FROM bronze_movimento),
       (SELECT sum(vlr_transacao) FROM silver_movimento), (SELECT sum(vlr_transacao) FROM gold)"""
