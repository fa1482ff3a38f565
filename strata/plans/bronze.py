"""Bronze: accept or reject whole delivery files, type their rows, keep the latest row per key.

The pure functions describe the bronze state as DataFrames over the raw
deliveries; ``load_bronze`` applies a set of files to a stored table and logs
each accepted file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.acceptance import file_verdicts
from strata.operators.keyed import latest_by_key
from strata.operators.sequence import with_sequence_ids
from strata.plans.layers import LOAD_LOG, Warehouse
from strata.specs import ENTITIES, FILE_COLUMN, EntitySpec


def accepted_files(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("aceito")).select(FILE_COLUMN)


def accepted_rows(raw: DataFrame, spec: EntitySpec, verdicts: DataFrame | None = None) -> DataFrame:
    """Typed rows of the accepted files, with the file each row came from."""
    if verdicts is None:
        verdicts = file_verdicts(raw, spec)
    rows = raw.join(accepted_files(verdicts), FILE_COLUMN, "left_semi")
    return spec.conform(rows)


def bronze_state(raw: DataFrame, spec: EntitySpec, verdicts: DataFrame | None = None) -> DataFrame:
    """The bronze table after applying every accepted file in name order to an empty table.

    Whole-row replacement in file order leaves each key with its row from the
    last accepted file holding it; columns are the stored ones plus nome_arquivo.
    """
    return latest_by_key(accepted_rows(raw, spec, verdicts), spec.key, FILE_COLUMN)


def log_rows(files: DataFrame, start: int, load_time: dt.datetime) -> DataFrame:
    """Load-log rows for accepted files (tabela_carga, nome_arquivo), ids after ``start`` in load order."""
    rank = F.lit(len(ENTITIES))
    for i, e in enumerate(ENTITIES):
        rank = F.when(F.col("tabela_carga").isin(e.bronze_table, f"silver.{e.name}"), F.lit(i)).otherwise(rank)
    ranked = files.select("tabela_carga", FILE_COLUMN).withColumn("_load_order", rank)
    numbered = with_sequence_ids(ranked, ["_load_order", FILE_COLUMN], start)
    stamp = F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return numbered.select("id", stamp.alias("data_carga"), FILE_COLUMN, "tabela_carga")


def next_log_id(wh: Warehouse, log: str = LOAD_LOG) -> int:
    top = wh.read(log).agg(F.max("id")).first()[0]
    return int(top or 0)


def load_bronze(
    wh: Warehouse,
    raw: DataFrame,
    spec: EntitySpec,
    verdicts: DataFrame,
    from_empty: bool = False,
) -> DataFrame:
    """Apply the accepted files among ``raw`` to the stored bronze table; return the keys that they hold.

    Files apply in name order on top of the stored state.  A rejected file
    changes nothing.  With ``from_empty`` the table is known to be empty and
    is written in one pass instead of merged.
    """
    table, rows = spec.bronze_table, accepted_rows(raw, spec, verdicts)
    if from_empty:
        wh.replace_keyed(table, rows, latest=FILE_COLUMN)
        return wh.read(table).select(spec.key)
    size = verdicts.filter("aceito").agg(F.sum("linhas")).first()[0] or 0
    wh.upsert(table, rows, latest=FILE_COLUMN, size=size)
    # A loaded key's stored row now comes from one of these files.
    return wh.read(table).join(accepted_files(verdicts), FILE_COLUMN, "left_semi").select(spec.key)


def append_log(wh: Warehouse, verdicts: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Append one log row per accepted file, ids above the stored maximum; return the new rows."""
    files = verdicts.filter(F.col("aceito")).select("tabela_carga", FILE_COLUMN)
    rows = wh.stage("log", log_rows(files, next_log_id(wh), load_time))
    wh.append(LOAD_LOG, rows)
    return rows


# Reference SQL (DuckDB) for the bronze state of a full load from empty
# tables: per-file verdicts, then the last accepted row of each id.  Used by
# the tests as an independent statement of the load rules.
BRONZE_STATE_SQL = r"""
associado_keys AS (
  SELECT nome_arquivo, id, count(*) AS n,
         bool_or(coalesce(id < -2147483648 OR id > 2147483647, false)
              OR coalesce(idade < -2147483648 OR idade > 2147483647, false)
              OR coalesce(length(rtrim(nome, ' ')) > 100, false)
              OR coalesce(length(rtrim(sobrenome, ' ')) > 100, false)
              OR coalesce(length(rtrim(email, ' ')) > 255, false)) AS oob
  FROM associado GROUP BY nome_arquivo, id),
conta_keys AS (
  SELECT nome_arquivo, id, count(*) AS n,
         bool_or(coalesce(id < -2147483648 OR id > 2147483647, false)
              OR coalesce(id_associado < -2147483648 OR id_associado > 2147483647, false)
              OR coalesce(length(rtrim(tipo, ' ')) > 100, false)) AS oob
  FROM conta GROUP BY nome_arquivo, id),
cartao_keys AS (
  SELECT nome_arquivo, id, count(*) AS n,
         bool_or(coalesce(id < -2147483648 OR id > 2147483647, false)
              OR coalesce(id_conta < -2147483648 OR id_conta > 2147483647, false)
              OR coalesce(id_associado < -2147483648 OR id_associado > 2147483647, false)
              OR coalesce(length(rtrim(nom_impresso, ' ')) > 100, false)) AS oob
  FROM cartao GROUP BY nome_arquivo, id),
movimento_keys AS (
  SELECT nome_arquivo, id, count(*) AS n,
         bool_or(coalesce(id < -2147483648 OR id > 2147483647, false)
              OR coalesce(id_cartao < -2147483648 OR id_cartao > 2147483647, false)
              OR coalesce(length(rtrim(des_transacao, ' ')) > 100, false)
              OR (vlr_transacao IS NOT NULL AND
                  coalesce(abs(TRY_CAST(vlr_transacao::VARCHAR AS DECIMAL(38,2))) >= 100000000, true))) AS oob
  FROM movimento GROUP BY nome_arquivo, id),
file_verdicts AS (
  SELECT tabela_carga, nome_arquivo, sum(n)::BIGINT AS linhas, count(id)::BIGINT AS ids_distintos,
         CASE WHEN bool_or(id IS NULL) THEN 'id_nulo'
              WHEN bool_or(id IS NOT NULL AND n > 1) THEN 'id_repetido'
              WHEN bool_or(oob) THEN 'fora_do_limite' END AS motivo
  FROM (SELECT 'bronze.associado' AS tabela_carga, * FROM associado_keys
        UNION ALL SELECT 'bronze.conta', * FROM conta_keys
        UNION ALL SELECT 'bronze.cartao', * FROM cartao_keys
        UNION ALL SELECT 'bronze.movimento', * FROM movimento_keys)
  GROUP BY tabela_carga, nome_arquivo),
accepted_files AS (SELECT nome_arquivo FROM file_verdicts WHERE motivo IS NULL),
associado_rows AS (
  SELECT TRY_CAST(id AS INTEGER) AS id,
         CASE WHEN length(nome) > 100 THEN substr(nome, 1, 100) ELSE nome END AS nome,
         CASE WHEN length(sobrenome) > 100 THEN substr(sobrenome, 1, 100) ELSE sobrenome END AS sobrenome,
         TRY_CAST(idade AS INTEGER) AS idade,
         CASE WHEN length(email) > 255 THEN substr(email, 1, 255) ELSE email END AS email,
         nome_arquivo
  FROM associado WHERE nome_arquivo IN (SELECT nome_arquivo FROM accepted_files)),
conta_rows AS (
  SELECT TRY_CAST(id AS INTEGER) AS id,
         CASE WHEN length(tipo) > 100 THEN substr(tipo, 1, 100) ELSE tipo END AS tipo,
         CASE WHEN regexp_full_match(data_criacao, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(data_criacao, 18, 2) < '60'
              THEN try_strptime(data_criacao, '%Y-%m-%d %H:%M:%S') END AS data_criacao,
         TRY_CAST(id_associado AS INTEGER) AS id_associado,
         nome_arquivo
  FROM conta WHERE nome_arquivo IN (SELECT nome_arquivo FROM accepted_files)),
cartao_rows AS (
  SELECT TRY_CAST(id AS INTEGER) AS id, num_cartao,
         CASE WHEN length(nom_impresso) > 100 THEN substr(nom_impresso, 1, 100) ELSE nom_impresso END AS nom_impresso,
         CASE WHEN regexp_full_match(data_criacao, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
                   AND substr(data_criacao, 18, 2) < '60'
              THEN try_strptime(replace(data_criacao, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS data_criacao,
         TRY_CAST(id_conta AS INTEGER) AS id_conta, TRY_CAST(id_associado AS INTEGER) AS id_associado,
         nome_arquivo
  FROM cartao WHERE nome_arquivo IN (SELECT nome_arquivo FROM accepted_files)),
movimento_rows AS (
  SELECT TRY_CAST(id AS INTEGER) AS id,
         TRY_CAST(vlr_transacao::VARCHAR AS DECIMAL(38,2))::DECIMAL(10,2) AS vlr_transacao,
         CASE WHEN length(des_transacao) > 100 THEN substr(des_transacao, 1, 100) ELSE des_transacao END AS des_transacao,
         CASE WHEN regexp_full_match(data_movimento, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                   AND substr(data_movimento, 18, 2) < '60'
              THEN try_strptime(data_movimento, '%d/%m/%Y %H:%M:%S')::DATE::TIMESTAMP END AS data_movimento,
         TRY_CAST(id_cartao AS INTEGER) AS id_cartao,
         nome_arquivo
  FROM movimento WHERE nome_arquivo IN (SELECT nome_arquivo FROM accepted_files)),
bronze_associado AS (SELECT * FROM associado_rows WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY nome_arquivo DESC) = 1),
bronze_conta AS (SELECT * FROM conta_rows WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY nome_arquivo DESC) = 1),
bronze_cartao AS (SELECT * FROM cartao_rows WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY nome_arquivo DESC) = 1),
bronze_movimento AS (SELECT * FROM movimento_rows WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY nome_arquivo DESC) = 1)
"""
