"""A small made-up delivery set covering each cleaning rule, and helpers to build raw tables from rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.specs import ACCOUNTS, CARDS, MEMBERS, TRANSACTIONS

LANDED = dt.datetime(2024, 3, 1)

# Made-up members (id, nome, sobrenome, idade, email); quotes show padding.
MEMBER_ROWS = [
    (1, " ana ", "silva", 30, " Ana@Example.com "),
    (2, "joão", None, None, "joao+x@mail.example.com"),
    (3, "caio", "lima", 40, "caio.example.com"),
    (4, "duda", "reis", 25, None),
    (5, "eli", "melo", -1, "eli@example.org"),
    (6, "fabi", "luz", 50, "fabi@example.c"),
]
ACCOUNT_ROWS = [
    (10, " corrente ", "2020-01-01 10:00:00", 1),
    (11, "Poupanca", "2025-01-01 00:00:00", 2),
    (12, "poupança", "2020-01-01 10:00:00", 1),
    (13, "EMPRESARIAL", "2025-01-01 00:00:01", 1),
    (14, "CORRENTE", "not a date", 1),
    (15, "CORRENTE", "2020-01-01 10:00:00", 3),
    (16, "CORRENTE", "2020-01-01 10:00:00", 99),
]
# Cards in stored column order: id, num_cartao, nom_impresso, data_criacao, id_conta, id_associado.
CARD_ROWS = [
    (100, 9900000000000001, " ana s ", "2021-01-01T09:00:00", 10, 1),
    (101, 9900000000000003, "eli m", "2021-01-01 09:00:00", 10, 5),
    (102, None, "joao", "2200-01-01T09:00:00", 11, 2),
    (103, 9900000000000005, "ana s", "2021-01-01T09:00:00", 12, 1),
    (104, 9900000000000007, "caio l", "2021-01-01T09:00:00", 10, 3),
    (105, 9900000000000009, "ana s", "2021-01-01T09:00:00", 10, None),
]
TRANSACTION_ROWS = [
    (1000, 10.5, " mercado ", "01/02/2024 13:45:00", 100),
    (1001, 10.5, "mercado", "01/02/2024 18:00:00", 100),
    (1002, 1.005, "taxa", "01/01/2025 23:59:59", 101),
    (1003, 0.005, None, "02/02/2024 00:00:00", 102),
    (1004, 0.004, "taxa", "02/02/2024 00:00:00", 100),
    (1005, -5.0, "estorno", "02/02/2024 00:00:00", 100),
    (1006, 5.0, "loja", "31/02/2024 10:00:00", 100),
    (1007, 5.0, "loja", "02/01/2025 00:00:00", 100),
    (1008, 5.0, "loja", "02/02/2024 00:00:00", 103),
]


def raw_frame(spark: SparkSession, spec, rows, file_name: str) -> DataFrame:
    """Raw delivery rows of ``spec`` all in one file."""
    extra = (file_name, LANDED) if spec.landed else (file_name,)
    return spark.createDataFrame([tuple(r) + extra for r in rows], spec.raw_schema())


def deliveries(spark: SparkSession, suffix: str = "202401010000_000", members=MEMBER_ROWS, accounts=ACCOUNT_ROWS,
               cards=CARD_ROWS, transactions=TRANSACTION_ROWS) -> dict[str, DataFrame]:
    return {
        "associado": raw_frame(spark, MEMBERS, members, f"associado_{suffix}.csv"),
        "conta": raw_frame(spark, ACCOUNTS, accounts, f"conta_{suffix}.xml"),
        "cartao": raw_frame(spark, CARDS, cards, f"cartao_{suffix}.json"),
        "movimento": raw_frame(spark, TRANSACTIONS, transactions, f"movimento_{suffix}.parquet"),
    }


def union(a: dict, b: dict) -> dict:
    return {k: a[k].unionByName(b[k]) for k in a}
