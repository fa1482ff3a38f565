"""Stored keyed tables: bucket counts survive reopening, upserts touch only their buckets."""

import datetime as dt
from strata.plans.layers import TableDef, Warehouse
from strata.session import new_run_folder


def test_reopened_warehouse_keeps_each_tables_bucket_count(spark):
    root = new_run_folder(spark, "layers-test")
    first = Warehouse(spark, root, buckets=4)
    rows = spark.createDataFrame([(i, f"v{i}", "f1") for i in range(50)], "id int, nome string, nome_arquivo string")
    schema_cols = first.tables["bronze.associado"].schema.fieldNames()
    padded = rows.selectExpr("id", "nome", "cast(null as string) as sobrenome", "cast(null as int) as idade",
                             "cast(null as string) as email", "nome_arquivo").select(*schema_cols)
    first.replace_keyed("bronze.associado", padded)

    later = Warehouse(spark, root, buckets=32)
    assert later.bucket_count("bronze.associado") == 4
    update = padded.filter("id < 10").selectExpr("id", "'changed' as nome", "sobrenome", "idade", "email",
                                                 "'f2' as nome_arquivo")
    later.upsert("bronze.associado", update)
    stored = later.read("bronze.associado").collect()
    assert len(stored) == 50 and len({r["id"] for r in stored}) == 50
    assert {r["id"] for r in stored if r["nome"] == "changed"} == set(range(10))


def test_missing_tables_read_as_empty(spark):
    wh = Warehouse(spark, new_run_folder(spark, "layers-empty"))
    assert wh.read("silver.movimento").count() == 0
    assert wh.is_empty("gold.movimento_flat")


def test_read_touched_returns_every_row_of_the_given_keys(spark):
    wh = Warehouse(spark, new_run_folder(spark, "layers-touched"), buckets=8)
    cols = wh.tables["silver.associado"].schema.fieldNames()
    rows = spark.createDataFrame([(i, f"n{i}", None, i, None) for i in range(200)],
                                 "id int, nome string, sobrenome string, idade int, email string").select(*cols)
    wh.replace_keyed("silver.associado", rows)
    keys = spark.createDataFrame([(3,), (77,), (150,)], "id int")
    got = wh.read_touched("silver.associado", keys)
    ids = {r["id"] for r in got.collect()}
    assert {3, 77, 150} <= ids and len(ids) < 200


def test_read_once_takes_the_batch_with_the_largest_number(spark):
    rows = spark.createDataFrame([("f1", 1), ("f1", 2)], "arquivo string, id int")
    tables = {"bronze.lotes": TableDef("bronze.lotes", rows.schema, by_batch=True)}
    wh = Warehouse(spark, new_run_folder(spark, "layers-batches"), tables=tables)
    wh.put_batch("bronze.lotes", "job-9", rows.filter("id = 1"))
    wh.put_batch("bronze.lotes", "job-10", rows)
    assert sorted(r["id"] for r in wh.read_once("bronze.lotes", ["arquivo"]).collect()) == [1, 2]
