"""Stored bronze, silver and gold layers as Parquet tables under one root.

Keyed tables (the entity tables of bronze and silver) are kept by
``strata.plans.versions``: an upsert appends its batch and rewrites only the
buckets whose recent rows have become many, so the cost of a small late batch
does not grow with the table, and a write that stops half-way changes nothing.
The report is kept by month (``strata.plans.monthly``).  The other tables are plain
Parquet folders.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.plans.monthly import MonthlyFiles
from strata.plans.versions import KeyedFiles
from strata.specs import ENTITIES, FILE_COLUMN, LOAD_LOG_SCHEMA, gold_schema

BATCH = "lote"
LAYERS = ("bronze", "silver", "gold")
LOAD_LOG = "bronze.metadados_cargas"
SILVER_LOG = "silver.metadados_cargas"
GOLD_FLAT = "gold.movimento_flat"


@dataclass(frozen=True)
class TableDef:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    by_batch: bool = False  # each micro-batch of a stream has a partition of its own
    month_of: str | None = None  # the date column by whose month the rows are stored

    @property
    def keyed(self) -> bool:
        return bool(self.key)


def _with_file(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(FILE_COLUMN, T.StringType())])


def default_tables() -> dict[str, TableDef]:
    """The layer tables of the card pipeline: bronze keeps the file each version came from."""
    defs: dict[str, TableDef] = {}
    for e in ENTITIES:
        defs[f"bronze.{e.name}"] = TableDef(f"bronze.{e.name}", _with_file(e.stored_schema()), (e.key,))
        defs[f"silver.{e.name}"] = TableDef(f"silver.{e.name}", e.stored_schema(), (e.key,))
    defs[LOAD_LOG] = TableDef(LOAD_LOG, LOAD_LOG_SCHEMA)
    defs[SILVER_LOG] = TableDef(SILVER_LOG, LOAD_LOG_SCHEMA)
    defs[GOLD_FLAT] = TableDef(GOLD_FLAT, gold_schema(), month_of="data_movimento")
    return defs


def _only_missing(error: AnalysisException) -> None:
    """Raise ``error`` again unless it says that the path doesn't exist; an unreadable table must not pass for an empty one."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class Warehouse:
    """Layer tables stored by path under ``root``; ``buckets`` sizes the key partitioning of new tables.

    Pick ``buckets`` so one bucket of the largest table is a few hundred MB;
    by default it follows the session's shuffle partitions (at least 16).  A
    keyed table keeps the bucket count it was created with.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None,
                 tables: dict[str, TableDef] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        if buckets is None:
            buckets = max(16, int(spark.conf.get("spark.sql.shuffle.partitions", "16")))
        self.buckets = buckets
        self.tables = tables if tables is not None else default_tables()
        self._stage_ids = itertools.count(1)
        self._session = uuid.uuid4().hex[:12]
        self._known_empty: set[str] = set()

    # -- layout -----------------------------------------------------------
    def path(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def keyed(self, table: str) -> KeyedFiles:
        """The files of a keyed table."""
        d = self.tables[table]
        return KeyedFiles(self.spark, self.path(table), d.schema, d.key, self.buckets)

    def versions(self, tables: Sequence[str]) -> str:
        """A digest that changes with every write to one of these keyed tables."""
        return hashlib.sha256("\n".join(repr(self.keyed(t).current()) for t in tables).encode()).hexdigest()

    def monthly(self, table: str) -> MonthlyFiles:
        """The files of a table stored by month."""
        d = self.tables[table]
        return MonthlyFiles(self.spark, self.path(table), d.schema, d.month_of)

    def _files(self, table: str) -> KeyedFiles | MonthlyFiles | None:
        """The files of a table that is more than a plain folder."""
        d = self.tables[table]
        return self.keyed(table) if d.keyed else self.monthly(table) if d.month_of else None

    def _stored_schema(self, d: TableDef) -> T.StructType:
        return T.StructType([*d.schema.fields, T.StructField(BATCH, T.StringType())]) if d.by_batch else d.schema

    def exists(self, table: str) -> bool:
        if files := self._files(table):
            return files.current() is not None
        try:
            self.spark.read.schema(self._stored_schema(self.tables[table])).parquet(self.path(table))
            return True
        except AnalysisException as error:
            _only_missing(error)
            return False

    def create_layers(self) -> None:
        """Create every layer table that does not exist yet, empty; existing tables are untouched.

        The empty tables are independent writes, so they run as concurrent jobs.
        """
        missing = [name for name in self.tables if not self.exists(name)]
        if missing:
            with ThreadPoolExecutor(max_workers=min(8, len(missing))) as pool:
                list(pool.map(self._create_empty, missing))

    def _create_empty(self, table: str) -> None:
        d = self.tables[table]
        if files := self._files(table):
            files.create()
            return
        writer = self.spark.createDataFrame([], self._stored_schema(d)).write.mode("ignore")
        (writer.partitionBy(BATCH) if d.by_batch else writer).parquet(self.path(table))
        self._known_empty.add(table)

    # -- reads ------------------------------------------------------------
    def _read_stored(self, table: str) -> DataFrame:
        """The stored rows of a plain table; one not created yet reads as empty."""
        d = self.tables[table]
        schema = self._stored_schema(d)
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as error:
            _only_missing(error)
            return self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        files = self._files(table)
        return (files.read() if files else self._read_stored(table)).select(*self.tables[table].schema.fieldNames())

    def read_once(self, table: str, delivery: Sequence[str]) -> DataFrame:
        """Rows of a table stored by batch, with those of a delivery that several batches hold taken from the latest.

        Batch names end in the batch's number.
        """
        rows = self._read_stored(table)
        number = F.regexp_extract(BATCH, r"(\d+)$", 1).try_cast("bigint")
        latest = F.max(F.struct(number.alias("number"), F.col(BATCH)))
        chosen = rows.groupBy(*delivery).agg(latest[BATCH].alias(BATCH))
        return rows.join(chosen, [*delivery, BATCH], "left_semi").select(*self.tables[table].schema.fieldNames())

    def read_touched(self, table: str, keys: DataFrame) -> DataFrame:
        """Stored rows of a keyed table in the buckets that ``keys``, its key columns in a batch, fall into."""
        return self.keyed(table).read_touched(keys)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage.

        Reused intermediates are computed once, and a lost executor recomputes
        from the staged files rather than from the raw deliveries.
        """
        path = f"{self.root}/_stage/{self._session}/{next(self._stage_ids):04d}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_stages(self) -> None:
        """Delete the intermediates this warehouse object staged; nothing else is touched.

        Only call it once no DataFrame that reads a staged result is still needed.
        """
        sc = self.spark.sparkContext
        try:
            path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_stage/{self._session}")
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
        except Exception:
            # Cleanup is best effort: a finished run must not fail because its scratch files stay.
            return

    # -- writes -----------------------------------------------------------
    def bucket_count(self, table: str) -> int:
        """The bucket count a keyed table was created with (the warehouse default for a new table)."""
        return self.keyed(table).buckets()

    def upsert(self, table: str, batch: DataFrame, latest: str | None = None, size: int = 0) -> None:
        """Insert new keys and replace matched rows whole; nothing is deleted.

        ``batch`` must hold each key once, unless ``latest`` names a column whose largest
        value says which row counts.  Pass its number of rows, if known, as ``size``: a
        large batch is then stored in fewer steps.
        """
        self.keyed(table).upsert(batch, latest=latest, size=size)

    def replace_keyed(self, table: str, rows: DataFrame, latest: str | None = None) -> None:
        """Replace a keyed table's whole content (used when loading into empty storage).

        ``rows`` must hold each key once, unless ``latest`` names a column whose largest value says which row counts.
        """
        self.keyed(table).replace_all(rows, latest)

    def append(self, table: str, df: DataFrame) -> None:
        d = self.tables[table]
        if d.month_of:
            self.monthly(table).append(df)
            return
        self._known_empty.discard(table)
        df.select(*d.schema.fieldNames()).write.mode("append").parquet(self.path(table))

    def put_batch(self, table: str, batch: str, df: DataFrame) -> None:
        """Store the rows of one micro-batch; a batch that runs again replaces its own rows."""
        self._known_empty.discard(table)
        d = self.tables[table]
        df.select(*d.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path(table)}/{BATCH}={batch}")

    def is_empty(self, table: str) -> bool:
        if files := self._files(table):
            return files.is_empty()
        if table in self._known_empty or not self.exists(table):
            return True
        return self.read(table).limit(1).count() == 0
