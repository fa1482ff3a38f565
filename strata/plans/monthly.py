"""Report tables stored by month, so that a correction replaces only the months it touches.

A table's folder holds ``version=<v>/mes=<yyyy-MM>/`` for every write, and
``_current.json``: which versions of each month count.  As with keyed tables, a write
counts once that file has been replaced, in one step, and versions that no longer count
stay on disk until their owner deletes them.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sinks.small_files import folder_names, read_text, replace_text

MONTH, VERSION = "mes", "version"
NO_MONTH = "sem-data"


def month_of(date: Column) -> Column:
    """``yyyy-MM`` of a date or time; rows without one share a name of their own."""
    return F.coalesce(F.date_format(date.cast("date"), "yyyy-MM"), F.lit(NO_MONTH))


@dataclass(frozen=True)
class Months:
    """The versions that count for each month, and what the table was last built from."""

    versions: dict[str, list[str]] = field(default_factory=dict)
    built_from: str | None = None


class MonthlyFiles:
    """The files of one report table whose rows belong to the month of the column ``date``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date: str) -> None:
        self.spark, self.path, self.schema, self.date = spark, path, schema, date

    def current(self) -> Months | None:
        text = read_text(self.spark, f"{self.path}/_current.json")
        return Months(**json.loads(text)) if text is not None else None

    def _or_empty(self) -> Months:
        return self.current() or Months()

    def _switch(self, to: Months) -> None:
        replace_text(self.spark, f"{self.path}/_current.json", json.dumps(asdict(to)))

    def create(self) -> None:
        if self.current() is None:
            self._switch(Months())

    def is_empty(self) -> bool:
        return not self._or_empty().versions

    def superseded(self) -> list[str]:
        """Folders of months that no longer count or never did, for their owner to delete."""
        counts = self._or_empty().versions
        return [
            f"{self.path}/{version}/{month}"
            for version in folder_names(self.spark, self.path)
            for month in folder_names(self.spark, f"{self.path}/{version}")
            if version.removeprefix(f"{VERSION}=") not in counts.get(month.removeprefix(f"{MONTH}="), [])
        ]

    def read(self) -> DataFrame:
        """All rows that count; filters on ``mes`` open only those months."""
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION, T.StringType()), T.StructField(MONTH, T.StringType())])
        counts = self._or_empty().versions
        paths = sorted({f"{self.path}/{VERSION}={v}" for versions in counts.values() for v in versions})
        if not paths:
            return self.spark.createDataFrame([], schema).drop(VERSION)
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        chosen = [f"{v}/{month}" for month, versions in counts.items() for v in versions]
        return rows.filter(F.concat_ws("/", VERSION, MONTH).isin(chosen)).drop(VERSION)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """A new version with ``rows``, and the months it holds."""
        version = uuid.uuid4().hex
        path = f"{self.path}/{VERSION}={version}"
        dated = rows.select(*self.schema.fieldNames(), month_of(F.col(self.date)).alias(MONTH))
        # Each task writes the months that it has: moving the wide rows would cost more than the additional files.
        dated.write.partitionBy(MONTH).parquet(path)
        return version, [m.removeprefix(f"{MONTH}=") for m in folder_names(self.spark, path)]

    def replace(self, rows: DataFrame, months: Collection[str] | None = None, built_from: str | None = None) -> None:
        """``rows`` become the table's content, or that of ``months`` only, whose rows they then are."""
        version, written = self._write(rows)
        kept = {} if months is None else {m: v for m, v in self._or_empty().versions.items() if m not in months}
        if months is not None and not set(written) <= set(months):
            raise ValueError(f"rows of other months than those to replace: {sorted(set(written) - set(months))}")
        self._switch(Months(kept | {m: [version] for m in written}, built_from))

    def append(self, rows: DataFrame) -> None:
        version, written = self._write(rows)
        counts = self._or_empty().versions
        self._switch(Months(counts | {m: [*counts.get(m, []), version] for m in written}))
