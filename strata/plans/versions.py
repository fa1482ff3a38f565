"""Keyed tables on plain files: small batches are appended, and readers only see finished writes.

A table's folder holds

- ``merged/version=<v>/bucket=<b>/``: whole buckets, each key once;
- ``recent/version=<v>/``: batches written since, whose rows replace older ones;
- ``_current.json``: which version of each bucket counts, and which batches.

A write goes to a version of its own and counts once ``_current.json`` has been
replaced, in one step.  A write that stops half-way therefore changes nothing, and
neither does it when several buckets are rewritten.  One writer at a time is assumed.
Versions that no longer count stay on disk until their owner deletes them, because
earlier reads may still use them; ``superseded`` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.keyed import latest_by_key
from strata.operators.skew import shuffle_partitions
from strata.sinks.small_files import folder_names, read_text, replace_text

BUCKET = "bucket"
VERSION = "version"
# Of a key's stored rows, the one with the highest rank counts.
RANK = "_rank"
# A bucket is merged once its recent rows exceed this share of its merged ones.
MERGE_SHARE = 0.2


@dataclass(frozen=True)
class Current:
    """What counts: per bucket the merged version with its rows and the rows that came since; the batches that hold those."""

    merged: list[str]
    rows: list[int]
    since: list[int]
    recent: list[str] = field(default_factory=list)

    @classmethod
    def empty(cls, buckets: int) -> Current:
        return cls([""] * buckets, [0] * buckets, [0] * buckets)

    def next_version(self) -> str:
        """Sorts after every version that counts; the random part keeps it apart from writes that stopped."""
        last = max([*self.merged, *self.recent])
        return f"{int(last.split('-')[0] or 0) + 1:09d}-{uuid.uuid4().hex[:8]}"


class KeyedFiles:
    """The files of one keyed table; ``buckets`` applies to a new table, an existing one keeps its own."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], buckets: int) -> None:
        self.spark, self.path, self.schema, self.key = spark, path, schema, list(key)
        self._new_buckets = buckets

    # -- what counts -----------------------------------------------------------
    def current(self) -> Current | None:
        text = read_text(self.spark, f"{self.path}/_current.json")
        return Current(**json.loads(text)) if text is not None else None

    def _or_empty(self) -> Current:
        return self.current() or Current.empty(self._new_buckets)

    def _switch(self, to: Current) -> None:
        replace_text(self.spark, f"{self.path}/_current.json", json.dumps(asdict(to)))

    def create(self) -> None:
        if self.current() is None:
            self._switch(Current.empty(self._new_buckets))

    def buckets(self) -> int:
        return len(self._or_empty().merged)

    def is_empty(self) -> bool:
        current = self._or_empty()
        return not any(current.rows) and not any(current.since)

    def superseded(self) -> list[str]:
        """Folders of versions that no longer count or never did, for their owner to delete."""
        current = self._or_empty()
        return [
            f"{self.path}/{kind}/{name}" for kind, used in (("merged", current.merged), ("recent", current.recent))
            for name in folder_names(self.spark, f"{self.path}/{kind}") if name.removeprefix(f"{VERSION}=") not in used
        ]

    # -- reads -------------------------------------------------------------------
    def bucket_of(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")

    def _stored(self, kind: str, versions: Iterable[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType()), T.StructField(VERSION, T.StringType())])
        paths = [f"{self.path}/{kind}/{VERSION}={v}" for v in sorted(set(versions) - {""})]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{kind}").parquet(*paths)

    def _merged_and_recent(self, current: Current, among: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame | None]:
        """The merged rows and those that came since, with their bucket and version; ``among`` prunes the scan to some buckets."""
        chosen = F.lit(True) if among is None else F.col(BUCKET).isin(list(among))
        counts = F.element_at(F.array(*map(F.lit, current.merged)), F.col(BUCKET) + 1)
        merged = self._stored("merged", current.merged).filter(chosen & (F.col(VERSION) == counts))
        return merged, self._stored("recent", current.recent).filter(chosen & (F.col(VERSION) > counts)) if current.recent else None

    def _rows(self, current: Current, among: Sequence[int] | None = None) -> DataFrame:
        """Rows that count, with their bucket; ``among`` prunes the scan to some buckets."""
        merged, recent = self._merged_and_recent(current, among)
        if recent is None:
            return merged.drop(VERSION)
        newest = latest_by_key(recent, self.key, VERSION).drop(VERSION)
        return merged.join(newest.select(*self.key), self.key, "left_anti").select(*newest.columns).unionByName(newest)

    def _ranked(self, current: Current, among: Sequence[int] | None = None) -> DataFrame:
        """All rows that count or are replaced by a recent one, with their bucket and rank."""
        merged, recent = self._merged_and_recent(current, among)
        rows = merged.withColumn(RANK, F.lit(0))
        if recent is not None:
            place = F.array_position(F.array(*map(F.lit, sorted(current.recent))), F.col(VERSION))
            rows = rows.unionByName(recent.withColumn(RANK, place.cast("int")))
        return rows.drop(VERSION)

    def read(self) -> DataFrame:
        return self._rows(self._or_empty()).select(*self.schema.fieldNames())

    def read_touched(self, keys: DataFrame) -> DataFrame:
        """Rows of the buckets that ``keys`` fall into; only the numbers of those buckets are collected."""
        current = self._or_empty()
        touched = [r[0] for r in keys.select(self.bucket_of(len(current.merged))).distinct().collect()]
        return self._rows(current, touched).select(*self.schema.fieldNames())

    # -- writes ------------------------------------------------------------------
    def _merged_path(self, version: str) -> str:
        return f"{self.path}/merged/{VERSION}={version}"

    def _write_merged(self, rows: DataFrame, version: str, buckets: int, order: str | Column | None = None) -> dict[int, int]:
        """Write whole buckets; each key comes once, or its row with the largest ``order`` counts."""
        columns = [*self.schema.fieldNames(), BUCKET]
        if order is not None and buckets >= shuffle_partitions(self.spark):
            # A task for each bucket finds its newest rows and writes them, so rows move between tasks only once.
            named = rows.dropna(subset=self.key).repartitionById(buckets, F.col(BUCKET))
            placed = latest_by_key(named, [BUCKET, *self.key], order).select(*columns)
        else:
            # A large bucket is written by several tasks.
            newest = rows if order is None else latest_by_key(rows, self.key, order)
            placed = newest.select(*columns).hint("rebalance", F.col(BUCKET))
        placed.write.partitionBy(BUCKET).parquet(self._merged_path(version))
        return self._counts("merged", version)

    def _counts(self, kind: str, version: str) -> dict[int, int]:
        return dict(map(tuple, self._stored(kind, [version]).groupBy(BUCKET).count().collect()))

    def _with_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.select(*self.schema.fieldNames(), self.bucket_of(buckets).alias(BUCKET))

    def replace_all(self, rows: DataFrame, latest: str | None = None) -> None:
        """``rows`` become the table's whole content; each key once, or its row with the largest ``latest``."""
        current = self._or_empty()
        self._replace(current, self._with_bucket(rows, len(current.merged)), latest)

    def _replace(self, current: Current, rows: DataFrame, order: str | Column | None) -> None:
        buckets, version = len(current.merged), current.next_version()
        counts = self._write_merged(rows, version, buckets, order)
        self._switch(Current([version] * buckets, [counts.get(b, 0) for b in range(buckets)], [0] * buckets))

    def upsert(self, batch: DataFrame, merge_share: float = MERGE_SHARE, latest: str | None = None, size: int = 0) -> None:
        """Insert new keys and replace matched rows whole; of a key's rows in ``batch`` that with the largest ``latest`` counts.

        Without ``latest``, ``batch`` holds each key once.  The batch is appended.  Only
        buckets whose recent rows now exceed ``merge_share`` of their merged ones are
        rewritten.  If ``size``, the batch's number of rows, shows that this will be all of
        them, or the table is empty, the batch is merged at once instead.
        """
        current = self._or_empty()
        buckets, version = len(current.merged), current.next_version()
        rows = self._with_bucket(batch, buckets)
        if not any(current.rows) and not any(current.since):
            self._replace(current, rows.dropna(subset=self.key), latest)
            return
        if size > merge_share * sum(current.rows):
            both = self._ranked(current).unionByName(rows.withColumn(RANK, F.lit(len(current.recent) + 1)))
            self._replace(current, both, F.struct(RANK, latest) if latest else RANK)
            return
        if latest is not None:
            rows = latest_by_key(rows, self.key, latest)
        # Sorted by bucket, so that reads of some buckets skip most of the file.
        rows.sortWithinPartitions(BUCKET).write.parquet(f"{self.path}/recent/{VERSION}={version}")
        counts = self._counts("recent", version)
        if not counts:
            return
        since = [n + counts.get(b, 0) for b, n in enumerate(current.since)]
        current = replace(current, since=since, recent=[*current.recent, version])
        due = [b for b in range(buckets) if since[b] > merge_share * current.rows[b]]
        self._switch(self._merged(current, due) if due else current)

    def merge(self) -> None:
        """Merge every bucket that has recent rows."""
        current = self._or_empty()
        if due := [b for b, n in enumerate(current.since) if n]:
            self._switch(self._merged(current, due))

    def _merged(self, current: Current, due: Sequence[int]) -> Current:
        """``current`` with the buckets ``due`` rewritten into a new version."""
        version, chosen = current.next_version(), set(due)
        counts = self._write_merged(self._ranked(current, due), version, len(current.merged), RANK)
        merged = [version if b in chosen else v for b, v in enumerate(current.merged)]
        since = [0 if b in chosen else n for b, n in enumerate(current.since)]
        return Current(
            merged, [counts.get(b, 0) if b in chosen else n for b, n in enumerate(current.rows)], since,
            current.recent if any(since) else [],
        )
