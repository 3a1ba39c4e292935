"""Tables whose rows and progress become visible together: appended logs and keyed tables.

Data files are written first, under names of their own, and counted only once a small commit file names them.  The
commit also carries the job's progress (a mark, the last batch read), so a crash at any point leaves rows and
progress as they were before, and the job's next run does the step again.  One writer at a time; readers need no lock.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import list_children, read_text, write_text

BUCKETS = 32


class Commits:
    """Numbered commit files.  Their names carry what they add, so that only the newest is ever read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def names(self) -> list[str]:
        return sorted(name for name in list_children(self.spark, self.root) if name.startswith("commit-"))

    def add(self, part: str, state: dict) -> None:
        """Make ``state`` the current one; ``part`` names the data that comes with it."""
        write_text(self.spark, f"{self.root}/commit-{len(self.names()):010d}-{part}.json", json.dumps(state))

    def state(self) -> dict:
        names = self.names()
        return json.loads(read_text(self.spark, f"{self.root}/{names[-1]}")) if names else {}


class CommittedLog:
    """An append-only log in numbered segments."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.columns = spark.createDataFrame([], schema).columns
        self.commits = Commits(spark, f"{self.root}/commits")

    def progress(self) -> dict:
        return self.commits.state()

    def append(self, rows: DataFrame, progress: dict) -> None:
        """Add one segment; ``progress`` is stored with it."""
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/data/{part}")
        self.commits.add(part, progress)

    def segments(self) -> int:
        return len(self.commits.names())

    def read(self, start: int = 0) -> DataFrame:
        """The rows of all segments from number ``start`` on."""
        parts = [f"{self.root}/data/{name.removesuffix('.json').split('-')[2]}" for name in self.commits.names()[start:]]
        return self.spark.read.schema(self.schema).parquet(*parts) if parts else self.spark.createDataFrame([], self.schema)


class KeyedTable:
    """A table with one row per key, in hash buckets; an upsert rewrites only the buckets that it touches."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, key: list[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets
        self.columns = spark.createDataFrame([], schema).columns
        self.commits = Commits(spark, f"{self.root}/commits")

    def progress(self) -> dict:
        return self.commits.state().get("progress", {})

    def files(self) -> dict[int, str]:
        """The folder that holds each bucket's rows now."""
        return {int(bucket): part for bucket, part in self.commits.state().get("buckets", {}).items()}

    def _rows(self, buckets: dict[int, str]) -> DataFrame:
        paths = [f"{self.root}/data/{part}/bucket={bucket}" for bucket, part in buckets.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._rows(self.files())

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def upsert(self, changes: DataFrame, progress: dict, add: list[str] | None = None, removed: str | None = None) -> None:
        """Put in the rows of ``changes``, one per key, in place of those with the same key.

        The columns ``add`` are added to the old values instead.  Rows where the column ``removed`` is true take
        their key out.  ``progress`` is stored with the rows.
        """
        part = uuid.uuid4().hex
        staged = changes.withColumn("bucket", self.bucket())
        staged.write.partitionBy("bucket").parquet(f"{self.root}/changes/{part}")
        touched = [int(name.removeprefix("bucket=")) for name in list_children(self.spark, f"{self.root}/changes/{part}") if name.startswith("bucket=")]
        files = self.files()
        if touched:
            new = self.spark.read.schema(staged.schema).parquet(f"{self.root}/changes/{part}")
            old = self._rows({b: files[b] for b in touched if b in files}).withColumn("new", F.lit(0))
            gone = F.coalesce(F.col(removed), F.lit(False)) if removed else F.lit(False)
            both = old.withColumn("gone", F.lit(False)).unionByName(new.select(*self.columns, F.lit(1).alias("new"), gone.alias("gone")))
            values = [c for c in self.columns if c not in self.key]
            types = {f.name: f.dataType for f in both.schema.fields}
            last = F.max_by(F.struct(*values, "gone"), "new").alias("last")
            merged = both.groupBy(*self.key).agg(last, *[F.sum(c).cast(types[c]).alias(f"sum_{c}") for c in add or []])
            kept = merged.where("not last.gone").select(*[
                F.col(c) if c in self.key else F.col(f"sum_{c}" if c in (add or []) else f"last.{c}").alias(c) for c in self.columns])
            kept.withColumn("bucket", self.bucket()).write.partitionBy("bucket").parquet(f"{self.root}/data/{part}")
            there = list_children(self.spark, f"{self.root}/data/{part}")
            files = {b: p for b, p in files.items() if b not in touched} | {b: part for b in touched if f"bucket={b}" in there}
        self.commits.add(part, {"progress": progress, "buckets": files})
