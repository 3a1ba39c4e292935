"""Sink tables and incremental reads of a table by its timestamp column.

A sink table is a folder of Parquet files on the shared work folder (or, with
:func:`append_jdbc`, a JDBC table).  It is created from the first record
schema, gains columns when records gain fields, and never changes the type of
a column it has.  An incremental reader keeps a durable high-water mark and
returns rows newer than the mark and older than ``now - delay``.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import list_children


class ColumnTypeChange(TypeError):
    """A record field's type differs from the existing column's type."""


class SinkTable:
    """A Parquet-folder table that evolves by adding columns only."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"

    def exists(self) -> bool:
        """True once the table folder holds at least one data file."""
        return any(n.endswith(".parquet") for n in list_children(self.spark, self.path))

    def schema(self) -> T.StructType:
        return self.spark.read.option("mergeSchema", "true").parquet(self.path).schema

    def create(self, schema: T.StructType) -> None:
        """Create the table from a record schema when it does not exist yet."""
        if not self.exists():
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path)

    def plan_columns(self, records: T.StructType) -> list[T.StructField]:
        """Columns after evolving to ``records``: existing ones kept, new ones added."""
        current = self.schema()
        existing = {f.name: f for f in current.fields}
        for f in records.fields:
            if f.name in existing and existing[f.name].dataType != f.dataType:
                raise ColumnTypeChange(
                    f"{self.name}.{f.name} is {existing[f.name].dataType.simpleString()}; "
                    f"records carry {f.dataType.simpleString()}")
        return list(current.fields) + [f for f in records.fields if f.name not in existing]

    def append(self, records: DataFrame) -> None:
        """Append records, creating or evolving the table as needed."""
        self.create(records.schema)
        columns = self.plan_columns(records.schema)
        have = set(records.columns)
        aligned = records.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in columns])
        aligned.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.path)


def append_jdbc(records: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append records to a JDBC table (created from the record schema when absent)."""
    records.write.jdbc(url, table, mode="append", properties=properties or {})


EPOCH = dt.datetime(1970, 1, 1)


def utc(moment: dt.datetime) -> dt.datetime:
    """A datetime pinned to UTC: naive values are read as UTC wall time.

    Spark turns an aware datetime into the right instant whatever the session
    or process time zone, which a naive one would not guarantee.
    """
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment


def from_micros(micros: int) -> dt.datetime:
    """Epoch microseconds (as Spark's ``unix_micros`` gives them) to naive UTC."""
    return EPOCH + dt.timedelta(microseconds=micros)


def increment(table: DataFrame, ts_col: str, mark: dt.datetime, now: dt.datetime,
              delay: dt.timedelta = dt.timedelta(seconds=5)) -> DataFrame:
    """Rows with ``mark < ts < now - delay``; the range is pushed to the scan.

    Naive datetimes are taken as UTC.
    """
    upper = utc(now) - delay
    return table.where((F.col(ts_col) > F.lit(utc(mark))) & (F.col(ts_col) < F.lit(upper)))


class MarkStore:
    """Durable high-water marks: one small file per stored mark.

    A mark is stored only after the rows it covers are written; the newest
    stored mark wins on restart.  Marks are a few bytes, so they are written
    and read through the cluster file system directly rather than as Spark jobs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def store(self, step: int, mark: dt.datetime) -> None:
        micros = int((utc(mark) - utc(EPOCH)) / dt.timedelta(microseconds=1))
        body = json.dumps({"step": step, "mark_us": micros}).encode("utf-8")
        path = self._path(f"{self.root}/mark-{step:08d}-{uuid.uuid4().hex}.json")
        out = self._fs.create(path, False)
        out.write(bytearray(body))
        out.close()

    def _read(self, status) -> dict | None:
        stream = self._fs.open(status.getPath())
        jio = self.spark.sparkContext._jvm.java.io
        reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
        try:
            return json.loads(reader.readLine() or "")
        except ValueError:
            return None  # a mark cut short by a crash; an older complete mark still counts
        finally:
            reader.close()

    def load(self, default: dt.datetime) -> tuple[int, dt.datetime]:
        """The newest complete mark: highest step, then latest written."""
        root = self._path(self.root)
        if not self._fs.exists(root):
            return 0, default
        marks = [s for s in self._fs.listStatus(root) if s.getPath().getName().startswith("mark-")]
        marks.sort(key=lambda s: (s.getPath().getName()[5:13], s.getModificationTime()), reverse=True)
        for status in marks:
            latest = self._read(status)
            if latest is not None:
                return latest["step"], from_micros(latest["mark_us"])
        return 0, default
