"""Per-batch versions of small state tables and per-batch output folders.

Nothing is ever overwritten or deleted.  Each write goes to a new
``attempt=<id>`` folder; a folder counts once Spark has marked it complete
(``_SUCCESS``), and readers take the newest complete attempt.  A retried batch
therefore adds an attempt with the same content instead of replacing files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.session import list_children, modification_time, path_exists


def newest_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest complete ``attempt=`` subfolder of ``folder``, if any."""
    best = None
    for name in list_children(spark, folder):
        if not name.startswith("attempt="):
            continue
        marker = f"{folder}/{name}/_SUCCESS"
        if path_exists(spark, marker):
            when = modification_time(spark, marker)
            if best is None or when > best[0]:
                best = (when, f"{folder}/{name}")
    return best[1] if best else None


def write_attempt(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new attempt under ``folder``; returns its path."""
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


class BatchVersions:
    """A table with one complete version per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id:010d}"

    def ids(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v=") and newest_attempt(self.spark, f"{self.root}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def _read(self, batch_id: int | None) -> DataFrame:
        path = newest_attempt(self.spark, self._folder(batch_id)) if batch_id is not None else None
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def before(self, batch_id: int) -> DataFrame:
        """The newest version written by an earlier batch (empty at the start)."""
        if newest_attempt(self.spark, self._folder(batch_id - 1)):  # the usual case, without a look at all versions
            return self._read(batch_id - 1)
        older = [i for i in self.ids() if i < batch_id]
        return self._read(older[-1] if older else None)

    def latest(self) -> DataFrame:
        ids = self.ids()
        return self._read(ids[-1] if ids else None)

    def write(self, batch_id: int, df: DataFrame) -> None:
        write_attempt(df, self._folder(batch_id))


class BatchOutput:
    """An output folder with one subfolder per batch id; a retried batch counts once."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def write(self, batch_id: int, df: DataFrame) -> None:
        write_attempt(df, f"{self.root}/batch={batch_id:010d}", self.fmt)

    def paths(self, since: int = 0, before: int | None = None) -> list[str]:
        """Folders of the batches from ``since`` on, up to but without ``before``."""
        found = []
        for name in sorted(list_children(self.spark, self.root)):
            if name.startswith("batch=") and since <= int(name[6:]) and (before is None or int(name[6:]) < before):
                path = newest_attempt(self.spark, f"{self.root}/{name}")
                if path:
                    found.append(path)
        return found

    def read(self, schema: T.StructType | str, since: int = 0, before: int | None = None) -> DataFrame:
        paths = self.paths(since, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.fmt).schema(schema).option("basePath", self.root)
        return reader.load(paths).drop("batch", "attempt")
