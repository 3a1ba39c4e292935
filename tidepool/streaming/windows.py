"""Window totals of a stream whose state stays small.

A window is over once every log partition has passed its end and grace.  It then moves from the state, which each
micro-batch rewrites, to an output that only grows.  A partition that first appears later can still have
records for it; their part is kept as a further row, and readers merge the rows of a window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.streaming.versions import BatchOutput, BatchVersions


def passed_by_all(partitions: DataFrame) -> int:
    """The record time that each log partition has reached (epoch ms); ``partitions`` has one row for each."""
    return partitions.agg(F.min("stream_ms")).first()[0] or 0


class WindowTotals:
    """Totals by key and window: ``merge`` adds up two tables of them, ``end`` names the column with a window's end in epoch ms."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: list[str], end: str, merge: Callable[[DataFrame, DataFrame], DataFrame], grace_ms: int = 0):
        self.schema, self.key, self.merge = schema, key, merge
        self.open = BatchVersions(spark, root, schema)
        self.closed = BatchOutput(spark, f"{root}-closed")
        self.end = F.col(end) + grace_ms

    def add(self, batch_id: int, part: DataFrame, before: int, after: int) -> DataFrame:
        """Add a micro-batch's totals and return the new ones of its windows; ``before`` and ``after`` tell what all partitions had passed."""
        totals = self.merge(self.open.before(batch_id), part).persist()
        self.closed.write(batch_id, totals.where(self.end <= after))
        self.open.write(batch_id, totals.where(self.end > after))
        totals.unpersist()
        stored = self.open.before(batch_id + 1).unionByName(self.closed.read(self.schema, since=batch_id, before=batch_id + 1))
        touched = stored.join(part.select(*self.key), self.key, "left_semi")
        again = part.where(self.end <= before).select(*self.key)
        if not again.isEmpty():  # from a partition that is new or was far behind
            touched = self.merge(touched, self.closed.read(self.schema, before=batch_id).join(again, self.key, "left_semi"))
        return touched

    def read(self) -> DataFrame:
        """All totals up to the last micro-batch."""
        return self.merge(self.open.latest(), self.closed.read(self.schema))
