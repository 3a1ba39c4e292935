"""Per-partition consumer state: the offsets already processed, and stream time.

A log partition mostly delivers offsets in increasing order, so the offsets seen are a few ranges.  A record inside
one of them is a re-delivered copy and is skipped; one that arrives out of order lies in a gap and is taken.  Stream
time -- the highest record time seen -- is kept alongside, so lateness is judged exactly across
micro-batches.  The state is one row per log partition, with one range for each gap in its offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.lateness import with_stream_time

POSITION = ["log_partition", "log_offset"]
PARTITION_STATE = "log_partition int, seen array<struct<low:bigint,high:bigint>>, stream_ms long"
#: Offsets that one task puts into ranges at a time.
CHUNK_BITS = 16


def fresh_records(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Records that no earlier batch had, one per position."""
    joined = batch.join(F.broadcast(state.select("log_partition", "seen")), "log_partition", "left")
    known = F.exists("seen", lambda r: F.col("log_offset").between(r["low"], r["high"]))
    return joined.where(~F.coalesce(known, F.lit(False))).drop("seen").dropDuplicates(POSITION)


def timed_records(fresh: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``stream_time``: earlier records of this batch, or earlier batches."""
    carry = state.select("log_partition", F.timestamp_millis("stream_ms").alias("_carry"))
    timed = with_stream_time(fresh).join(F.broadcast(carry), "log_partition", "left")
    return timed.withColumn("stream_time", F.greatest("stream_time", "_carry")).drop("_carry")


def ranges(positions: DataFrame) -> DataFrame:
    """``log_partition``, ``low`` and ``high`` of the runs of successive offsets among distinct positions."""
    chunk = F.shiftright("log_offset", CHUNK_BITS)
    place = F.row_number().over(Window.partitionBy("log_partition", "chunk").orderBy("log_offset"))
    runs = positions.select(*POSITION, chunk.alias("chunk")).withColumn("run", F.col("log_offset") - place)
    return runs.groupBy("log_partition", "chunk", "run").agg(F.min("log_offset").alias("low"), F.max("log_offset").alias("high")).drop("chunk", "run")


def joined_ranges(parts: DataFrame) -> DataFrame:
    """The ranges with touching ones made one."""
    order = Window.partitionBy("log_partition").orderBy("low")
    starts = parts.withColumn("start", F.coalesce(F.col("low") > F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("start").over(order))
    return runs.groupBy("log_partition", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run")


def advance(state: DataFrame, fresh: DataFrame) -> DataFrame:
    """Partition state after ``fresh`` was processed."""
    before = state.select("log_partition", F.explode("seen").alias("r")).select("log_partition", "r.low", "r.high")
    seen = joined_ranges(before.unionByName(ranges(fresh))).groupBy("log_partition").agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("seen"))
    times = state.select("log_partition", "stream_ms").unionByName(fresh.select("log_partition", F.unix_millis("record_ts").alias("stream_ms")))
    return seen.join(times.groupBy("log_partition").agg(F.max("stream_ms").alias("stream_ms")), "log_partition")
