"""Stream time and late records, computed exactly and in parallel.

A log partition's stream time at a record is the highest record time among the
distinct records before it in offset order.  A windowed aggregation with grace
``g`` drops a record when ``window_end + g <= stream_time``.

Computing a running maximum with one window over a whole log partition would
put that partition in a single task.  Instead the offsets are cut into chunks:
a small per-chunk maximum table gives each chunk its carry-in (the maximum of
all earlier chunks), and a window bounded by the chunk gives the maximum inside
it.  Work per task is bounded by the chunk size whatever the partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20
MINUTE_MS = 60_000


def with_stream_time(log: DataFrame, ts_col: str = "record_ts", chunk: int = DEFAULT_CHUNK,
                     partition_col: str = "log_partition", offset_col: str = "log_offset") -> DataFrame:
    """Add ``stream_time`` (null for a partition's first record) and drop copies.

    Copies share their offset, so the range frame ``offset < current`` sees
    each earlier record once whether or not copies are present; the copies are
    then dropped without another shuffle because the data is already clustered
    by (partition, chunk).
    """
    chunked = log.withColumn("_chunk", F.expr(f"{offset_col} div {int(chunk)}"))
    chunk_max = chunked.groupBy(partition_col, "_chunk").agg(F.max(ts_col).alias("_chunk_max"))
    before = Window.partitionBy(partition_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(partition_col, "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    inside = Window.partitionBy(partition_col, "_chunk").orderBy(offset_col).rangeBetween(Window.unboundedPreceding, -1)
    timed = (chunked.withColumn("_inner", F.max(ts_col).over(inside))
             .dropDuplicates([partition_col, "_chunk", offset_col]))
    return (timed.join(carry, [partition_col, "_chunk"], "left")
            .withColumn("stream_time", F.greatest("_carry", "_inner"))
            .drop("_chunk", "_carry", "_inner"))


def window_start_ms(ts: F.Column, size_ms: int = MINUTE_MS) -> F.Column:
    """Epoch-aligned start of the tumbling window holding ``ts``, in epoch ms."""
    ms = F.unix_millis(ts)
    return ms - F.pmod(ms, F.lit(size_ms))


def is_late(ts: F.Column, stream_time: F.Column, grace_ms: int = 0, size_ms: int = MINUTE_MS) -> F.Column:
    """True when the record's window closed before it arrived."""
    window_end = window_start_ms(ts, size_ms) + F.lit(size_ms)
    return F.coalesce(window_end + F.lit(grace_ms) <= F.unix_millis(stream_time), F.lit(False))


def late_records(log: DataFrame, grace_ms: int = 0, size_ms: int = MINUTE_MS) -> DataFrame:
    """Distinct records that a tumbling window with this grace would drop."""
    timed = with_stream_time(log.select("log_partition", "log_offset", "record_ts"))
    return (timed.where(is_late(F.col("record_ts"), F.col("stream_time"), grace_ms, size_ms))
            .select("log_partition", "log_offset", "record_ts",
                    F.timestamp_millis(window_start_ms(F.col("record_ts"), size_ms) + F.lit(size_ms)).alias("window_end"),
                    "stream_time"))


def lateness_profile(log: DataFrame, grace_seconds=(0, 60, 300, 3600, 86340), size_ms: int = MINUTE_MS) -> DataFrame:
    """Per partition and grace period: distinct records and how many would drop.

    One pass computes stream time; each grace is a conditional count in the
    same aggregate, so adding grace values adds no scan or shuffle.
    """
    timed = with_stream_time(log.select("log_partition", "log_offset", "record_ts"))
    lag = F.unix_millis("stream_time") - (window_start_ms(F.col("record_ts"), size_ms) + F.lit(size_ms))
    counts = timed.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(lag >= F.lit(g * 1000), 1)).alias(f"d{g}") for g in grace_seconds],
    )
    stacked = ", ".join(f"{g}L, d{g}" for g in grace_seconds)
    return counts.selectExpr("log_partition", "records",
                             f"stack({len(grace_seconds)}, {stacked}) as (grace_seconds, dropped)").select(
        "log_partition", "grace_seconds", "records", F.col("dropped").cast("long").alias("dropped"))
