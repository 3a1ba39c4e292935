"""Stream-to-table joins: against a snapshot, and against a changing table.

``lookup_join`` enriches records with the current row of a compacted table.
``asof_join`` gives each record the table row in force at its time.  The
table's changelog becomes validity intervals ``[valid_from, valid_to)``; each
interval is copied into the time buckets it overlaps, and records join on
(key, bucket) with the interval test as a join condition.  Records are never
windowed or grouped by key, so a hot key spreads over tasks (AQE splits a
skewed join partition), and each record meets only the intervals of its own
bucket -- about one per table update in that bucket, never a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 15 * 60_000
#: Buckets that the records' time range is cut into at most, and so the most copies of one interval.
MOST_BUCKETS = 96


def lookup_join(records: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of records to a snapshot; unknown or null keys drop out.

    The planner (with AQE's runtime sizes) broadcasts the snapshot when it is
    small and otherwise shuffles both sides, splitting a skewed key.
    """
    return records.where(F.col(key).isNotNull()).join(snapshot, key, "inner")


def validity_intervals(changelog: DataFrame, key: str, ts_col: str, tiebreak: list[str],
                       bucket_ms: int = 3_600_000) -> DataFrame:
    """Give each changelog row the time until the next row of its key replaces it.

    Rows of one key are ordered by (ts, tiebreak); a row followed by another at
    the same instant is valid for no time at all.  ``valid_to`` is null for the
    last row of a key.  The successor is found inside (key, time bucket); the
    last row of a bucket takes the first time of the key's next non-empty
    bucket from a small per-(key, bucket) table, so even a key with a huge
    changelog is split across tasks.
    """
    rows = (changelog.where(F.col(key).isNotNull())
            .withColumn("_vb", F.expr(f"unix_millis({ts_col}) div {int(bucket_ms)}")))
    order = [F.col(ts_col)] + [F.col(c) for c in tiebreak]
    inside = rows.withColumn("valid_from", F.col(ts_col)).withColumn(
        "valid_to", F.lead(ts_col).over(Window.partitionBy(key, "_vb").orderBy(*order)))
    firsts = rows.groupBy(key, "_vb").agg(F.min(ts_col).alias("_first"))
    following = firsts.select(key, "_vb", F.lead("_first").over(Window.partitionBy(key).orderBy("_vb"))
                              .alias("_next_first"))
    return (inside.join(following, [key, "_vb"], "left")
            .withColumn("valid_to", F.coalesce("valid_to", "_next_first"))
            .drop("_vb", "_next_first"))


def interval_copies(intervals: DataFrame, bounds: tuple[int, int], bucket_ms: int) -> tuple[DataFrame, int]:
    """Each interval once per time bucket that it shares with ``bounds``, and the bucket width in ms.

    Intervals outside of the bounds are dropped before any copy is made, and the buckets
    widen with the range, so a table with years of old changes costs its rows and at most
    ``MOST_BUCKETS`` copies for each key.
    """
    lo, hi = bounds
    bucket_ms = max(bucket_ms, (hi - lo) // (MOST_BUCKETS - 1) + 1)
    start, end = F.unix_millis("valid_from"), F.unix_millis("valid_to")
    live = intervals.where((start <= hi) & (end.isNull() | ((F.col("valid_to") > F.col("valid_from")) & (end >= lo))))
    first = F.floor(F.greatest(start, F.lit(lo)) / bucket_ms)
    last = F.floor(F.least(F.coalesce(end, F.lit(hi)), F.lit(hi)) / bucket_ms)
    return live.withColumn("_bucket", F.explode(F.sequence(first.cast("long"), last.cast("long")))), bucket_ms


def asof_join(records: DataFrame, intervals: DataFrame, key: str, ts_col: str,
              bounds: tuple[int, int], bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Join each record to the interval of its key that holds its time.

    ``bounds`` are the lowest and highest record times (epoch ms) that can
    occur.  Intervals whose row can never match should be filtered out by the
    caller beforehand (after :func:`validity_intervals`, so they still end their
    predecessor).
    """
    spread, bucket_ms = interval_copies(intervals, bounds, bucket_ms)
    spread = spread.withColumnRenamed(key, "_ikey")
    stamped = records.withColumn("_bucket", F.floor(F.unix_millis(ts_col) / bucket_ms).cast("long"))
    cond = ((F.col(key) == F.col("_ikey")) & (stamped["_bucket"] == spread["_bucket"])
            & (F.col("valid_from") <= F.col(ts_col))
            & (F.col("valid_to").isNull() | (F.col(ts_col) < F.col("valid_to"))))
    return stamped.join(spread, cond, "inner").drop("_bucket", "_ikey")


def grade_excess(excess: Column, high_at: int = 5) -> Column:
    """Alert level for a positive excess: WARNING below ``high_at``, else HIGH."""
    return F.when(excess >= high_at, F.lit("HIGH")).when(excess > 0, F.lit("WARNING"))
