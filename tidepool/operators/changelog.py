"""Changelog tables: latest value per key.

A keyed changelog becomes a table by keeping each key's last record; a record
with a null value (a tombstone) deletes the key.  "Last" is the highest log
position, never the record time.  Each key is aggregated partially
before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order_cols: list[str], keep_nulls_col: str | None = None) -> DataFrame:
    """Each key's row with the greatest ``order_cols``; null keys are skipped.

    All columns of the winning row are kept.  With ``keep_nulls_col`` set, the
    winner is returned even when that column is null (a tombstone), so the
    caller can decide what a delete means.
    """
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*order_cols))
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_w"))
    return latest.select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def table_snapshot(changelog: DataFrame, key: str, value_col: str, order_cols: list[str]) -> DataFrame:
    """Live rows of a changelog table: latest per key, tombstones removed."""
    return latest_by_key(changelog, key, order_cols).where(F.col(value_col).isNotNull())


def with_previous(df: DataFrame, key: str, order_cols: list[str], value: Column, chunk: Column, name: str = "previous") -> DataFrame:
    """Add ``value`` of the record before in the same key, null for a key's first one.

    ``chunk`` must not decrease along the order.  Each chunk of a key looks back on its own, and its first record to the last one of
    the chunk before, so a hot key is spread over tasks.
    """
    staged = df.withColumn("_chunk", chunk).withColumn("_value", value)
    inside = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    last = staged.groupBy(key, "_chunk").agg(F.max_by("_value", F.struct(*order_cols)).alias("_last"))
    carry = last.select(F.col(key).alias("_key"), F.col("_chunk").alias("_own"), F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_carry"))
    found = staged.withColumn("_place", F.row_number().over(inside)).withColumn("_before", F.lag("_value").over(inside))
    return found.join(carry, (F.col(key) == F.col("_key")) & (F.col("_chunk") == F.col("_own")), "left").select(
        *df.columns, F.when(F.col("_place") == 1, F.col("_carry")).otherwise(F.col("_before")).alias(name))
