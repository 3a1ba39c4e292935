"""Tumbling-window aggregates and running (per-change) totals.

Window bounds are epoch-aligned ``[start, start + size)`` of a time column.
Running totals -- the change stream a windowed aggregate emits after every
record -- are computed with a chunked prefix sum so that no window group has
to fit one task: a small per-chunk table carries the totals of earlier chunks
and a window bounded by the chunk adds the rows inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.lateness import MINUTE_MS, window_start_ms


def with_window(df: DataFrame, ts_col: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` (epoch ms) for ``ts_col``."""
    start = window_start_ms(F.col(ts_col), size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def tumbling_aggregate(df: DataFrame, key_cols: list[str], ts_col: str, measures: dict[str, Column],
                       size_ms: int = MINUTE_MS) -> DataFrame:
    """Group by key and tumbling window; ``measures`` maps output name to aggregate."""
    windowed = with_window(df, ts_col, size_ms)
    return windowed.groupBy(*key_cols, "window_start_ms", "window_end_ms").agg(
        *[agg.alias(name) for name, agg in measures.items()])


def windowed_max(df: DataFrame, key_cols: list[str], ts_col: str, value_col: str, seed=0,
                 size_ms: int = MINUTE_MS) -> DataFrame:
    """Maximum per key and window, folded from ``seed`` (``None`` gives the true maximum)."""
    top = F.max(value_col)
    if seed is not None:
        top = F.greatest(top, F.lit(seed).cast(df.schema[value_col].dataType))
    return tumbling_aggregate(df, key_cols, ts_col, {"max_" + value_col: top}, size_ms)


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str], chunk: Column,
                   sums: dict[str, Column], count_name: str | None = None) -> DataFrame:
    """Running sums per group in ``order_cols`` order, including the current row.

    ``chunk`` must not decrease along the order within a group (a truncated
    timestamp, an offset bucket).  Sums are added as columns named by ``sums``;
    ``count_name`` adds the 1-based position within the group.
    """
    measures = dict(sums)
    if count_name:
        measures[count_name] = F.lit(1).cast("long")
    staged = df.withColumn("_chunk", chunk)
    for name, expr in measures.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    per_chunk = staged.groupBy(*group_cols, "_chunk").agg(
        *[F.sum(f"_v_{n}").alias(f"_c_{n}") for n in measures])
    earlier = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*group_cols, "_chunk",
                             *[F.sum(f"_c_{n}").over(earlier).alias(f"_p_{n}") for n in measures])
    upto = Window.partitionBy(*group_cols, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = staged.select(*df.columns, "_chunk", *[F.sum(f"_v_{n}").over(upto).alias(f"_i_{n}") for n in measures])
    joined = inner.join(carry, [*group_cols, "_chunk"], "left")
    types = {n: staged.schema[f"_v_{n}"].dataType for n in measures}
    return joined.select(*df.columns, *[
        (F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.col(f"_i_{n}")).cast(types[n]).alias(n) for n in measures])


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], chunk: Column,
                name: str = "row_index") -> DataFrame:
    """0-based position of each row in its group, in ``order_cols`` order."""
    counted = running_totals(df, group_cols, order_cols, chunk, {}, count_name="_pos")
    return counted.withColumn(name, F.col("_pos") - 1).drop("_pos")


def indexed_rows(df: DataFrame, order_cols: list[str], folder: str, name: str = "row_index") -> DataFrame:
    """0-based position of each row in the order of all rows.

    The rows are sorted over all partitions and written to ``folder``; each then counts from the rows before its partition,
    so no task gets more than its share, however many rows fall into one moment.  ``order_cols`` should tell all rows apart.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn("_place", F.monotonically_increasing_id())
    ordered.write.parquet(folder)
    stored = df.sparkSession.read.schema(ordered.schema).parquet(folder).withColumn("_part", F.shiftright("_place", 33))
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return stored.join(F.broadcast(starts), "_part").select(*df.columns, (F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1)).alias(name))
