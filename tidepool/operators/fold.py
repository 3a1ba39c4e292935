"""User-defined folds per key and tumbling window, in log order.

A fold starts from ``zero`` and applies ``step(acc, row)`` to each record in
order.  Folding a whole window group in one place would gather an unbounded
group in one task, so records are cut into offset chunks: each chunk is folded
on its own (a bounded, sorted list), and the chunk results are combined in
order with ``merge(left, right)``.  That needs the fold to be expressible as a
mergeable summary -- true for counts, sums, extrema, "last value", and
linear recurrences such as exponential smoothing (see :func:`ema_fold`).

:func:`ordered_fold` takes any step function instead.  A window then passes through one task, row by row
and with nothing but its accumulator in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidepool.operators.lateness import MINUTE_MS
from tidepool.operators.windows import with_window

DEFAULT_CHUNK = 4096


@dataclass
class Fold:
    zero: Column
    step: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column]


def windowed_fold(df: DataFrame, key_cols: list[str], ts_col: str, order_cols: list[str], value: Column,
                  fold: Fold, chunk: Column, size_ms: int = MINUTE_MS) -> DataFrame:
    """Fold ``value`` per key and window in ``order_cols`` order.

    ``chunk`` must not decrease along the order (an offset bucket); it bounds
    how many records are folded together in one list.
    """
    windowed = with_window(df, ts_col, size_ms).withColumn("_chunk", chunk)
    group = [*key_cols, "window_start_ms", "window_end_ms"]
    items = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_cols], value.alias("_v"))))
    per_chunk = windowed.groupBy(*group, "_chunk").agg(
        F.aggregate(items, fold.zero, lambda acc, row: fold.step(acc, row["_v"])).alias("_acc"),
        F.count(F.lit(1)).alias("_n"))
    parts = F.array_sort(F.collect_list(F.struct("_chunk", "_acc")))
    folded = per_chunk.groupBy(*group).agg(
        F.aggregate(parts, fold.zero, lambda acc, part: fold.merge(acc, part["_acc"])).alias("_acc"),
        F.sum("_n").alias("records"))
    return folded.select(*group, "records", fold.finish(F.col("_acc")).alias("result"))


def ordered_fold(df: DataFrame, key_cols: list[str], ts_col: str, order_cols: list[str], value: Column, step: Callable[[Any, Any], Any], start: Any,
                 result_type: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """Fold ``value`` per key and window in ``order_cols`` order with a Python function that need not be mergeable.

    ``step(accumulator, value)`` gives the next accumulator, from ``start`` on; the last one is the ``result``, of Spark type ``result_type``.
    """
    group = [*key_cols, "window_start_ms", "window_end_ms"]
    rows = with_window(df, ts_col, size_ms).select(*group, *[c for c in order_cols if c not in group], value.alias("_value"))
    ordered = rows.repartition(*group).sortWithinPartitions(*group, *order_cols).select(*group, "_value")
    found = ordered.limit(0).select(*group, F.lit(0).cast("long").alias("records"), F.lit(None).cast(result_type).alias("result"))

    result_kind = to_arrow_type(found.schema["result"].dataType)

    def folded(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, count = None, start, 0

        def rows_of(done: list[tuple], like: pa.Schema) -> pa.RecordBatch:
            columns = [pa.array([row[k] for row in done], like.field(k).type) for k in range(len(group))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([row[-2] for row in done], pa.int64()), pa.array([row[-1] for row in done], result_kind)], [*group, "records", "result"])

        for table in tables:
            done, like = [], table.schema
            for *own, item in zip(*[column.to_pylist() for column in table.columns], strict=True):
                if own != current:
                    if count:
                        done.append((*current, count, state))
                    current, state, count = own, start, 0
                state, count = step(state, item), count + 1
            if done:
                yield rows_of(done, like)
        if count:
            yield rows_of([(*current, count, state)], like)

    return ordered.mapInArrow(folded, found.schema)


def ema_fold(alpha: float, initial: float) -> Fold:
    """Exponential smoothing ``s = alpha * x + (1 - alpha) * s`` from ``initial``.

    The summary of a run of records is the affine map ``s -> scale * s + shift``;
    maps compose in order, which makes chunks mergeable.
    """
    keep = 1.0 - alpha

    def acc(scale: Column, shift: Column) -> Column:
        return F.struct(scale.cast("double").alias("scale"), shift.cast("double").alias("shift"))

    return Fold(
        zero=acc(F.lit(1.0), F.lit(0.0)),
        step=lambda a, x: acc(a["scale"] * keep, a["shift"] * keep + F.lit(alpha) * x),
        merge=lambda left, right: acc(left["scale"] * right["scale"], left["shift"] * right["scale"] + right["shift"]),
        finish=lambda a: a["shift"] + a["scale"] * F.lit(initial),
    )
