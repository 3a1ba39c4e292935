"""Streaming sales summaries.

* :func:`category_sales_stream` -- exact zero-grace lateness per log
  partition, running totals per category and minute, restart-safe.
* :func:`category_summary_upsert` -- the purchase table as a stream, Spark's
  own windowed aggregation (update mode) upserted into a keyed table.
* :func:`late_zero_grace_watermark` -- the cheaper approximate rule: one
  global event-time watermark with no delay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.lateness import is_late
from tidepool.plans.sales import EXACT_SALES, countable_sales, exact_sum, finish_sales, partial_sales, summary_sql
from tidepool.plans.devices import time_bounds
from tidepool.session import run_dir
from tidepool.sources.keyed import KeyedTable
from tidepool.sources.logs import read_table
from tidepool.streaming.positions import PARTITION_STATE, advance, fresh_records, timed_records
from tidepool.streaming.replay import run_stream, time_slices
from tidepool.streaming.versions import BatchOutput, BatchVersions
from tidepool.streaming.windows import WindowTotals, passed_by_all

SUMS = (f"category string, window_start long, window_end long, total_quantity long, sales_exact {EXACT_SALES}, "
        "sales_double double")
WINDOW_KEY = ["category", "window_start", "window_end"]


def merge_sums(prev: DataFrame, part: DataFrame) -> DataFrame:
    """Add a batch's partial sums to the running totals."""
    both = prev.unionByName(part.select(*prev.columns))
    return both.groupBy(*WINDOW_KEY).agg(F.sum("total_quantity").cast("long").alias("total_quantity"),
                                         exact_sum(F.col("sales_exact")).alias("sales_exact"),
                                         F.sum("sales_double").alias("sales_double"))


def exact_sales_batches(spark: SparkSession, work: str, grace_ms: int = 0):
    """The per-batch step of the exact summary, with its state and outputs."""
    partitions = BatchVersions(spark, f"{work}/partitions", PARTITION_STATE)
    sums = WindowTotals(spark, f"{work}/sums", SUMS, WINDOW_KEY, "window_end", merge_sums, grace_ms)
    changes = BatchOutput(spark, f"{work}/summary-log")

    def each(batch: DataFrame, batch_id: int) -> None:
        state = partitions.before(batch_id)
        fresh = fresh_records(batch, state).persist()
        timed = timed_records(fresh, state)
        admitted = timed.where(~is_late(F.col("record_ts"), F.col("stream_time"), grace_ms))
        part = partial_sales(countable_sales(admitted)).persist()
        reached = advance(state, fresh).persist()
        touched = sums.add(batch_id, part, passed_by_all(state), passed_by_all(reached))
        changes.write(batch_id, finish_sales(touched).withColumn("record_key", F.col("category")))
        partitions.write(batch_id, reached)
        reached.unpersist()
        part.unpersist()
        fresh.unpersist()

    return each, sums, changes


def category_sales_stream(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """The zero-grace sales summary as a restarted stream; returns the final totals."""
    work = work or run_dir(spark, "category-sales-stream")
    log = log if log is not None else read_table(spark, tables_dir, "purchase_records")
    each, sums, _ = exact_sales_batches(spark, work)

    run_stream([log], each, work, batches)
    return finish_sales(sums.read())


SUMMARY = ("category string, window_start timestamp, window_end timestamp, total_quantity long, "
           "total_revenue decimal(20,2)")
SUMMARY_KEY = ["category", "window_start"]


def category_summary_upsert(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """The purchase-table summary kept as a keyed table by a restarted stream."""
    work = work or run_dir(spark, "category-summary-upsert")
    log = log if log is not None else read_table(spark, tables_dir, "purchase_table")
    summary = KeyedTable(spark, f"{work}/summary", SUMMARY, SUMMARY_KEY)

    def each(changed: DataFrame, batch_id: int) -> None:
        if summary.progress().get("batch", -1) < batch_id:  # else it was stored before a restart
            summary.upsert(changed, {"batch": batch_id})

    view = f"purchase_stream_{uuid.uuid4().hex[:12]}"

    def totals(rows: DataFrame) -> DataFrame:
        # The same SQL statement as the batch summary, over a view of the stream;
        # the 24-hour watermark bounds the window state like the default grace.
        return summary_sql(spark, rows.withWatermark("txn_ts", "24 hours"), view)

    def slices(table: DataFrame, count: int) -> DataFrame:
        return time_slices(table, count, time_bounds(table, "txn_ts"), "txn_ts")

    run_stream([log], each, work, batches, slices, totals, "update")
    return summary.read()


def late_zero_grace_watermark(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Per-minute category sales with lateness judged by a global 0-second watermark.

    Cheaper than the exact rule (no per-partition state), but the watermark is
    global and moves only between micro-batches, so it admits some records
    the exact rule drops and may drop others.
    """
    work = work or run_dir(spark, "late-zero-grace-watermark")
    log = log if log is not None else read_table(spark, tables_dir, "purchase_records")
    table = KeyedTable(spark, f"{work}/summary", "category string, window_start long, window_end long, total_quantity long, total_sales double", SUMMARY_KEY)

    def each(changed: DataFrame, batch_id: int) -> None:
        if table.progress().get("batch", -1) < batch_id:
            table.upsert(changed, {"batch": batch_id})

    def totals(records: DataFrame) -> DataFrame:
        stream = (records.withWatermark("record_ts", "0 seconds")
                  .dropDuplicatesWithinWatermark(["log_partition", "log_offset"]))
        return (countable_sales(stream).groupBy("category", F.window("record_ts", "1 minute").alias("w"))
                  .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                       exact_sum(F.col("price").try_cast(EXACT_SALES)).alias("sales_exact"),
                       F.sum(F.col("price").cast("double")).alias("sales_double"))
                  .select("category", F.unix_millis("w.start").alias("window_start"),
                          F.unix_millis("w.end").alias("window_end"), "total_quantity",
                          F.coalesce(F.col("sales_exact").cast("double"), "sales_double").alias("total_sales")))

    run_stream([log], each, work, batches, prepare=totals, mode="update")
    return table.read()
