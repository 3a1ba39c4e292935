"""Per-minute category sales summaries.

Two summaries exist.  The log summary reads raw purchase messages, drops
records whose one-minute window had already closed in their log partition
(zero grace) and sums price as a double.  The table summary reads the
relational purchase table, admits everything (24 h grace covers the data) and
sums price exactly as decimal.  Both sum price alone, ignoring quantity, as
the shop's reports define revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.lateness import MINUTE_MS, is_late, late_records, lateness_profile, with_stream_time
from tidepool.operators.windows import running_totals, tumbling_aggregate, with_window
from tidepool.sources.logs import read_table

SUMMARY_COLUMNS = ["category", "window_start", "window_end", "total_quantity", "total_revenue"]


def admitted_purchases(records: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Distinct purchase messages that arrive before their window closes."""
    timed = with_stream_time(records)
    return timed.where(~is_late(F.col("record_ts"), F.col("stream_time"), grace_ms))


EXACT_SALES = "decimal(38,18)"


def countable_sales(admitted: DataFrame) -> DataFrame:
    """Admitted messages that carry a category, a quantity and a numeric price."""
    return admitted.where(F.col("category").isNotNull() & F.col("quantity").isNotNull()
                          & F.col("price").isNotNull() & ~F.isnan("price"))


def exact_sum(values: Column) -> Column:
    """Exact decimal sum, or null if a value or the sum does not fit the type."""
    return F.when(F.count(values) == F.count(F.lit(1)), F.try_sum(values)).cast(EXACT_SALES)


def partial_sales(usable: DataFrame) -> DataFrame:
    """Per category and minute: quantity and an exact decimal sum of price.

    Summing exactly makes the total independent of the order rows are added
    in, so a stream that adds batch by batch ends with the batch job's value.
    Where a price or the sum is too large for the exact type, the sum of the
    prices as doubles takes its place.
    """
    return tumbling_aggregate(usable, ["category"], "record_ts", {
        "total_quantity": F.sum("quantity").cast("long"),
        "sales_exact": exact_sum(F.col("price").try_cast(EXACT_SALES)),
        "sales_double": F.sum(F.col("price").cast("double")),
    }).withColumnRenamed("window_start_ms", "window_start").withColumnRenamed("window_end_ms", "window_end")


def finish_sales(partial: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("sales_exact").cast("double"), "sales_double")
    return partial.select("category", "window_start", "window_end", "total_quantity", total.alias("total_sales"))


def sales_per_minute(records: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Per category and minute: total quantity and total sales (double)."""
    return finish_sales(partial_sales(countable_sales(admitted_purchases(records, grace_ms))))


def category_sales_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-grace per-minute sales summary of the raw purchase log."""
    return sales_per_minute(read_table(spark, tables_dir, "purchase_records"))


def publish_sales_summary(summary: DataFrame, out_dir: str) -> None:
    """Write summary rows to a log keyed by category, bounds in the value."""
    value = F.to_json(F.struct("category", "total_quantity", "total_sales", "window_start", "window_end"))
    (summary.select(F.col("category").alias("record_key"), F.timestamp_millis("window_start").alias("record_ts"),
                    value.alias("value"))
     .write.mode("append").parquet(out_dir))


def summary_corrections(records: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Windows whose published summary misses late purchases: how many, what was published, and the complete totals.

    On-time and late purchases are summed apart in one aggregate and then put together, so the log is shuffled once.
    """
    late = is_late(F.col("record_ts"), F.col("stream_time"), grace_ms)
    usable = countable_sales(with_stream_time(records).withColumn("late", late))
    parts = tumbling_aggregate(usable, ["category", "late"], "record_ts", {
        "records": F.count("*"), "quantity": F.sum("quantity").cast("long"),
        "exact": exact_sum(F.col("price").try_cast(EXACT_SALES)), "sales": F.sum(F.col("price").cast("double"))})
    total = F.coalesce(exact_sum(F.col("exact")).cast("double"), F.sum("sales"))
    published = F.coalesce(F.max(F.when(~F.col("late"), F.col("exact"))).cast("double"), F.max(F.when(~F.col("late"), F.col("sales"))))
    both = parts.groupBy("category", F.col("window_start_ms").alias("window_start"), F.col("window_end_ms").alias("window_end")).agg(
        F.coalesce(F.sum(F.when(F.col("late"), F.col("records"))), F.lit(0)).alias("late_records"),
        F.max(F.when(~F.col("late"), F.col("quantity"))).alias("published_quantity"), published.alias("published_sales"),
        F.sum("quantity").alias("total_quantity"), total.alias("total_sales"))
    return both.where("late_records > 0")


def late_records_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase messages a zero-grace one-minute window drops as late."""
    return late_records(read_table(spark, tables_dir, "purchase_records"))


def purchase_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped-record counts per log partition for several grace periods."""
    return lateness_profile(read_table(spark, tables_dir, "purchase_records"))


def sensor_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped-reading counts per sensor-log partition for several grace periods."""
    return lateness_profile(read_table(spark, tables_dir, "sensor_readings"))


def summary_per_minute(table: DataFrame) -> DataFrame:
    """Per category and minute of ``txn_ts``: total quantity and exact revenue."""
    summary = tumbling_aggregate(table, ["category"], "txn_ts", {
        "total_quantity": F.sum("quantity").cast("long"),
        "total_revenue": F.sum("price").cast("decimal(20,2)"),
    })
    return summary.select("category", F.timestamp_millis("window_start_ms").alias("window_start"),
                          F.timestamp_millis("window_end_ms").alias("window_end"),
                          "total_quantity", "total_revenue")


SUMMARY_SPARK_SQL = """
SELECT category,
       window.start AS window_start,
       window.end AS window_end,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(price) AS DECIMAL(20,2)) AS total_revenue
FROM {view}
GROUP BY category, window(txn_ts, '1 minute')
"""


def summary_sql(spark: SparkSession, table: DataFrame, view: str = "purchase_rows") -> DataFrame:
    """The same summary written as Spark SQL over a view (batch or streaming input)."""
    table.createOrReplaceTempView(view)
    return spark.sql(SUMMARY_SPARK_SQL.format(view=view))


def category_summary_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming-SQL summary of the purchase table, computed in batch."""
    return summary_per_minute(read_table(spark, tables_dir, "purchase_table"))


def summary_changes(table: DataFrame) -> DataFrame:
    """After each purchase row, the running totals of its category and minute.

    Rows are taken in (txn_ts, transaction_id) order; the chunk is the
    row's second, so a hot category-minute is split across tasks.
    """
    windowed = with_window(table, "txn_ts")
    running = running_totals(
        windowed, ["category", "window_start_ms"], ["txn_ts", "transaction_id"],
        chunk=F.unix_seconds("txn_ts"),
        sums={"total_quantity": F.col("quantity").cast("long"),
              "total_revenue": F.col("price").cast("decimal(20,2)")},
        count_name="seq")
    return running.select(
        "transaction_id", "txn_ts", "category",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "seq", "total_quantity", F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"))


def summary_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-record change stream of the category summary."""
    return summary_changes(read_table(spark, tables_dir, "purchase_table"))


def first_changes(table: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` changes of the summary's change stream.

    A change depends only on earlier rows of its group, and those come earlier
    in the global order too, so the first ``n`` rows (a top-k, no full sort)
    are enough to compute the first ``n`` changes exactly.
    """
    head = table.orderBy("txn_ts", "transaction_id").limit(n)
    return summary_changes(head).orderBy("txn_ts", "transaction_id")


def summary_changes_first_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first hundred changes of the summary's change stream."""
    return first_changes(read_table(spark, tables_dir, "purchase_table"), 100)


# Check SQL (DuckDB) stating what the queries above return; tables are views under their names.

CATEGORY_SUMMARY_PER_MINUTE_SQL = """
SELECT category,
       make_timestamp((epoch_ms(txn_ts) // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((epoch_ms(txn_ts) // 60000) * 60000 + 60000) * 1000) AS window_end,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(price) AS DECIMAL(20,2)) AS total_revenue
FROM purchase_table
GROUP BY ALL
"""

_STREAM_TIME_CTE = """
WITH d AS (SELECT DISTINCT * FROM purchase_records),
t AS (
  SELECT *, epoch_ms(record_ts) AS ts_ms,
         (epoch_ms(record_ts) // 60000) * 60000 AS ws,
         MAX(epoch_ms(record_ts)) OVER (PARTITION BY log_partition ORDER BY log_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM d)
"""

CATEGORY_SALES_PER_MINUTE_SQL = _STREAM_TIME_CTE + """
SELECT category, ws AS window_start, ws + 60000 AS window_end,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       SUM(CAST(price AS DOUBLE)) AS total_sales
FROM t
WHERE (st IS NULL OR ws + 60000 > st)
  AND category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY category, ws
"""

SALES_SUMMARY_CORRECTIONS_SQL = _STREAM_TIME_CTE + """,
u AS (SELECT *, coalesce(ws + 60000 <= st, false) AS late FROM t
      WHERE category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))
SELECT category, ws AS window_start, ws + 60000 AS window_end, count(*) FILTER (late) AS late_records,
       CAST(SUM(quantity) FILTER (NOT late) AS BIGINT) AS published_quantity, SUM(CAST(price AS DOUBLE)) FILTER (NOT late) AS published_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, SUM(CAST(price AS DOUBLE)) AS total_sales
FROM u GROUP BY category, ws HAVING count(*) FILTER (late) > 0
"""

LATE_RECORDS_DROPPED_SQL = _STREAM_TIME_CTE + """
SELECT log_partition, log_offset, record_ts,
       make_timestamp((ws + 60000) * 1000) AS window_end,
       make_timestamp(st * 1000) AS stream_time
FROM t WHERE ws + 60000 <= st
"""

LATENESS_PROFILE_SQL = _STREAM_TIME_CTE + """
SELECT log_partition, g.grace_seconds, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE ws + 60000 + g.grace_seconds * 1000 <= st) AS dropped
FROM t, (VALUES (0::BIGINT), (60), (300), (3600), (86340)) g(grace_seconds)
GROUP BY log_partition, g.grace_seconds
"""

SUMMARY_CHANGE_STREAM_SQL = """
SELECT transaction_id, txn_ts, category,
       make_timestamp((epoch_ms(txn_ts) // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((epoch_ms(txn_ts) // 60000) * 60000 + 60000) * 1000) AS window_end,
       COUNT(*) OVER w AS seq,
       CAST(SUM(quantity) OVER w AS BIGINT) AS total_quantity,
       CAST(SUM(price) OVER w AS DECIMAL(20,2)) AS total_revenue
FROM purchase_table
WINDOW w AS (PARTITION BY category, epoch_ms(txn_ts) // 60000 ORDER BY txn_ts, transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SUMMARY_CHANGES_FIRST_100_SQL = """
WITH head AS (SELECT * FROM purchase_table ORDER BY txn_ts, transaction_id LIMIT 100)
""" + SUMMARY_CHANGE_STREAM_SQL.replace("FROM purchase_table", "FROM head")

SENSOR_LATENESS_PROFILE_SQL = LATENESS_PROFILE_SQL.replace(
    "SELECT DISTINCT * FROM purchase_records", "SELECT DISTINCT log_partition, log_offset, record_ts FROM sensor_readings")
