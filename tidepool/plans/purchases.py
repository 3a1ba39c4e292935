"""Purchases: raw messages into the relational table, polls, and log writes.

Raw purchase messages are admitted to the purchase table under its
constraints (no nulls, length limits, a price that fits ``decimal(10,2)``,
unique ``(transaction_id, insert time)``).  The table is read back
incrementally by its timestamp and published keyed by category, and its rows
can be laid out as a partitioned log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.murmur2 import key_partition
from tidepool.operators.transforms import fit_numeric
from tidepool.operators.windows import number_rows
from tidepool.session import path_exists, run_dir
from tidepool.sources.logs import distinct_records, read_table
from tidepool.sources.tables import MarkStore, from_micros, increment, utc
from tidepool.streaming.versions import BatchOutput

PAYLOAD = ["transaction_id", "product_id", "category", "quantity", "price"]
ARRIVAL = ["record_ts", "log_partition", "log_offset"]
UTC_DAY = dt.datetime(2026, 3, 2, 6, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)


def cents(price: Column) -> Column:
    """Price rounded half-up to cents, null when it does not fit decimal(10,2)."""
    return F.when(~F.isnan(price), price.try_cast("decimal(10,2)"))


def audit(records: DataFrame) -> DataFrame:
    """Status of each distinct purchase message: the first constraint it breaks.

    NULL_FIELD, TOO_LONG, BAD_PRICE, KEY_CLASH (an earlier admitted message has
    the same transaction id, in arrival order) or ADMITTED.  The earliest
    admissible message per id comes from a partially aggregated minimum,
    joined back by id, so a hot id never gathers in one task.
    """
    rows = distinct_records(records)
    any_null = F.lit(False)
    for c in PAYLOAD:
        any_null = any_null | F.col(c).isNull()
    too_long = ((F.length("transaction_id") > 50) | (F.length("product_id") > 50) | (F.length("category") > 100))
    bad_price = cents(F.col("price")).isNull()
    staged = rows.withColumn("_pre", F.when(any_null, "NULL_FIELD").when(too_long, "TOO_LONG")
                             .when(bad_price, "BAD_PRICE")).withColumn("_arrival", F.struct(*ARRIVAL))
    first = (staged.where(F.col("_pre").isNull()).groupBy("transaction_id")
             .agg(F.min("_arrival").alias("_first")))
    joined = staged.join(first, "transaction_id", "left")
    status = F.coalesce(F.col("_pre"), F.when(F.col("_arrival") == F.col("_first"), "ADMITTED").otherwise("KEY_CLASH"))
    return joined.withColumn("status", status).drop("_pre", "_arrival", "_first")


def table_append_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw purchase message with ADMITTED or the constraint it breaks."""
    return audit(read_table(spark, tables_dir, "purchase_records")).select(
        "log_partition", "log_offset", "transaction_id", "status")


def purchase_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase messages per log partition and audit status, admitted ones included."""
    return table_append_audit(spark, tables_dir).groupBy("log_partition", "status").agg(F.count("*").alias("records"))


def purchase_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted purchase messages against the purchase table, one row per transaction id.

    MATCHED if a table row equals the message, DIFFERENT if rows exist but none does, MISSING
    without a table row and UNKNOWN without a message.
    """
    fields = ["product_id", "category", "quantity", "price"]
    sales = read_table(spark, tables_dir, "purchase_table").groupBy("transaction_id", *fields).agg(F.count("*").alias("n"))
    messages = table_rows(audit(read_table(spark, tables_dir, "purchase_records")), F.lit(None)).select(
        "transaction_id", *fields, F.lit(0).cast("long").alias("n"))
    # Equal rows of the two sides fall into one group here, which holds both a message and table rows.
    versions = (sales.withColumn("message", F.lit(0)).unionByName(messages.withColumn("message", F.lit(1)))
                .groupBy("transaction_id", *fields).agg(F.sum("n").alias("n"), F.max("message").alias("message")))
    sides = versions.groupBy("transaction_id").agg(
        F.sum("n").alias("table_rows"), F.max("message").alias("message"), F.max((F.col("message") == 1) & (F.col("n") > 0)).alias("equal"))
    status = (F.when(F.col("message") == 0, "UNKNOWN").when(F.col("table_rows") == 0, "MISSING").when(F.col("equal"), "MATCHED").otherwise("DIFFERENT"))
    return sides.select("transaction_id", status.alias("status"), "table_rows")


def quarantine(audited: DataFrame, out_dir: str) -> None:
    """Write rejected messages with their status."""
    audited.where(F.col("status") != "ADMITTED").write.mode("append").parquet(out_dir)


def table_rows(audited: DataFrame, insert_ts: Column) -> DataFrame:
    """Admitted messages as rows of the purchase table, stamped with the insert time."""
    return audited.where(F.col("status") == "ADMITTED").select(
        "transaction_id", "product_id", "category", "quantity",
        cents(F.col("price")).alias("price"), insert_ts.alias("txn_ts"))


# Source-connector transforms: the key becomes the category, the topic is
# renamed when the whole prefixed table name matches the pattern.
TOPIC_PREFIX = "mysql-"
ROUTE_REGEX = "mysql-sales_transactions"
ROUTE_REPLACEMENT = "sales-transactions"


def value_to_key(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.withColumn("record_key", F.struct(*fields))


def extract_key_field(df: DataFrame, field: str) -> DataFrame:
    return df.withColumn("record_key", F.col("record_key").getField(field).cast("string"))


def route_topic(df: DataFrame, table: str, prefix: str = TOPIC_PREFIX, regex: str = ROUTE_REGEX,
                replacement: str = ROUTE_REPLACEMENT) -> DataFrame:
    topic = F.concat(F.lit(prefix), F.lit(table))
    return df.withColumn("topic", F.regexp_replace(topic, f"^(?:{regex})$", replacement))


def publish_rows(rows: DataFrame, table: str = "sales_transactions") -> DataFrame:
    """Polled table rows as published records: keyed by category, routed topic."""
    chained = (rows.transform(lambda d: value_to_key(d, ["category"]))
               .transform(lambda d: extract_key_field(d, "category"))
               .transform(lambda d: route_topic(d, table)).transform(fit_numeric))
    return chained.select("transaction_id", "record_key", "topic", "product_id", "category", "quantity",
                          "price", F.unix_millis("txn_ts").alias("timestamp"))


def purchase_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept purchase messages as the poll publishes them, inserted now in one batch."""
    audited = audit(read_table(spark, tables_dir, "purchase_records"))
    return publish_rows(table_rows(audited, F.current_timestamp()))


def run_ingest(spark: SparkSession, tables_dir: str, work: str, now: dt.datetime | None = None) -> dict:
    """The whole load: quarantine, append, poll behind a stored mark, publish.

    ``now`` is the poll's clock (default: the wall clock); the mark is stored
    only after the published rows are written, so a failed publish is
    re-polled rather than lost.
    """
    audited = audit(read_table(spark, tables_dir, "purchase_records")).cache()
    quarantine(audited, f"{work}/quarantine")
    insert = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    new, target = table_rows(audited, F.lit(insert)), f"{work}/sales_transactions"
    if path_exists(spark, target):  # messages that an earlier run has loaded stay as they are
        new = new.join(spark.read.parquet(target).select("transaction_id"), "transaction_id", "left_anti").select(*new.columns)
    new.write.mode("append").parquet(target)
    audited.unpersist()
    marks = MarkStore(spark, f"{work}/marks")
    step, mark = marks.load(EPOCH)
    clock = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    polled = increment(spark.read.parquet(f"{work}/sales_transactions"), "txn_ts", mark, clock)
    publish_rows(polled).write.mode("append").parquet(f"{work}/sales-transactions")
    newest_ms = spark.read.parquet(f"{work}/sales-transactions").agg(F.max("timestamp")).first()[0]
    new_mark = from_micros(newest_ms * 1000) if newest_ms is not None else None
    if new_mark is not None and new_mark > mark:
        marks.store(step + 1, new_mark)
    return {"mark": new_mark or mark}


INCREMENT_MARK = dt.datetime(2026, 3, 2, 7, 0, 0)
INCREMENT_NOW = dt.datetime(2026, 3, 2, 9, 0, 0)


def table_increment(spark: SparkSession, tables_dir: str, mark: dt.datetime = INCREMENT_MARK,
                    now: dt.datetime = INCREMENT_NOW, delay: dt.timedelta = dt.timedelta(seconds=5)) -> DataFrame:
    """Rows newer than ``mark`` and at least ``delay`` older than ``now``, with the new mark.

    The new mark is one aggregate over the pushed-down range (a single
    high-water mark reaches the driver).
    """
    rows = increment(read_table(spark, tables_dir, "purchase_table"), "txn_ts", mark, now, delay)
    newest = rows.agg(F.max(F.unix_micros("txn_ts"))).first()[0]
    new_mark = F.timestamp_micros(F.lit(newest)) if newest is not None else F.lit(utc(mark))
    return rows.withColumn("new_mark", new_mark.cast("timestamp"))


class PollJob:
    """Hourly incremental poll of a table, resumable from its stored mark."""

    def __init__(self, spark: SparkSession, tables_dir: str, work: str, delay=dt.timedelta(seconds=5)):
        self.spark = spark
        self.tables_dir = tables_dir
        self.work = work
        self.delay = delay
        self.marks = MarkStore(spark, f"{work}/marks")
        self.output = BatchOutput(spark, f"{work}/polls")

    def poll(self, poll_no: int, now: dt.datetime) -> None:
        """Write the rows of one poll, then store the new mark.

        The newest written time is observed during the write itself, so the
        mark costs no second pass over the rows.
        """
        from pyspark.sql import Observation

        _, mark = self.marks.load(EPOCH)
        rows = increment(read_table(self.spark, self.tables_dir, "purchase_table"), "txn_ts", mark, now, self.delay)
        seen = Observation(f"poll-{poll_no}")
        self.output.write(poll_no, rows.select("transaction_id", "txn_ts", F.lit(poll_no).alias("poll_no"))
                          .observe(seen, F.max(F.unix_micros("txn_ts")).alias("newest")))
        newest = seen.get["newest"]
        newest = from_micros(newest) if newest is not None else None
        self.marks.store(poll_no, newest if newest is not None and newest > mark else mark)

    def returned(self) -> DataFrame:
        return self.output.read("transaction_id string, txn_ts timestamp, poll_no int")


def purchase_poll_series(spark: SparkSession, tables_dir: str, polls: int = 8, stop_after: int = 3) -> DataFrame:
    """Eight hourly polls over the day with a stop and restart after the third."""
    work = run_dir(spark, "purchase-polls")
    first = PollJob(spark, tables_dir, work)
    for k in range(1, stop_after + 1):
        first.poll(k, UTC_DAY + dt.timedelta(hours=k))
    restarted = PollJob(spark, tables_dir, work)
    for k in range(stop_after + 1, polls + 1):
        restarted.poll(k, UTC_DAY + dt.timedelta(hours=k))
    return restarted.returned()


def as_log(table: DataFrame, partitions: int, order: list[str], key: str = "transaction_id") -> DataFrame:
    """Lay rows out as a keyed log: partition by key hash, offsets in ``order``.

    Offsets come from a chunked running count (chunk = the row's minute), so
    no log partition is numbered in a single task.
    """
    keyed = table.withColumn("log_partition", key_partition(F.col(key), partitions))
    return number_rows(keyed, ["log_partition"], order, F.floor(F.unix_seconds(order[0]) / 60), name="log_offset")


def log_partition(spark: SparkSession, tables_dir: str, partitions: int = 6) -> DataFrame:
    """The purchase table as a six-partition keyed log with offsets."""
    log = as_log(read_table(spark, tables_dir, "purchase_table"), partitions, ["txn_ts", "transaction_id"])
    return log.select("transaction_id", "txn_ts", "log_partition", "log_offset")


def write_partitioned_log(log: DataFrame, out_dir: str) -> None:
    log.write.mode("append").partitionBy("log_partition").parquet(out_dir)


def log_records(table: DataFrame, client: str = "purchase-writer", partitions: int = 6) -> DataFrame:
    """Purchase rows as log records: key, JSON value, client header, time and position."""
    value = F.to_json(F.struct("transaction_id", "product_id", "category", "quantity", "price",
                               F.unix_millis("txn_ts").alias("txn_ts")))
    header = F.array(F.struct(F.lit("client").alias("key"), F.encode(F.lit(client), "UTF-8").alias("value")))
    log = as_log(table, partitions, ["txn_ts", "transaction_id"])
    return log.select(F.col("transaction_id").alias("record_key"), F.col("txn_ts").alias("record_ts"),
                      value.alias("value"), header.alias("headers"), "log_partition", "log_offset")


def log_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase table rows published as keyed log records with a client header."""
    return log_records(read_table(spark, tables_dir, "purchase_table"))


def append_log(records: DataFrame, out_dir: str) -> None:
    """Append log records to an output log folder, one subfolder per partition."""
    records.write.mode("append").partitionBy("log_partition").parquet(out_dir)


TABLE_INCREMENT_SQL = """
WITH r AS (SELECT * FROM purchase_table
           WHERE txn_ts > TIMESTAMPTZ '2026-03-02 07:00:00+00' AND txn_ts < TIMESTAMPTZ '2026-03-02 08:59:55+00')
SELECT r.*, coalesce((SELECT max(txn_ts) FROM r), TIMESTAMPTZ '2026-03-02 07:00:00+00') AS new_mark FROM r
"""

TABLE_APPEND_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_records),
s AS (SELECT *, CASE
        WHEN transaction_id IS NULL OR product_id IS NULL OR category IS NULL OR quantity IS NULL OR price IS NULL
          THEN 'NULL_FIELD'
        WHEN length(transaction_id) > 50 OR length(product_id) > 50 OR length(category) > 100 THEN 'TOO_LONG'
        WHEN isnan(price) OR isinf(price) OR abs(round(CAST(price AS DOUBLE), 2)) >= 100000000 THEN 'BAD_PRICE'
      END AS pre FROM d),
f AS (SELECT *, row_number() OVER (PARTITION BY transaction_id, pre IS NULL
                                   ORDER BY record_ts, log_partition, log_offset) AS rn FROM s)
SELECT log_partition, log_offset, transaction_id,
       coalesce(pre, CASE WHEN rn = 1 THEN 'ADMITTED' ELSE 'KEY_CLASH' END) AS status
FROM f
"""
