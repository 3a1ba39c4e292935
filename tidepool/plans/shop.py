"""The shop's sales flow: raw purchase messages into the sales table, on to the published log, and summed up per minute.

Each step stores how far it has come together with what it writes, so it can stop anywhere and run again: no
row is lost, and none is published or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.lateness import with_stream_time
from tidepool.plans.purchases import PAYLOAD, cents, publish_rows
from tidepool.plans.sales import summary_per_minute
from tidepool.session import run_dir
from tidepool.sources.keyed import CommittedLog, KeyedTable
from tidepool.sources.logs import read_table

SALES = "transaction_id string, product_id string, category string, quantity int, price decimal(10,2), txn_ts timestamp"
PUBLISHED = ("transaction_id string, record_key string, topic string, product_id string, category string, quantity int, price double, "
             "timestamp long")
REJECTED = "log_partition int, log_offset long, record_ts timestamp, transaction_id string, product_id string, category string, quantity int, price float, status string"
SUMMARY = "category string, window_start timestamp, window_end timestamp, total_quantity long, total_revenue decimal(20,2)"
DELAY = dt.timedelta(seconds=5)


def inserted(records: DataFrame) -> DataFrame:
    """Distinct messages with ``txn_ts``, when the table takes them, and ``status``: the first constraint they break, else ADMITTED.

    The table's clock is the highest record time that a log partition has shown so far, in whole seconds.  Of admissible messages
    with the same transaction id and second, that with the lowest offset enters the table.
    """
    timed = with_stream_time(records).withColumn("txn_ts", F.date_trunc("second", F.greatest("record_ts", "stream_time")))
    missing = F.greatest(*[F.col(c).isNull() for c in PAYLOAD])
    too_long = (F.length("transaction_id") > 50) | (F.length("product_id") > 50) | (F.length("category") > 100)
    broken = F.when(missing, "NULL_FIELD").when(too_long, "TOO_LONG").when(cents(F.col("price")).isNull(), "BAD_PRICE")
    staged = timed.withColumn("broken", broken).withColumn("place", F.struct("log_offset", "log_partition"))
    first = staged.where("broken is null").groupBy("transaction_id", "txn_ts").agg(F.min("place").alias("first"))
    status = F.coalesce("broken", F.when(F.col("place") == F.col("first"), "ADMITTED").otherwise("KEY_CLASH"))
    return staged.join(first, ["transaction_id", "txn_ts"], "left").withColumn("status", status).drop("broken", "place", "first", "stream_time")


class SalesFlow:
    """The flow's tables below ``work``: ``sales``, ``quarantine``, the log ``published`` and ``summary``."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.sales = CommittedLog(spark, f"{work}/sales", SALES)
        self.quarantine = CommittedLog(spark, f"{work}/quarantine", REJECTED)
        self.published = CommittedLog(spark, f"{work}/published", PUBLISHED)
        self.summary = KeyedTable(spark, f"{work}/summary", SUMMARY, ["category", "window_start"])

    def load(self, records: DataFrame) -> None:
        """Append the messages that earlier loads have not seen; rejected ones go to the quarantine."""
        judged = inserted(records).persist()
        position = ["log_partition", "log_offset"]
        rejected = judged.where("status != 'ADMITTED'").join(self.quarantine.read().select(*position), position, "left_anti")
        rows = judged.where("status = 'ADMITTED'").withColumn("price", cents(F.col("price")))
        rows = rows.join(self.sales.read().select("transaction_id", "txn_ts"), ["transaction_id", "txn_ts"], "left_anti")
        for log, new in ((self.quarantine, rejected), (self.sales, rows)):
            if not new.isEmpty():
                log.append(new.select(*log.columns), {})
        judged.unpersist()

    def poll(self, now: dt.datetime | None = None) -> None:
        """Publish the rows that are newer than the mark and at least 5 s old; the new mark counts from when they do.

        Rows that a later load has put in below the mark are published too.  Without ``now`` the table has come to rest, and all its rows are old enough.
        """
        before = self.published.progress()
        mark, seen, segments = before.get("mark_us"), before.get("segments", 0), self.sales.segments()
        at = F.unix_micros("txn_ts")
        old_enough = F.lit(True) if now is None else at <= int((now - DELAY - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        newer = self.sales.read().where(old_enough)
        if mark is not None:
            newer = newer.where(at > mark).unionByName(self.sales.read(seen).where(at <= mark))
        newest = newer.agg(F.max(at)).first()[0]
        if newest is not None:
            self.published.append(publish_rows(newer), {"mark_us": max(newest, mark or newest), "segments": segments})

    def sum_up(self) -> None:
        """Add the segments published since the last time to the summary of their categories and minutes."""
        seen, segments = self.summary.progress().get("segments", 0), self.published.segments()
        if segments > seen:
            price = F.col("price").cast("decimal(10,2)")  # published as a double, which gives back the exact cents
            new = self.published.read(seen).select("category", "quantity", price.alias("price"), F.timestamp_millis("timestamp").alias("txn_ts"))
            self.summary.upsert(summary_per_minute(new), {"segments": segments}, add=["total_quantity", "total_revenue"])


def sales_messages_to_summary(spark: SparkSession, tables_dir: str, work: str | None = None, records: DataFrame | None = None) -> DataFrame:
    """Total quantity and revenue per category and minute of all purchase messages that the sales table takes.

    Run again with the same ``work``, it adds only what is new in ``records`` (default: the landed messages).
    """
    flow = SalesFlow(spark, work or run_dir(spark, "sales-flow"))
    flow.load(records if records is not None else read_table(spark, tables_dir, "purchase_records"))
    flow.poll()
    flow.sum_up()
    return flow.summary.read()


SALES_MESSAGES_TO_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_records),
t AS (SELECT *, date_trunc('second', max(record_ts) OVER (PARTITION BY log_partition ORDER BY log_offset)) AS txn_ts FROM d),
ok AS (SELECT *, CAST(floor(CAST(CAST(price AS DOUBLE) AS DECIMAL(38,18)) * 100 + 0.5) / 100 AS DECIMAL(10,2)) AS cents,
              row_number() OVER (PARTITION BY transaction_id, txn_ts ORDER BY log_offset, log_partition) AS place
       FROM t
       WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
         AND length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
         AND NOT isnan(price) AND NOT isinf(price) AND abs(price) < 99999999.995)
SELECT category, date_trunc('minute', txn_ts) AS window_start, date_trunc('minute', txn_ts) + INTERVAL 1 MINUTE AS window_end,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(cents) AS DECIMAL(20,2)) AS total_revenue
FROM ok WHERE place = 1
GROUP BY ALL
"""
