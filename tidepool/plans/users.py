"""User registrations: sink tables, timestamp conversion and the newest users.

Registrations land as a log with ``registertime`` in epoch milliseconds.  The
``users`` table keeps it as a number; ``users_v2`` (its name made from the
``${topic}_v2`` template) gets it converted to a timestamp.  Tables are
created from the record schema and only ever gain columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.codec import timestamp_from_millis, timestamp_problem
from tidepool.session import run_dir
from tidepool.sources.logs import distinct_records, read_table
from tidepool.sources.tables import SinkTable

USER_FIELDS = ["registertime", "userid", "regionid", "gender"]


def table_name(template: str, topic: str) -> str:
    """Expand a ``${topic}`` table-name template."""
    return template.replace("${topic}", topic)


def convert_timestamp(df: DataFrame, field: str) -> DataFrame:
    """Epoch milliseconds to a timestamp, keeping the fraction; null stays null."""
    return df.withColumn(field, timestamp_from_millis(F.col(field)))


def unconverted(df: DataFrame, field: str) -> DataFrame:
    """``reason`` and number of ``records`` whose number of milliseconds no timestamp can hold."""
    problem = timestamp_problem(F.col(field)).alias("reason")
    return df.select(problem).where("reason is not null").groupBy("reason").agg(F.count("*").alias("records"))


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, "user_signups")).select(*USER_FIELDS)


def sync_user_tables(spark: SparkSession, records: DataFrame, root: str, topic: str = "users",
                     template: str = "${topic}_v2") -> dict[str, SinkTable]:
    """Append records to ``users`` (as is) and ``users_v2`` (timestamp), creating them."""
    plain = SinkTable(spark, root, topic)
    converted = SinkTable(spark, root, table_name(template, topic))
    plain.append(records)
    converted.append(convert_timestamp(records, "registertime"))
    return {"users": plain, "users_v2": converted}


def user_tables_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sink the registration log into both tables and return ``users_v2``."""
    tables = sync_user_tables(spark, user_records(spark, tables_dir), run_dir(spark, "user-tables"))
    return tables["users_v2"].read().select(*USER_FIELDS)


def table_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table from the record schema, then evolve it as records gain a field.

    The registration log is sunk in log order in two steps: records up to the
    middle of the log's time range carry the original fields; later records
    also carry ``registered_at`` (the converted time), as a producer upgraded
    midway would send them.  The table gains the column; existing columns keep
    their types; earlier rows read the new column as null.
    """
    log = distinct_records(read_table(spark, tables_dir, "user_signups"))
    bounds = log.agg(F.min(F.unix_micros("record_ts")).alias("lo"), F.max(F.unix_micros("record_ts")).alias("hi")).first()
    middle = F.timestamp_micros(F.lit((bounds.lo + bounds.hi) // 2)) if bounds.lo is not None else None
    table = SinkTable(spark, run_dir(spark, "table-evolve"), "users")
    early = log.where(F.col("record_ts") <= middle) if middle is not None else log
    table.append(early.select("log_partition", "log_offset", *USER_FIELDS))
    if middle is not None:
        late = log.where(F.col("record_ts") > middle)
        table.append(late.select("log_partition", "log_offset", *USER_FIELDS,
                                 timestamp_from_millis(F.col("registertime")).alias("registered_at")))
    return table.read()


def newest(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent registrations, ties by userid then log position.

    Copies are identical rows, so the top-``k`` raw rows hold at least ``n``
    distinct records once ``k`` covers the copies among them; ``k`` doubles
    until it does.  Each try is a top-k scan (no shuffle of the log).
    """
    usable = records.where(F.col("registertime").isNotNull())
    order = [F.col("registertime").desc(), F.col("userid").asc_nulls_first(),
             F.col("log_partition").asc(), F.col("log_offset").asc()]
    k = 2 * n
    while True:
        top = usable.orderBy(*order).limit(k)
        counts = top.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("log_partition", "log_offset").alias("records")).first()
        if counts.records >= n or counts.rows < k:
            break
        k *= 2
    best = top.dropDuplicates(["log_partition", "log_offset"]).orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "registertime", timestamp_from_millis(F.col("registertime")).alias("registered_at"),
                         "userid", "regionid", "gender")


def latest_registrations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most recently registered users, with the time as a timestamp."""
    return newest(read_table(spark, tables_dir, "user_signups"), n)


USER_TABLES_SYNC_SQL = """
SELECT make_timestamp(registertime * 1000) AS registertime, userid, regionid, gender
FROM (SELECT DISTINCT * FROM user_signups)
"""

LATEST_REGISTRATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY registertime DESC, userid NULLS FIRST, log_partition, log_offset) AS INTEGER)
         AS rank,
       registertime, make_timestamp(registertime * 1000) AS registered_at, userid, regionid, gender
FROM (SELECT DISTINCT * FROM user_signups WHERE registertime IS NOT NULL)
ORDER BY registertime DESC, userid NULLS FIRST, log_partition, log_offset
LIMIT 10
"""
