"""Long-lived consumers of the temperature log: scheduled runs, and its rewrite in the newest schema."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.codec import ERROR_BAD_MAGIC, decode_tagged, encode_tagged
from tidepool.operators.lateness import with_stream_time
from tidepool.plans.telemetry import POSITION, as_version, decode_log, registry
from tidepool.session import list_children, run_dir
from tidepool.sources.lines import json_object
from tidepool.sources.logs import group_offsets, load_offsets, next_offsets, read_table, resume_after, store_offsets, with_commits
from tidepool.sources.tables import utc
from tidepool.streaming.versions import BatchOutput

TOPIC = "temperature_log"
FIRST_HOUR = dt.datetime(2026, 3, 2, 6, 0, 0)
DELIVERED = "log_partition int, log_offset long, run_no int, record_key string, id int, temperature int, humidity int"


def telemetry_consumer_runs(spark: SparkSession, tables_dir: str, group_id: str = "max-temp-app", start: dt.datetime = FIRST_HOUR,
                            work: str | None = None) -> DataFrame:
    """What a group reads in hourly runs after ``start``, each from the commits of the one before.

    A record is in the log once its partition's record time has passed it, so a run sees the records
    whose highest record time so far is before the run's start.  Runs without new records are skipped.
    Each run's rows are written to ``<work>/runs`` before its commits to ``<work>/offsets``; undecodable
    records are skipped and their number kept in ``<work>/skipped``.  Called again with the same ``work``,
    the runs go on from the last commits; the result has the rows of all runs.
    """
    work = work or run_dir(spark, "consumer-runs")
    reg, first = registry(spark, tables_dir), read_table(spark, tables_dir, "reader_offsets")
    arrived = F.greatest("record_ts", "stream_time")
    hours = F.floor((F.unix_millis(arrived) - int(utc(start).timestamp() * 1000)) / 3_600_000) + 1
    timed = with_stream_time(read_table(spark, tables_dir, TOPIC)).withColumn("run_no", F.greatest(hours, F.lit(1)).cast("int"))
    path = f"{work}/arrivals/{uuid.uuid4().hex}"
    timed.write.partitionBy("run_no").parquet(path)
    log = spark.read.parquet(path)
    delivered, skipped = BatchOutput(spark, f"{work}/runs"), BatchOutput(spark, f"{work}/skipped")
    offsets = load_offsets(spark, f"{work}/offsets", first)
    open_runs = resume_after(log.select(*POSITION, "run_no"), group_offsets(offsets, group_id, TOPIC)).select("run_no").distinct()
    for run_no in sorted(r.run_no for r in open_runs.collect()):  # one per hour that the new records span
        arrived = log.where(F.col("run_no") == run_no)
        new = decode_tagged(resume_after(arrived, group_offsets(offsets, group_id, TOPIC)), reg)
        rows = as_version(new, reg, 2).select(*POSITION, F.lit(run_no).alias("run_no"), "record_key", "id", "temperature", "humidity")
        # A run that stopped before its commits is written anew under the same number and counts once.
        number = len(list_children(spark, f"{work}/offsets"))
        delivered.write(number, rows)
        skipped.write(number, new.where("error is not null").groupBy("error").agg(F.count("*").alias("records")))
        store_offsets(spark, with_commits(offsets, group_id, TOPIC, next_offsets(arrived.select(*POSITION), TOPIC)), f"{work}/offsets")
        offsets = load_offsets(spark, f"{work}/offsets")
    return delivered.read(DELIVERED)


def telemetry_log_upgrade(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The temperature log rewritten in the newest registered schema, in ``<work>/log``.

    Decodable records of any version and readings sent as plain JSON are encoded anew; tombstones stay.
    The others go to ``<work>/quarantine`` with their reason and original value.
    """
    work = work or run_dir(spark, "log-upgrade")
    reg = registry(spark, tables_dir)
    schema_id, (_, schema) = max(reg.versions.items(), key=lambda item: item[1][0])
    text = F.try_validate_utf8(F.col("value").cast("string"))
    sent = F.when(F.col("error") == ERROR_BAD_MAGIC, json_object(text, "id INT, temperature INT, humidity INT, read_at LONG"))
    decode_log(read_table(spark, tables_dir, TOPIC), reg).withColumn("sent", sent).write.parquet(f"{work}/decoded")
    decoded = spark.read.parquet(f"{work}/decoded")
    saved = F.col("sent.id").isNotNull() & F.col("sent.temperature").isNotNull()
    read_at = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("read_at"))
    fields = {name: F.coalesce(F.when(saved, F.col(f"sent.{name}")), read_at if name == "read_at" else F.col(name)) for name in ("id", "temperature", "humidity", "read_at")}
    envelope = [*POSITION, "record_ts", "record_key"]
    usable = decoded.where(F.col("error").isNull() | saved)
    encoded = usable.select(*envelope, encode_tagged(usable, schema, schema_id, fields).alias("value"), "headers")
    removed = decoded.where("error = 'TOMBSTONE'").select(*envelope, "value", "headers")
    encoded.unionByName(removed).write.parquet(f"{work}/log")
    left_out = F.col("error").isNotNull() & (F.col("error") != "TOMBSTONE") & ~F.coalesce(saved, F.lit(False))
    decoded.where(left_out).select(*envelope, F.col("error").alias("reason"), "value").write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/log").select(*envelope, "value", "headers")
