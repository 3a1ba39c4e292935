"""The reports and feeds as complete jobs: they write their outputs, then return the rows.

The functions of the other modules compute rows; those here also publish them to logs, keep rejected
records in a quarantine folder and store positions.  Each takes the folder for its outputs as ``work``
(default: a fresh run folder below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import console, devices, generators, purchases, sales, sensors, telemetry
from tidepool.session import run_dir
from tidepool.sources import logs
from tidepool.sources.logs import read_table
from tidepool.sources.tables import MarkStore, from_micros


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new folder and read them from there, so that later steps do not compute them again."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def log_scan(spark: SparkSession, tables_dir: str, view_name: str = "sensor_readings_log") -> DataFrame:
    """The distinct sensor readings, also as a view for SQL."""
    return logs.log_scan(spark, tables_dir, view_name=view_name)


def log_dedup_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The copies report; ``<work>/<table>`` holds each log without its copies."""
    logs.write_deduplicated_logs(spark, tables_dir, work or run_dir(spark, "log-dedup"))
    return logs.log_dedup_report(spark, tables_dir)


def log_resume(spark: SparkSession, tables_dir: str, work: str | None = None, group_id: str = "alerts-app") -> DataFrame:
    """What a group reads next; its new commits are stored in ``<work>/offsets`` once the records are written.

    Run again with the same ``work``, it reads on from there.
    """
    work, topic = work or run_dir(spark, "log-resume"), "sensor_readings"
    offsets = logs.load_offsets(spark, f"{work}/offsets", read_table(spark, tables_dir, "reader_offsets"))
    records = stored(logs.log_resume(spark, tables_dir, group_id, topic, offsets), f"{work}/records/{uuid.uuid4().hex}")
    ends = logs.next_offsets(records.select(*logs.POSITION), topic)
    logs.store_offsets(spark, logs.with_commits(offsets, group_id, topic, ends), f"{work}/offsets")
    return records


def commit_offsets(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """New commits of every group, stored in ``<work>/offsets`` in place of the old ones."""
    work = work or run_dir(spark, "commit-offsets")
    logs.store_offsets(spark, logs.commit_offsets(spark, tables_dir), f"{work}/offsets")
    return logs.load_offsets(spark, f"{work}/offsets")


def decode_records(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The decoded temperature log; ``<work>/quarantine`` holds what could not be decoded, with the reason."""
    work = work or run_dir(spark, "decode-records")
    decoded = stored(telemetry.decoded_readings(spark, tables_dir), f"{work}/decoded")
    telemetry.quarantine_undecodable(decoded, f"{work}/quarantine")
    return decoded.select(*telemetry.DECODED_COLUMNS)


def contract_gate(spark: SparkSession, tables_dir: str, work: str | None = None, strict: bool = False) -> DataFrame:
    """Accepted and rejected records, each in a folder of their own; in strict mode a rejected one stops the job."""
    work = work or run_dir(spark, "contract-gate")
    gated = stored(telemetry.contract_gate(spark, tables_dir), f"{work}/gated")
    telemetry.write_gated(gated, f"{work}/accepted", f"{work}/rejected", strict)
    return gated


def _consumer(spark: SparkSession, tables_dir: str, work: str, group_id: str, version: int, columns: list[str]) -> DataFrame:
    telemetry.run_consumer(spark, tables_dir, group_id, version, f"{work}/records", f"{work}/offsets")
    return spark.read.parquet(f"{work}/records").select(*logs.POSITION, "record_key", *columns)


def telemetry_v1_consumer(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """All that a new group has read as version 1; run again with the same ``work``, it reads on from its commits."""
    return _consumer(spark, tables_dir, work or run_dir(spark, "telemetry-v1"), "v1-reader", 1, ["id", "temperature"])


def telemetry_v2_consumer(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """What the max-temp-app group has read as version 2 after its first commits."""
    return _consumer(spark, tables_dir, work or run_dir(spark, "telemetry-v2"), "max-temp-app", 2, ["id", "temperature", "humidity"])


def high_temperature_feed(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Hot readings; ``<work>/hot-log`` holds them re-encoded and ``<work>/metrics`` their number."""
    work = work or run_dir(spark, "high-temperature")
    seen = telemetry.publish_high_temperatures(spark, tables_dir, f"{work}/hot-log")
    spark.createDataFrame([(seen["passed"],)], "passed long").write.parquet(f"{work}/metrics")
    return telemetry.high_temperature_feed(spark, tables_dir)


def low_temperature_feed(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Cool updates, written to ``<work>/cool-log`` by device; undecodable records go to ``<work>/quarantine``."""
    work = work or run_dir(spark, "low-temperature")
    telemetry.quarantine_undecodable(telemetry.decoded_readings(spark, tables_dir), f"{work}/quarantine")
    return stored(telemetry.low_temperature_feed(spark, tables_dir), f"{work}/cool-log")


def cool_table_changelog(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """All changes of the table of cool devices, removals included; ``<work>/cool-table-log`` holds them by device."""
    work = work or run_dir(spark, "cool-table")
    changes = stored(telemetry.cool_table_changes(telemetry.decoded_readings(spark, tables_dir)), f"{work}/changes")
    telemetry.publish_cool_changes(changes, f"{work}/cool-table-log")
    return changes


def plain_text_log(spark: SparkSession, tables_dir: str, work: str | None = None, partitions: int = 3) -> DataFrame:
    """The temperature log as text, spread evenly over the partitions of ``<work>/text-log``."""
    work = work or run_dir(spark, "plain-text")
    log = telemetry.plain_text_records(telemetry.decoded_readings(spark, tables_dir), partitions, f"{work}/readings")
    log.write.partitionBy("out_partition").parquet(f"{work}/text-log")
    return spark.read.parquet(f"{work}/text-log").select(*log.columns)


def max_temperature_per_minute(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Maxima per device and minute, published to ``<work>/max-log`` as text."""
    work = work or run_dir(spark, "max-temperature")
    maxima = stored(telemetry.max_temperature_per_minute(spark, tables_dir), f"{work}/maxima")
    telemetry.publish_maxima(maxima, f"{work}/max-log")
    return maxima


def device_snapshot(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The current device table, written to ``<work>/devices`` by key."""
    work = work or run_dir(spark, "device-snapshot")
    devices.write_snapshot(devices.device_snapshot(spark, tables_dir), f"{work}/devices")
    return spark.read.parquet(f"{work}/devices")


def critical_temperature_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Device-threshold alerts, published to ``<work>/alert-log`` by device."""
    work = work or run_dir(spark, "critical-temperature")
    alerts = stored(devices.critical_temperature_alerts(spark, tables_dir), f"{work}/alerts")
    devices.publish_alerts(alerts, f"{work}/alert-log")
    return alerts


def sensor_alert_documents(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Sensor alerts, published to ``<work>/alert-log`` and kept as JSON documents in ``<work>/documents``."""
    work = work or run_dir(spark, "sensor-alerts")
    alerts = stored(sensors.sensor_alert_documents(spark, tables_dir), f"{work}/alerts")
    sensors.write_alert_log(alerts, f"{work}/alert-log")
    sensors.write_documents(alerts, f"{work}/documents")
    return alerts


def encode_sensor_readings(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Encoded readings; ``<work>/skipped`` holds the number of those with a null field."""
    work = work or run_dir(spark, "encode-readings")
    spark.createDataFrame([(sensors.skipped_for_nulls(spark, tables_dir),)], "skipped long").write.parquet(f"{work}/skipped")
    return sensors.encode_sensor_readings(spark, tables_dir)


def keyed_text_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Console lines as keyed records, written to ``<work>/log`` in line order, from where ``console.replay_log`` reads them."""
    work = work or run_dir(spark, "keyed-lines")
    records = stored(console.keyed_text_ingest(spark, tables_dir), f"{work}/records")
    console.write_keyed_log(records, f"{work}/log")
    return records


def category_sales_per_minute(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Sales per category and minute, published to ``<work>/summary-log`` by category."""
    work = work or run_dir(spark, "category-sales")
    summary = stored(sales.category_sales_per_minute(spark, tables_dir), f"{work}/summary")
    sales.publish_sales_summary(summary, f"{work}/summary-log")
    return summary


def sales_summary_corrections(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Windows whose published sales miss late purchases; their complete totals go to ``<work>/summary-log`` by category."""
    work = work or run_dir(spark, "sales-corrections")
    corrections = stored(sales.summary_corrections(read_table(spark, tables_dir, "purchase_records")), f"{work}/corrections")
    sales.publish_sales_summary(corrections, f"{work}/summary-log")
    return corrections


def category_summary_per_minute(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The purchase table's summary, kept as a table with one row per category and window in ``<work>/summary``."""
    return stored(sales.category_summary_per_minute(spark, tables_dir), f"{work or run_dir(spark, 'category-summary')}/summary")


def table_append_audit(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The audit of raw purchase messages; rejected ones go to ``<work>/quarantine`` with their status."""
    work = work or run_dir(spark, "purchase-audit")
    audited = stored(purchases.audit(read_table(spark, tables_dir, "purchase_records")), f"{work}/audited")
    purchases.quarantine(audited, f"{work}/quarantine")
    return audited.select("log_partition", "log_offset", "transaction_id", "status")


def purchase_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The whole load: quarantine, table, poll and publish; returns all published rows.

    The poll runs as of five minutes from now, when the rows just loaded are old enough.
    """
    work = work or run_dir(spark, "purchase-ingest")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(minutes=5)
    purchases.run_ingest(spark, tables_dir, work, now)
    return spark.read.parquet(f"{work}/sales-transactions")


def table_increment(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Rows newer than the mark; the new mark is stored in ``<work>/marks`` once they are written, and the next run starts there."""
    work = work or run_dir(spark, "table-increment")
    marks = MarkStore(spark, f"{work}/marks")
    step, mark = marks.load(purchases.INCREMENT_MARK)
    rows = stored(purchases.table_increment(spark, tables_dir, mark), f"{work}/rows/{uuid.uuid4().hex}")
    newest = rows.agg(F.max(F.unix_micros("new_mark"))).first()[0]
    if newest is not None:
        marks.store(step + 1, from_micros(newest))
    return rows


def log_partition(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The purchase table as a keyed log, written to ``<work>/log`` by partition."""
    work = work or run_dir(spark, "log-partition")
    log = stored(purchases.log_partition(spark, tables_dir), f"{work}/rows")
    purchases.write_partitioned_log(log, f"{work}/log")
    return log


def log_write(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Purchase rows as log records, appended to ``<work>/log``."""
    work = work or run_dir(spark, "log-write")
    records = stored(purchases.log_write(spark, tables_dir), f"{work}/records")
    logs.append_log(records, f"{work}/log")
    return records


def generate_devices(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Generated devices, written to ``<work>/changelog`` by id."""
    made = generators.generate_devices(spark, tables_dir)
    generators.write_device_changelog(made, f"{work or run_dir(spark, 'generated-devices')}/changelog")
    return made
