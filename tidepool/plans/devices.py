"""Device master data and readings graded against it.

The device changelog is a compacted topic: the last record per key is the
device's row and a null device struct deletes it.  Readings are enriched with
the current row, or graded against the row that was in force when they were
taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changelog import table_snapshot
from tidepool.operators.joins import DEFAULT_BUCKET_MS, asof_join, grade_excess, lookup_join, validity_intervals
from tidepool.operators.windows import running_totals, tumbling_aggregate
from tidepool.plans.sensors import sensor_alerts_at_record_time
from tidepool.plans.telemetry import decoded_readings
from tidepool.sources.logs import distinct_records, read_table

DEVICE_FIELDS = ["id", "serial", "firmware", "model", "temperature_threshold", "latitude", "longitude"]
SNAPSHOT_COLUMNS = ["record_key", "log_partition", "log_offset", "record_ts", *DEVICE_FIELDS]
ALERT_COLUMNS = ["log_partition", "log_offset", "record_key", "id", "temperature", "temperature_threshold",
                 "excess", "alert_level", "alert_timestamp"]


def snapshot(changelog: DataFrame) -> DataFrame:
    """Current device table: last record per key by log position, deletes applied."""
    latest = table_snapshot(distinct_records(changelog), "record_key", "device", ["log_offset", "log_partition"])
    return latest.select("record_key", "log_partition", "log_offset", "record_ts",
                         *[F.col(f"device.{c}").alias(c) for c in DEVICE_FIELDS])


def device_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the device changelog into the current device table."""
    return snapshot(read_table(spark, tables_dir, "device_changelog"))


def write_snapshot(table: DataFrame, out_dir: str) -> None:
    """Write the device table, clustered by key, into a new folder."""
    table.repartition("record_key").write.mode("errorifexists").parquet(out_dir)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded keyed readings: distinct, decodable, non-null key."""
    decoded = decoded_readings(spark, tables_dir)
    return decoded.where(F.col("error").isNull() & F.col("record_key").isNotNull())


def device_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its device's current serial, model, firmware and threshold."""
    devices = device_snapshot(spark, tables_dir).select(
        "record_key", "serial", "model", "firmware", "temperature_threshold")
    joined = lookup_join(readings(spark, tables_dir).select(
        "log_partition", "log_offset", "record_key", "id", "temperature"), devices, "record_key")
    return joined.select("log_partition", "log_offset", "record_key", "id", "temperature",
                         "serial", "model", "firmware", "temperature_threshold")


def time_bounds(log: DataFrame, ts_col: str = "record_ts") -> tuple[int, int]:
    """Lowest and highest record time of a log, in epoch ms (one small aggregate)."""
    row = log.agg(F.min(F.unix_millis(ts_col)).alias("lo"), F.max(F.unix_millis(ts_col)).alias("hi")).first()
    return (row.lo or 0, row.hi or 0)


def threshold_intervals(changelog: DataFrame) -> DataFrame:
    """Validity intervals of device rows that can raise an alert."""
    devices = distinct_records(changelog)
    intervals = validity_intervals(devices.select("record_key", "record_ts", "log_offset", "log_partition",
                                                  F.col("device.temperature_threshold").alias("threshold"),
                                                  F.col("device").isNull().alias("deleted")),
                                   "record_key", "record_ts", ["log_offset", "log_partition"])
    return intervals.where(~F.col("deleted") & F.col("threshold").isNotNull()).select(
        "record_key", "valid_from", "valid_to", "threshold")


def threshold_history(changelog: DataFrame) -> DataFrame:
    """Each device's threshold over time: one row per changelog record in force.

    ``valid_from`` is the record time, ``valid_to`` the time the next record of
    the device replaces it (null while current); a record replaced at the same
    instant is never in force and is left out.  Deletes appear as rows with
    ``deleted`` set, so a reading in that span had no device.
    """
    devices = distinct_records(changelog)
    intervals = validity_intervals(
        devices.select("record_key", "record_ts", "log_offset", "log_partition",
                       F.col("device.temperature_threshold").alias("temperature_threshold"),
                       F.col("device").isNull().alias("deleted")),
        "record_key", "record_ts", ["log_offset", "log_partition"])
    live = intervals.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    return live.select("record_key", "valid_from", "valid_to", "temperature_threshold", "deleted",
                       "log_partition", "log_offset")


def device_threshold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every device threshold, for auditing graded readings."""
    return threshold_history(read_table(spark, tables_dir, "device_changelog"))


def measured_readings(readings_df: DataFrame, intervals: DataFrame, bounds: tuple[int, int],
                      bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Readings with the ``threshold`` in force at their record time, ``excess`` over it and ``alert_level`` (null: none)."""
    matched = asof_join(readings_df, intervals, "record_key", "record_ts", bounds, bucket_ms)
    return (matched.withColumn("excess", (F.col("temperature") - F.col("threshold")).cast("int"))
            .withColumn("alert_level", grade_excess(F.col("excess"))))


def grade_readings(readings_df: DataFrame, intervals: DataFrame, bounds: tuple[int, int],
                   clock=None, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Alerts for readings above the threshold in force at their record time."""
    clock = clock if clock is not None else F.localtimestamp()
    graded = measured_readings(readings_df, intervals, bounds, bucket_ms).where(F.col("alert_level").isNotNull())
    return graded.select("log_partition", "log_offset", "record_key", "id", "temperature",
                         F.col("threshold").cast("int").alias("temperature_threshold"), "excess", "alert_level",
                         clock.alias("alert_timestamp"))


def measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading whose device had a threshold at its time, alerting or not."""
    bounds = time_bounds(read_table(spark, tables_dir, "temperature_log"))
    intervals = threshold_intervals(read_table(spark, tables_dir, "device_changelog"))
    return measured_readings(readings(spark, tables_dir), intervals, bounds)


def critical_temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARNING and HIGH alerts against the device threshold in force at each reading."""
    bounds = time_bounds(read_table(spark, tables_dir, "temperature_log"))
    intervals = threshold_intervals(read_table(spark, tables_dir, "device_changelog"))
    return grade_readings(readings(spark, tables_dir), intervals, bounds)


def firmware_alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices, readings and alerts per model and the firmware that a device ran when the reading was taken.

    A firmware release that makes devices overheat shows by its share of alerts; a later update never moves an earlier
    reading.  Readings count even where the device had no threshold, but never while it was deleted.
    """
    changelog = distinct_records(read_table(spark, tables_dir, "device_changelog"))
    rows = changelog.select("record_key", "record_ts", "log_offset", "log_partition", F.col("device").isNull().alias("deleted"),
                            F.col("device.firmware").alias("firmware"), F.col("device.model").alias("model"),
                            F.col("device.temperature_threshold").alias("threshold"))
    intervals = validity_intervals(rows, "record_key", "record_ts", ["log_offset", "log_partition"]).where("not deleted").select(
        "record_key", "valid_from", "valid_to", "firmware", "model", "threshold")
    taken = readings(spark, tables_dir).select("record_key", "record_ts", "temperature")
    graded = measured_readings(taken, intervals, time_bounds(read_table(spark, tables_dir, "temperature_log")))
    # Per device first, so that devices are counted without a set of them.
    by_device = graded.groupBy("firmware", "model", "record_key").agg(
        F.count("*").alias("readings"), F.count("alert_level").alias("alerts"), F.count_if(F.col("alert_level") == "HIGH").alias("high_alerts"))
    return by_device.groupBy("firmware", "model").agg(
        F.count("*").alias("devices"), *[F.sum(name).alias(name) for name in ("readings", "alerts", "high_alerts")])


def overheating_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's runs of consecutive readings above the threshold, one row per run.

    A reading at or below the threshold ends a run, so the number of those before a
    reading names its run.  The number comes from chunked running totals: no device's
    readings meet in one task.
    """
    hot = F.col("excess") > 0
    rows = measured(spark, tables_dir).select("record_key", "record_ts", "log_offset", "log_partition", "excess")
    counted = running_totals(rows, ["record_key"], ["record_ts", "log_offset", "log_partition"],
                             F.floor(F.unix_millis("record_ts") / 60_000), {"run": F.when(hot, 0).otherwise(1).cast("long")})
    # A reading that ends a run already counts itself; it belongs to the run before.
    place = F.struct("record_ts", "log_offset", "log_partition")
    runs = counted.withColumn("run", F.when(hot, F.col("run")).otherwise(F.col("run") - 1)).groupBy("record_key", "run").agg(
        F.min(F.when(hot, place)).alias("first"), F.max(F.when(hot, F.col("record_ts"))).alias("last_alert_at"),
        F.min(F.when(~hot, F.col("record_ts"))).alias("recovered_at"), F.count(F.when(hot, 1)).alias("readings"),
        F.max("excess").alias("max_excess")).where("readings > 0")
    return runs.select("first.log_partition", "first.log_offset", "record_key", F.col("first.record_ts").alias("started_at"),
                       "last_alert_at", "recovered_at", "readings", "max_excess", grade_excess(F.col("max_excess")).alias("alert_level"))


def alert_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor and device alerts per type and minute of their readings' record time."""
    sensors = sensor_alerts_at_record_time(spark, tables_dir).select(
        F.lit("sensor").alias("source_type"), "alert_type", F.timestamp_millis("timestamp").alias("record_ts"))
    graded = measured(spark, tables_dir).where("alert_level is not null").select(
        F.lit("device").alias("source_type"), F.col("alert_level").alias("alert_type"), "record_ts")
    counts = tumbling_aggregate(sensors.unionByName(graded), ["source_type", "alert_type"], "record_ts", {"alerts": F.count("*")})
    return counts.select("source_type", "alert_type", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"), "alerts")


def publish_alerts(alerts: DataFrame, out_dir: str) -> None:
    """Write alerts to a log keyed by device id, the alert as JSON text."""
    value = F.to_json(F.struct(*[c for c in ALERT_COLUMNS if c not in ("log_partition", "log_offset")]))
    (alerts.select(F.col("id").cast("string").alias("record_key"), value.alias("value"))
     .write.mode("append").parquet(out_dir))


# Check SQL (DuckDB) stating what the history returns; tables are views under their names.
DEVICE_THRESHOLD_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_changelog WHERE record_key IS NOT NULL),
i AS (SELECT record_key, record_ts AS valid_from,
             lead(record_ts) OVER (PARTITION BY record_key ORDER BY record_ts, log_offset, log_partition) AS valid_to,
             device.temperature_threshold AS temperature_threshold, device IS NULL AS deleted,
             log_partition, log_offset
      FROM d)
SELECT * FROM i WHERE valid_to IS NULL OR valid_to > valid_from
"""
