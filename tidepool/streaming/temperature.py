"""Streaming temperature jobs.

* :func:`max_temperature_stream_restart` -- per-device one-minute maxima with
  exact per-partition grace, merged batch by batch.
* :func:`critical_temperature_stream` -- readings graded against the device
  row in force, with the device table kept as state across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changelog import latest_by_key
from tidepool.operators.codec import decode_tagged
from tidepool.operators.lateness import is_late
from tidepool.operators.windows import windowed_max
from tidepool.plans.devices import ALERT_COLUMNS, grade_readings, time_bounds
from tidepool.plans.telemetry import DEFAULT_GRACE_MS, registry
from tidepool.session import run_dir
from tidepool.sources.logs import read_table
from tidepool.streaming.positions import PARTITION_STATE, advance, fresh_records, timed_records
from tidepool.streaming.replay import run_stream, time_slices
from tidepool.streaming.versions import BatchOutput, BatchVersions
from tidepool.streaming.windows import WindowTotals, passed_by_all

MAXIMA = "record_key string, window_start_ms long, window_end_ms long, max_temperature int"
MAX_KEY = ["record_key", "window_start_ms", "window_end_ms"]


def merge_maxima(prev: DataFrame, part: DataFrame) -> DataFrame:
    both = prev.unionByName(part.select(*prev.columns))
    return both.groupBy(*MAX_KEY).agg(F.max("max_temperature").cast("int").alias("max_temperature"))


def finish_maxima(maxima: DataFrame) -> DataFrame:
    return maxima.select("record_key", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"), "max_temperature")


def max_temperature_stream_restart(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, work: str | None = None, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Per-minute device maxima from a restarted stream; returns the final values."""
    work = work or run_dir(spark, "max-temperature-stream")
    log = log if log is not None else read_table(spark, tables_dir, "temperature_log")
    reg = registry(spark, tables_dir)
    partitions = BatchVersions(spark, f"{work}/partitions", PARTITION_STATE)
    maxima = WindowTotals(spark, f"{work}/maxima", MAXIMA, MAX_KEY, "window_end_ms", merge_maxima, grace_ms)
    emitted = BatchOutput(spark, f"{work}/max-log")

    def each(batch: DataFrame, batch_id: int) -> None:
        state = partitions.before(batch_id)
        fresh = fresh_records(batch, state).persist()
        decoded = decode_tagged(timed_records(fresh, state), reg)
        admitted = decoded.where(F.col("error").isNull() & F.col("record_key").isNotNull()
                                 & ~is_late(F.col("record_ts"), F.col("stream_time"), grace_ms))
        part = windowed_max(admitted, ["record_key"], "record_ts", "temperature", seed=0).persist()
        reached = advance(state, fresh).persist()
        changed = maxima.add(batch_id, part, passed_by_all(state), passed_by_all(reached))
        emitted.write(batch_id, changed.select("record_key", F.col("max_temperature").cast("string").alias("value")))
        partitions.write(batch_id, reached)
        reached.unpersist()
        part.unpersist()
        fresh.unpersist()

    run_stream([log], each, work, batches)
    return finish_maxima(maxima.read())


DEVICE_STATE = "record_key string, record_ts timestamp, log_offset long, log_partition int, threshold int, deleted boolean"
ALERT_SCHEMA = ("log_partition int, log_offset long, record_key string, id int, temperature int, "
                "temperature_threshold int, excess int, alert_level string, alert_timestamp timestamp_ntz")


def critical_temperature_stream(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, changes: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Device-threshold alerts from both logs read as streams in record-time order.

    Each batch sees the device rows of its own time range plus the device
    table as of the previous batch (the last row per device), which is all the
    as-of rule can need: a reading never looks at a later device record.
    """
    from tidepool.operators.joins import validity_intervals

    work = work or run_dir(spark, "critical-temperature-stream")
    reg = registry(spark, tables_dir)
    log = log if log is not None else read_table(spark, tables_dir, "temperature_log")
    changes = changes if changes is not None else read_table(spark, tables_dir, "device_changelog")
    state = BatchVersions(spark, f"{work}/device-state", DEVICE_STATE)
    alerts = BatchOutput(spark, f"{work}/alerts")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        devices = (batch.where(F.col("side") == "device").dropDuplicates(["log_partition", "log_offset"])
                   .where(F.col("record_key").isNotNull())
                   .select("record_key", "record_ts", "log_offset", "log_partition",
                           F.col("device.temperature_threshold").alias("threshold"),
                           F.col("device").isNull().alias("deleted")))
        known = state.before(batch_id).unionByName(devices)
        intervals = (validity_intervals(known, "record_key", "record_ts", ["log_offset", "log_partition"])
                     .where(~F.col("deleted") & F.col("threshold").isNotNull())
                     .select("record_key", "valid_from", "valid_to", "threshold"))
        readings = decode_tagged(batch.where(F.col("side") == "reading")
                                 .dropDuplicates(["log_partition", "log_offset"]).drop("device", "side"), reg)
        readings = readings.where(F.col("error").isNull() & F.col("record_key").isNotNull()).persist()
        span = readings.agg(F.min(F.unix_millis("record_ts")), F.max(F.unix_millis("record_ts"))).first()
        if span[0] is not None:
            alerts.write(batch_id, grade_readings(readings, intervals, (span[0], span[1])).select(*ALERT_COLUMNS))
        newest = latest_by_key(known, "record_key", ["record_ts", "log_offset", "log_partition"])
        state.write(batch_id, newest.select("record_key", "record_ts", "log_offset", "log_partition",
                                            "threshold", "deleted"))
        readings.unpersist()
        batch.unpersist()

    def both(readings: DataFrame, devices: DataFrame) -> DataFrame:
        common = ["log_partition", "log_offset", "record_ts", "record_key"]
        return readings.select(F.lit("reading").alias("side"), *common, "value", F.lit(None).cast(changes.schema["device"].dataType).alias("device")).unionByName(
            devices.select(F.lit("device").alias("side"), *common, F.lit(None).cast("binary").alias("value"), "device"))

    def slices(stored: DataFrame, count: int) -> DataFrame:
        times = [time_bounds(x) for x in (log, changes)]
        return time_slices(stored, count, (min(t[0] for t in times), max(t[1] for t in times)))

    run_stream([log, changes], each, work, batches, slices, both)
    return alerts.read(ALERT_SCHEMA)


FEED = ("log_partition int, log_offset long, record_ts timestamp, record_key string, id int, temperature int, "
        "value binary")
BATCH_METRICS = "batch_id long, passed long"


def high_temperature_stream(spark: SparkSession, tables_dir: str, threshold: int = 30, batches: int = 4, log: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Forward hot readings as a restartable stream, counting them per micro-batch.

    Each batch's readings at or above ``threshold`` are re-encoded with
    version 1 of the schema and written keyed by device, exactly once; the
    number forwarded is observed while writing and stored per batch id
    (``<work>/metrics``) for monitoring.
    """
    from pyspark.sql import Observation

    from tidepool.operators.codec import encode_tagged
    from tidepool.plans.telemetry import FEED_COLUMNS, as_version

    work = work or run_dir(spark, "high-temperature-stream")
    log = log if log is not None else read_table(spark, tables_dir, "temperature_log")
    reg = registry(spark, tables_dir)
    v1_id = next(sid for sid, (v, _) in reg.versions.items() if v == 1)
    partitions = BatchVersions(spark, f"{work}/partitions", PARTITION_STATE)
    forwarded = BatchOutput(spark, f"{work}/hot")
    metrics = BatchOutput(spark, f"{work}/metrics")

    def each(batch: DataFrame, batch_id: int) -> None:
        state = partitions.before(batch_id)
        fresh = fresh_records(batch, state).persist()
        hot = (as_version(decode_tagged(fresh, reg), reg, 1).where(F.col("temperature") >= threshold)
               .select(*FEED_COLUMNS))
        seen = Observation(f"high-temperature-{batch_id}")
        hot = hot.observe(seen, F.count(F.lit(1)).alias("passed"))
        forwarded.write(batch_id, hot.select(*FEED_COLUMNS, encode_tagged(hot, reg.by_version(1), v1_id).alias("value")))
        metrics.write(batch_id, spark.createDataFrame([(batch_id, seen.get["passed"])], BATCH_METRICS))
        partitions.write(batch_id, advance(state, fresh))
        fresh.unpersist()

    run_stream([log], each, work, batches)
    return forwarded.read(FEED).drop("value")


def batch_metrics(spark: SparkSession, work: str) -> DataFrame:
    """The per-batch counts a high-temperature stream stored under ``work``."""
    return BatchOutput(spark, f"{work}/metrics").read(BATCH_METRICS)
