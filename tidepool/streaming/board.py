"""A live board of the field sensors and devices that are in alert right now.

One keyed table holds the newest record of every sensor and device with its alert, if any.  Three logs feed it; a
micro-batch touches only the sources that it has news of, and a source whose newest record raises no alert leaves the board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.alerts import classify, sensor_rules
from tidepool.operators.changelog import latest_by_key
from tidepool.operators.codec import decode_tagged
from tidepool.operators.joins import grade_excess
from tidepool.plans.telemetry import registry
from tidepool.session import run_dir
from tidepool.sources.keyed import CommittedLog, KeyedTable
from tidepool.sources.logs import read_table
from tidepool.streaming.replay import run_stream

SOURCES = "source_type string, source_id string, log_partition int, log_offset long, record_ts timestamp, temperature int, alert_type string"
HISTORY = "source_id string, since timestamp, log_offset long, log_partition int, threshold int"
KEY = ["source_type", "source_id"]
ORDER = ["log_offset", "log_partition"]


def newest(rows: DataFrame) -> DataFrame:
    """Each source's record with the highest position; a copy is as good as its original."""
    return latest_by_key(rows.withColumn("source", F.struct(*KEY)), "source", ORDER).drop("source")


def graded(devices: DataFrame, history: DataFrame) -> DataFrame:
    """``alert_type`` of each device's record by the threshold in force at its time; ``history`` has a null one where the device had none."""
    past = devices.select("source_id", "record_ts").join(history, "source_id").where("since <= record_ts")
    in_force = past.groupBy("source_id").agg(F.max_by("threshold", F.struct("since", *ORDER)).alias("threshold"))
    return devices.join(in_force, "source_id", "left").withColumn("alert_type", grade_excess((F.col("temperature") - F.col("threshold")).cast("int")))


class AlertBoard:
    """The tables below ``work``: ``sources``, and ``history``, the thresholds that devices have had."""

    def __init__(self, spark: SparkSession, tables_dir: str, work: str):
        self.registry = registry(spark, tables_dir)
        self.sources = KeyedTable(spark, f"{work}/sources", SOURCES, KEY)
        self.history = CommittedLog(spark, f"{work}/history", HISTORY)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the board up to date with one micro-batch; one that comes again after a restart changes nothing."""
        if self.sources.progress().get("batch", -1) >= batch_id:
            return
        batch = batch.persist()
        changes = batch.where("side = 'change' and source_id is not null").select(
            "source_id", F.col("record_ts").alias("since"), *ORDER, F.col("device.temperature_threshold").alias("threshold"))
        if self.history.progress().get("batch", -1) < batch_id:
            self.history.append(changes, {"batch": batch_id})
        columns = self.sources.columns
        sensors = batch.where("side = 'sensor' and source_id is not null").withColumn("temperature", F.lit(None).cast("int")).withColumnRenamed("side", "source_type")
        decoded = decode_tagged(batch.where("side = 'device' and source_id is not null").select("source_id", *ORDER, "record_ts", "value"), self.registry)
        readings = decoded.where("error is null or error = 'TOMBSTONE'").withColumn("source_type", F.lit("device")).withColumn("alert_type", F.lit(None).cast("string"))
        arrived = newest(sensors.select(*columns).unionByName(readings.select(*columns)))
        # A new threshold may lie before a reading that is on the board already.
        touched = arrived.select(*KEY).unionByName(changes.select(F.lit("device").alias("source_type"), "source_id")).distinct()
        current = newest(arrived.unionByName(self.sources.read().join(touched, KEY, "left_semi").select(*columns))).persist()
        devices = graded(current.where("source_type = 'device'"), self.history.read())
        self.sources.upsert(current.where("source_type = 'sensor'").select(*columns).unionByName(devices.select(*columns)), {"batch": batch_id})
        current.unpersist()
        batch.unpersist()

    def read(self) -> DataFrame:
        """The sources in alert after the last micro-batch."""
        return self.sources.read().where("alert_type is not null").select(*KEY, "log_partition", "log_offset", "record_ts", "alert_type")


def live_alert_board(spark: SparkSession, tables_dir: str, batches: int = 3, sensors: DataFrame | None = None, readings: DataFrame | None = None,
                     changes: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Sensors and devices whose newest record is an alert.

    ``sensors``, ``readings`` and ``changes`` may be live streams of ``sensor_readings``, ``temperature_log`` and ``device_changelog``.
    """
    work = work or run_dir(spark, "alert-board")
    logs = [given if given is not None else read_table(spark, tables_dir, name)
            for given, name in ((sensors, "sensor_readings"), (readings, "temperature_log"), (changes, "device_changelog"))]
    board = AlertBoard(spark, tables_dir, work)
    device = logs[2].schema["device"].dataType

    def together(sensors: DataFrame, readings: DataFrame, changes: DataFrame) -> DataFrame:
        kind, _ = classify(sensor_rules())
        nothing = {"alert_type": F.lit(None).cast("string"), "value": F.lit(None).cast("binary"), "device": F.lit(None).cast(device)}

        def fed(log: DataFrame, side: str, key: str, **own) -> DataFrame:
            return log.select(F.lit(side).alias("side"), F.col(key).alias("source_id"), *ORDER, "record_ts", *[c.alias(n) for n, c in (nothing | own).items()])

        return (fed(sensors, "sensor", "sensor_id", alert_type=kind).unionByName(fed(readings, "device", "record_key", value=F.col("value")))
                .unionByName(fed(changes, "change", "record_key", device=F.col("device"))))

    run_stream(logs, board.take, work, batches, prepare=together)
    return board.read()
