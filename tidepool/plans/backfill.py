"""All outputs of the temperature log rebuilt in one run, after an outage or a change of the rules."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.codec import decode_tagged
from tidepool.operators.lateness import with_stream_time
from tidepool.plans import devices, telemetry
from tidepool.session import run_dir
from tidepool.sources.keyed import Commits
from tidepool.sources.logs import read_table

OUTPUT_COLUMNS = "record_ts timestamp, record_key string, temperature int, value string, output string"


def rebuilt_outputs(decoded: DataFrame, reg, changelog: DataFrame, bounds: tuple[int, int], threshold: int = 30) -> DataFrame:
    """Records of the four outputs, named by ``output``, from the decoded log with its stream time.

    ``high`` and ``low`` have the readings from ``threshold`` degrees on and below it, ``max`` the maxima per device and
    minute, and ``critical`` the alerts against the devices' own thresholds.  ``value`` is the record as JSON text.
    """
    readings = telemetry.as_version(decoded, reg, 1)
    keyed = readings.where("record_key is not null")
    maxima = telemetry.admitted_maxima(decoded).withColumnRenamed("max_temperature", "temperature")
    graded = devices.measured_readings(keyed, devices.threshold_intervals(changelog), bounds).where("alert_level is not null")

    def log(rows: DataFrame, output: str, *fields: str) -> DataFrame:
        return rows.select("record_ts", "record_key", F.col("temperature").cast("int").alias("temperature"),
                           F.to_json(F.struct(*fields)).alias("value"), F.lit(output).alias("output"))

    return (log(readings.where(F.col("temperature") >= threshold), "high", "id", "temperature")
            .unionByName(log(keyed.where(F.col("temperature") < threshold), "low", "id", "temperature"))
            .unionByName(log(maxima.withColumnRenamed("window_start", "record_ts"), "max", "temperature"))
            .unionByName(log(graded, "critical", "id", "temperature", "threshold", "excess", "alert_level")))


def current_outputs(spark: SparkSession, work: str) -> DataFrame:
    """The records of the last complete run, whatever later runs have left unfinished."""
    run = Commits(spark, f"{work}/commits").state()["run"]
    return spark.read.schema(OUTPUT_COLUMNS).parquet(f"{work}/runs/{run}/outputs")


def telemetry_backfill(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Rebuild the four outputs from the whole log; returns records, lowest and highest temperature per output and device.

    The log is decoded once.  Each run writes to a folder of its own below ``<work>/runs``: the outputs, one folder each, and the
    undecodable records with their reason in ``quarantine``.  One small commit then puts all four in place of the
    old ones, so readers (:func:`current_outputs`) never see a mix, and a run that was stopped changes nothing.
    """
    work = work or run_dir(spark, "telemetry-backfill")
    run = uuid.uuid4().hex
    folder = f"{work}/runs/{run}"
    log, reg = read_table(spark, tables_dir, telemetry.TOPIC), telemetry.registry(spark, tables_dir)
    timed = decode_tagged(with_stream_time(log), reg)
    timed.write.parquet(f"{folder}/decoded")
    decoded = spark.read.schema(timed.schema).parquet(f"{folder}/decoded")
    telemetry.quarantine_undecodable(decoded, f"{folder}/quarantine")
    outputs = rebuilt_outputs(decoded, reg, read_table(spark, tables_dir, "device_changelog"), devices.time_bounds(decoded))
    outputs.write.partitionBy("output").parquet(f"{folder}/outputs")
    Commits(spark, f"{work}/commits").add(run, {"run": run})
    return current_outputs(spark, work).groupBy("output", "record_key").agg(
        F.count("*").alias("records"), F.min("temperature").alias("lowest"), F.max("temperature").alias("highest"))
