"""Field-sensor alerting and encoding of sensor readings.

Readings that are too hot or too dry become alerts, published keyed by sensor
and stored as one JSON document each.  The same readings can be encoded as
schema-tagged binary values with the registered sensor schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.alerts import classify, sensor_rules
from tidepool.operators.codec import Registry, encode_tagged
from tidepool.sources.logs import distinct_records, read_table

ALERT_COLUMNS = ["log_partition", "log_offset", "sensor_id", "alert_type", "details", "timestamp"]


def sensor_alerts(readings: DataFrame, stamp: Column | None = None) -> DataFrame:
    """One alert per alerting reading; ``stamp`` defaults to processing time (epoch ms)."""
    stamp = stamp if stamp is not None else F.unix_millis(F.current_timestamp())
    kind, details = classify(sensor_rules())
    return (readings.where(F.col("sensor_id").isNotNull())
            .select("log_partition", "log_offset", "sensor_id", kind.alias("alert_type"),
                    details.alias("details"), stamp.alias("timestamp"))
            .where(F.col("alert_type").isNotNull()))


def sensor_alert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of distinct readings, stamped with processing time."""
    return sensor_alerts(distinct_records(read_table(spark, tables_dir, "sensor_readings")))


def sensor_alerts_at_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same alerts stamped with each reading's record time: fully repeatable."""
    readings = distinct_records(read_table(spark, tables_dir, "sensor_readings"))
    return sensor_alerts(readings, F.unix_millis("record_ts"))


def sensor_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings, unusable ones, first and last seen, longest silence and greatest clock error.

    Silences are measured inside ten-minute buckets and between neighbouring ones, so a
    sensor with many readings is spread over tasks.
    """
    log = distinct_records(read_table(spark, tables_dir, "sensor_readings"))
    rows = log.where(F.col("sensor_id").isNotNull()).withColumn("ms", F.unix_millis("record_ts")).withColumn("bucket", F.floor(F.col("ms") / 600_000))
    unusable = F.lit(False)
    for field in ("temperature", "humidity", "soil_fertility"):
        unusable = unusable | F.col(field).isNull() | F.isnan(field)
    error = F.abs(F.col("reading_ms").cast("decimal(20,0)") - F.col("ms").cast("decimal(20,0)")).cast("decimal(20,0)")
    inside = F.col("ms") - F.lag("ms").over(Window.partitionBy("sensor_id", "bucket").orderBy("ms"))
    buckets = rows.withColumn("silence", inside).groupBy("sensor_id", "bucket").agg(
        F.count("*").alias("readings"), F.count(F.when(unusable, 1)).alias("unusable"), F.min("record_ts").alias("first"), F.max("record_ts").alias("last"),
        F.max("silence").alias("silence"), F.max(error).alias("error"))
    between = F.unix_millis("first") - F.unix_millis(F.lag("last").over(Window.partitionBy("sensor_id").orderBy("bucket")))
    end = log.agg(F.max(F.unix_millis("record_ts"))).first()[0]
    return buckets.withColumn("between", between).groupBy("sensor_id").agg(
        F.sum("readings").alias("readings"), F.sum("unusable").alias("unusable"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.max(F.greatest("silence", "between")).alias("longest_silence_ms"), (F.lit(end) - F.unix_millis(F.max("last"))).cast("long").alias("silent_ms"),
        F.max("error").alias("max_clock_error_ms"))


def write_alert_log(alerts: DataFrame, out_dir: str) -> None:
    """Publish alerts to a log keyed by sensor id, the alert as JSON text."""
    value = F.to_json(F.struct("sensor_id", "alert_type", "timestamp", "details"))
    (alerts.select("log_partition", "log_offset", F.col("sensor_id").alias("record_key"), value.alias("value"))
     .write.mode("append").parquet(out_dir))


def write_documents(alerts: DataFrame, collection_dir: str) -> None:
    """Store each alert as one JSON document (one line per document)."""
    alerts.select("sensor_id", "alert_type", "timestamp", "details").write.mode("append").json(collection_dir)


SENSOR_SUBJECT = "sensor_readings-value"
ENCODE_FIELDS = ["sensor_id", "reading_ms", "temperature", "humidity", "soil_fertility"]


def encodable(readings: DataFrame) -> Column:
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in ENCODE_FIELDS))


def encode_readings(readings: DataFrame, registry: Registry) -> DataFrame:
    """Tag and encode readings with the latest registered sensor schema."""
    schema_id, (_, schema) = max(registry.versions.items(), key=lambda kv: kv[1][0])
    usable = readings.where(encodable(readings))
    value = encode_tagged(usable, schema, schema_id, {"timestamp": F.col("reading_ms")})
    return usable.select("log_partition", "log_offset", "record_key", value.alias("value"))


def encode_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings with all fields present, as schema-tagged Avro values."""
    readings = distinct_records(read_table(spark, tables_dir, "sensor_readings"))
    return encode_readings(readings, Registry.load(spark, tables_dir, SENSOR_SUBJECT))


def skipped_for_nulls(spark: SparkSession, tables_dir: str) -> int:
    """How many distinct readings cannot be encoded because a field is null."""
    readings = distinct_records(read_table(spark, tables_dir, "sensor_readings"))
    return readings.where(~encodable(readings)).count()


def measured(col: str):
    """The measurement, or null when it is NaN, so aggregates skip both."""
    return F.when(~F.isnan(col), F.col(col))


def minute_summary(readings: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Per sensor and minute of record time: reading count and temperature/humidity statistics.

    Lateness is judged exactly per log partition (stream time), as for the
    sales summary; readings without a sensor id are skipped; NaN and null
    measurements count as readings but not in the statistics.  The hot
    sensor costs one partial aggregate row per task.
    """
    from tidepool.operators.lateness import is_late, with_stream_time
    from tidepool.operators.windows import tumbling_aggregate

    timed = with_stream_time(readings)
    admitted = timed.where(~is_late(F.col("record_ts"), F.col("stream_time"), grace_ms)
                           & F.col("sensor_id").isNotNull())
    stats = tumbling_aggregate(admitted, ["sensor_id"], "record_ts", {
        "readings": F.count(F.lit(1)),
        "min_temperature": F.min(measured("temperature")),
        "max_temperature": F.max(measured("temperature")),
        "avg_temperature": F.avg(measured("temperature")),
        "min_humidity": F.min(measured("humidity")),
        "max_humidity": F.max(measured("humidity")),
        "avg_humidity": F.avg(measured("humidity")),
    })
    return stats.select("sensor_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                        F.timestamp_millis("window_end_ms").alias("window_end"), "readings",
                        "min_temperature", "max_temperature", "avg_temperature",
                        "min_humidity", "max_humidity", "avg_humidity")


def sensor_minute_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor one-minute reading statistics with exact zero-grace lateness."""
    return minute_summary(read_table(spark, tables_dir, "sensor_readings"))


SENSOR_ALERTS_AT_RECORD_TIME_SQL = """
SELECT DISTINCT log_partition, log_offset, sensor_id,
       CASE WHEN temperature > 35 AND NOT isnan(temperature) THEN 'HIGH_TEMPERATURE' ELSE 'LOW_HUMIDITY' END
         AS alert_type,
       CASE WHEN temperature > 35 AND NOT isnan(temperature) THEN 'Temperature exceed 35ºC'
            ELSE 'humidity below 20%' END AS details,
       epoch_ms(record_ts) AS timestamp
FROM sensor_readings
WHERE sensor_id IS NOT NULL
  AND ((temperature > 35 AND NOT isnan(temperature)) OR (humidity < 20 AND NOT isnan(humidity)))
"""

SENSOR_MINUTE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
t AS (SELECT *, (epoch_ms(record_ts) // 60000) * 60000 AS ws,
             MAX(epoch_ms(record_ts)) OVER (PARTITION BY log_partition ORDER BY log_offset
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
      FROM d),
a AS (SELECT *, CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
             CASE WHEN NOT isnan(humidity) THEN humidity END AS h
      FROM t WHERE (st IS NULL OR ws + 60000 > st) AND sensor_id IS NOT NULL)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       COUNT(*) AS readings, MIN(t) AS min_temperature, MAX(t) AS max_temperature, AVG(t) AS avg_temperature,
       MIN(h) AS min_humidity, MAX(h) AS max_humidity, AVG(h) AS avg_humidity
FROM a GROUP BY sensor_id, ws
"""
