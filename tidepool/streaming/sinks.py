"""Restartable streams into document and table sinks.

* :func:`sensor_alerts_stream_restart` -- sensor alerts into the document
  collection folder, one JSON document per alert, exactly once.
* :func:`user_tables_stream` -- registrations into ``users_v2``, exactly once.
* :func:`device_table_upsert` -- the device changelog merged into the device
  table with deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changelog import latest_by_key
from tidepool.plans.devices import DEVICE_FIELDS, SNAPSHOT_COLUMNS
from tidepool.plans.sensors import ALERT_COLUMNS, sensor_alerts
from tidepool.plans.users import USER_FIELDS, convert_timestamp
from tidepool.session import run_dir
from tidepool.sources.logs import read_table
from tidepool.streaming.positions import PARTITION_STATE, advance, fresh_records
from tidepool.streaming.replay import run_stream
from tidepool.streaming.versions import BatchOutput, BatchVersions

ALERT_DOCUMENT = ("log_partition int, log_offset long, sensor_id string, alert_type string, details string, "
                  "timestamp long")


def sensor_alerts_stream_restart(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Alert documents written by a stream that was stopped and restarted."""
    work = work or run_dir(spark, "sensor-alerts-stream")
    log = log if log is not None else read_table(spark, tables_dir, "sensor_readings")
    partitions = BatchVersions(spark, f"{work}/partitions", PARTITION_STATE)
    documents = BatchOutput(spark, f"{work}/sensor_alerts", "json")

    def each(batch: DataFrame, batch_id: int) -> None:
        state = partitions.before(batch_id)
        fresh = fresh_records(batch, state).persist()
        documents.write(batch_id, sensor_alerts(fresh))
        partitions.write(batch_id, advance(state, fresh))
        fresh.unpersist()

    run_stream([log], each, work, batches)
    return documents.read(ALERT_DOCUMENT).select(*ALERT_COLUMNS)


def user_tables_stream(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """``users_v2`` as written by a restarted stream over the registration log."""
    work = work or run_dir(spark, "user-tables-stream")
    log = log if log is not None else read_table(spark, tables_dir, "user_signups")
    partitions = BatchVersions(spark, f"{work}/partitions", PARTITION_STATE)
    users_v2 = BatchOutput(spark, f"{work}/users_v2")

    def each(batch: DataFrame, batch_id: int) -> None:
        state = partitions.before(batch_id)
        fresh = fresh_records(batch, state).persist()
        users_v2.write(batch_id, convert_timestamp(fresh.select(*USER_FIELDS), "registertime"))
        partitions.write(batch_id, advance(state, fresh))
        fresh.unpersist()

    run_stream([log], each, work, batches)
    return users_v2.read("registertime timestamp, userid string, regionid string, gender string")


DEVICE_TABLE = ("record_key string, log_partition int, log_offset long, record_ts timestamp, id long, "
                "serial string, firmware string, model string, temperature_threshold int, latitude double, "
                "longitude double, deleted boolean")


def merge_devices(prev: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of changelog records into the device table.

    The record with the greater log position wins, so a retried or re-delivered
    record changes nothing; a tombstone stays as a deleted marker so that an
    older record arriving later cannot revive the key.
    """
    rows = batch.where(F.col("record_key").isNotNull()).select(
        "record_key", "log_partition", "log_offset", "record_ts",
        *[F.col(f"device.{c}").alias(c) for c in DEVICE_FIELDS], F.col("device").isNull().alias("deleted"))
    return latest_by_key(prev.unionByName(rows), "record_key", ["log_offset", "log_partition"])


def maintain_device_table(log: DataFrame, work: str, batches: int = 4) -> BatchVersions:
    """Run the changelog stream into a versioned device table under ``work``."""
    table = BatchVersions(log.sparkSession, f"{work}/devices", DEVICE_TABLE)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, merge_devices(table.before(batch_id), batch))

    run_stream([log], each, work, batches)
    return table


def current_devices(table: BatchVersions) -> DataFrame:
    """The live rows of the newest device table version."""
    return table.latest().where(~F.col("deleted")).select(*SNAPSHOT_COLUMNS)


def device_table_upsert(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """The device table maintained from the changelog stream, with deletes."""
    log = log if log is not None else read_table(spark, tables_dir, "device_changelog")
    return current_devices(maintain_device_table(log, work or run_dir(spark, "device-table-upsert"), batches))


ENRICHED = ("log_partition int, log_offset long, record_key string, id int, temperature int, serial string, "
            "model string, firmware string, temperature_threshold int")


def device_enrichment_stream(spark: SparkSession, tables_dir: str, batches: int = 4, log: DataFrame | None = None, changes: DataFrame | None = None, work: str | None = None) -> DataFrame:
    """Readings enriched as a stream with the device table another stream keeps current.

    A stream-to-static join would keep the table as it was when the query
    started; here every micro-batch re-reads the newest device table version,
    so updates and deletes reach later readings.  Readings are deduplicated by
    position (high-water mark per partition) and joined on the device key.
    """
    from tidepool.operators.codec import decode_tagged
    from tidepool.operators.joins import lookup_join
    from tidepool.plans.telemetry import registry

    work = work or run_dir(spark, "device-enrichment-stream")
    changes = changes if changes is not None else read_table(spark, tables_dir, "device_changelog")
    log = log if log is not None else read_table(spark, tables_dir, "temperature_log")
    table = maintain_device_table(changes, f"{work}/table", batches)
    reg = registry(spark, tables_dir)
    partitions = BatchVersions(spark, f"{work}/partitions", PARTITION_STATE)
    enriched = BatchOutput(spark, f"{work}/enriched")

    def each(batch: DataFrame, batch_id: int) -> None:
        state = partitions.before(batch_id)
        fresh = fresh_records(batch, state).persist()
        readings = decode_tagged(fresh, reg).where(F.col("error").isNull() & F.col("record_key").isNotNull())
        devices = current_devices(table).select("record_key", "serial", "model", "firmware", "temperature_threshold")
        joined = lookup_join(readings.select("log_partition", "log_offset", "record_key", "id", "temperature"),
                             devices, "record_key")
        enriched.write(batch_id, joined.select("log_partition", "log_offset", "record_key", "id", "temperature",
                                               "serial", "model", "firmware", "temperature_threshold"))
        partitions.write(batch_id, advance(state, fresh))
        fresh.unpersist()

    run_stream([log], each, f"{work}/readings", batches)
    return enriched.read(ENRICHED)
