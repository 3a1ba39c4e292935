"""Device temperature log: decoding, contracts of readers, feeds and maxima.

The temperature log carries schema-tagged binary values written with several
versions of one registry subject.  Every job starts from
:func:`decoded_readings` -- one row per distinct record, decoded by its own
writer schema -- and then reads the rows through a reader version, filters
them, compacts them by key or aggregates them per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changelog import latest_by_key, with_previous
from tidepool.operators.codec import Registry, decode_tagged, encode_tagged, has_header, header_schema_id
from tidepool.operators.lateness import is_late, with_stream_time
from tidepool.operators.windows import indexed_rows, windowed_max
from tidepool.sources.logs import distinct_records, group_offsets, read_table, resume_after

TOPIC = "temperature_log"
SUBJECT = "temperature_log-value"
DEFAULT_GRACE_MS = (24 * 60 - 1) * 60_000  # one day less the one-minute window
POSITION = ["log_partition", "log_offset"]
DECODED_COLUMNS = ["log_partition", "log_offset", "record_ts", "record_key", "schema_id", "version",
                   "id", "temperature", "humidity", "read_at", "error"]


def registry(spark: SparkSession, tables_dir: str) -> Registry:
    return Registry.load(spark, tables_dir, SUBJECT)


def decode_log(log: DataFrame, reg: Registry) -> DataFrame:
    """Distinct records of a temperature log, decoded (see :func:`decode_tagged`)."""
    return decode_tagged(distinct_records(log), reg)


def decoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_log(read_table(spark, tables_dir, "temperature_log"), registry(spark, tables_dir))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record with its decoded payload or the reason it failed."""
    return decoded_readings(spark, tables_dir).select(*DECODED_COLUMNS)


def quarantine_undecodable(decoded: DataFrame, out_dir: str) -> None:
    """Keep records that did not decode, with their reason, for inspection."""
    (decoded.where(F.col("error").isNotNull() & (F.col("error") != "TOMBSTONE"))
     .select(*POSITION, "record_ts", "record_key", "schema_id", "error")
     .write.mode("append").parquet(out_dir))


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts per decode outcome and schema id."""
    return (decoded_readings(spark, tables_dir)
            .groupBy("error", "schema_id").agg(F.count(F.lit(1)).alias("records")))


def gate(log: DataFrame, versions: DataFrame, subject: str = SUBJECT) -> DataFrame:
    """Accept records whose schema id is registered for ``subject``.

    Tombstones pass with a null id; a value without a header is rejected as
    NO_SCHEMA_ID; an id not registered under the subject (even if registered
    for another subject) is UNREGISTERED.  Only the header is read.  The
    registry table is fixed-size, so it is broadcast.
    """
    value = F.col("value")
    registered = (versions.where(F.col("subject") == subject)
                  .select(F.col("schema_id").alias("_sid")).distinct().withColumn("_reg", F.lit(True)))
    tagged = log.withColumn("schema_id", F.when(value.isNotNull() & has_header(value), header_schema_id(value)))
    joined = tagged.join(F.broadcast(registered), F.col("schema_id") == F.col("_sid"), "left")
    reason = (F.when(value.isNull(), F.lit(None))
              .when(F.col("schema_id").isNull(), F.lit("NO_SCHEMA_ID"))
              .when(F.col("_reg").isNull(), F.lit("UNREGISTERED")))
    return joined.withColumn("reason", reason.cast("string")).withColumn("accepted", F.col("reason").isNull())


def contract_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the temperature log into records with a registered schema and the rest."""
    gated = gate(read_table(spark, tables_dir, "temperature_log"), read_table(spark, tables_dir, "schema_versions"))
    return distinct_records(gated.select(*POSITION, "schema_id", "accepted", "reason"))


def write_gated(gated: DataFrame, accepted_dir: str, rejected_dir: str, strict: bool = False) -> None:
    """Write accepted and rejected records to separate outputs.

    In strict mode the job fails on the first rejected record instead, as a
    producer with auto-registration off would.
    """
    if strict:
        bad = gated.where(~F.col("accepted")).select(*POSITION, "reason").first()
        if bad is not None:
            raise ValueError(f"record {bad.log_partition}/{bad.log_offset} rejected: {bad.reason}")
    gated = gated.withColumn("_out", F.when(F.col("accepted"), "accepted").otherwise("rejected"))
    gated.where(F.col("accepted")).drop("_out").write.mode("append").parquet(accepted_dir)
    gated.where(~F.col("accepted")).drop("_out").write.mode("append").parquet(rejected_dir)


def as_version(decoded: DataFrame, reg: Registry, reader_version: int | None = None) -> DataFrame:
    """Read decoded rows through one reader schema (default: the latest).

    Fields the writer had keep their written value (a written null stays
    null); reader fields the writer lacked take the reader's default; other
    writer fields are dropped.  Only decoded rows are returned.
    """
    reader = reg.latest() if reader_version is None else reg.by_version(reader_version)
    ok = decoded.where(F.col("error").isNull())
    cols = []
    for f in reader.fields:
        writers_with = [sid for sid, (_, s) in reg.versions.items() if s.field(f.name) is not None]
        dtype = ok.schema[f.name].dataType
        default = F.lit(f.default).cast(dtype) if f.has_default else F.lit(None).cast(dtype)
        cols.append(F.when(F.col("schema_id").isin(writers_with), F.col(f.name)).otherwise(default).alias(f.name))
    return ok.select(*POSITION, "record_ts", "record_key", "schema_id", *cols)


def read_as_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed-version log through the latest reader schema."""
    reg = registry(spark, tables_dir)
    return as_version(decode_log(read_table(spark, tables_dir, "temperature_log"), reg), reg).select(
        *POSITION, "record_key", "schema_id", "id", "temperature", "humidity", "read_at")


def consume(spark: SparkSession, tables_dir: str, group_id: str, reader_version: int) -> DataFrame:
    """Records a consumer group reads next, decoded through a reader version."""
    reg = registry(spark, tables_dir)
    committed = group_offsets(read_table(spark, tables_dir, "reader_offsets"), group_id, "temperature_log")
    new = distinct_records(resume_after(read_table(spark, tables_dir, "temperature_log"), committed))
    return as_version(decode_tagged(new, reg), reg, reader_version)


def telemetry_v1_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new group reading the whole log through version 1 (id, temperature)."""
    return consume(spark, tables_dir, "v1-reader", 1).select(*POSITION, "record_key", "id", "temperature")


def telemetry_v2_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The max-temp-app group resuming after its commits, reading version 2."""
    return consume(spark, tables_dir, "max-temp-app", 2).select(
        *POSITION, "record_key", "id", "temperature", "humidity")


def run_consumer(spark: SparkSession, tables_dir: str, group_id: str, reader_version: int,
                 out_dir: str, offsets_dir: str) -> dict:
    """Process what a group has not read yet, then commit its next offsets.

    Commits are kept in ``offsets_dir``, which starts from the ``reader_offsets`` table, so
    the next run goes on where this one ended.  Undecodable records are counted and
    skipped.  Commits are written only after the output, so a failure in between re-reads
    rather than loses.
    """
    from tidepool.sources.logs import load_offsets, next_offsets, store_offsets, with_commits

    topic = "temperature_log"
    reg = registry(spark, tables_dir)
    offsets = load_offsets(spark, offsets_dir, read_table(spark, tables_dir, "reader_offsets"))
    log = read_table(spark, tables_dir, topic)
    ends = next_offsets(log.select(*POSITION), topic)
    new = distinct_records(resume_after(log, group_offsets(offsets, group_id, topic)))
    pending = decode_tagged(new, reg)
    counts = {r.error: r.n for r in pending.groupBy("error").agg(F.count(F.lit(1)).alias("n")).collect()}
    as_version(pending, reg, reader_version).write.mode("append").parquet(out_dir)
    store_offsets(spark, with_commits(offsets, group_id, topic, ends), offsets_dir)
    return {"decoded": counts.get(None, 0), "skipped": sum(v for k, v in counts.items() if k is not None)}


def v1_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = registry(spark, tables_dir)
    return as_version(decode_log(read_table(spark, tables_dir, "temperature_log"), reg), reg, 1)


FEED_COLUMNS = ["log_partition", "log_offset", "record_ts", "record_key", "id", "temperature"]


def high_temperature_feed(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Readings at or above ``threshold``, unchanged and keyed by device."""
    return v1_readings(spark, tables_dir).where(F.col("temperature") >= threshold).select(*FEED_COLUMNS)


def publish_high_temperatures(spark: SparkSession, tables_dir: str, out_dir: str, threshold: int = 30):
    """Forward hot readings to a log, re-encoded with version 1 and their key.

    The number of forwarded records is an observed metric of the write, read
    back without a second pass over the data.
    """
    from pyspark.sql import Observation

    reg = registry(spark, tables_dir)
    v1_id = next(sid for sid, (v, _) in reg.versions.items() if v == 1)
    hot = high_temperature_feed(spark, tables_dir, threshold)
    observation = Observation("high_temperature_feed")
    hot = hot.observe(observation, F.count(F.lit(1)).alias("passed"))
    out = hot.select("record_key", "record_ts", *POSITION,
                     encode_tagged(hot, reg.by_version(1), v1_id).alias("value"))
    out.write.mode("append").parquet(out_dir)
    return observation.get


def low_temperature_feed(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Each keyed reading update below ``threshold``; removals are not published."""
    return (v1_readings(spark, tables_dir)
            .where(F.col("record_key").isNotNull() & (F.col("temperature") < threshold))
            .select(*FEED_COLUMNS))


def last_cool_reading_by_device(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Per device, the last reading below ``threshold``, even if hotter ones followed."""
    cool = low_temperature_feed(spark, tables_dir, threshold)
    return latest_by_key(cool, "record_key", ["log_offset", "log_partition"]).select(
        "record_key", *POSITION, "record_ts", "id", "temperature")


def cool_devices_now(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Devices whose current reading is below ``threshold``.

    Latest first, then filter: a hotter later update or a tombstone removes the
    device.  Undecodable records do not take part.
    """
    decoded = decoded_readings(spark, tables_dir)
    usable = decoded.where(F.col("error").isNull() | (F.col("error") == "TOMBSTONE"))
    current = latest_by_key(usable.select("record_key", *POSITION, "id", "temperature", "error"),
                            "record_key", ["log_offset", "log_partition"])
    return (current.where(F.col("error").isNull() & (F.col("temperature") < threshold))
            .select("record_key", *POSITION, "id", "temperature"))


def cool_table_changes(decoded: DataFrame, threshold: int = 30) -> DataFrame:
    """Every change of the table of devices below ``threshold``: a row for each cool reading, and one with ``removed`` when a device leaves.

    A hotter reading or a tombstone takes a device out; it is told only if the device was in the table just before.
    """
    usable = decoded.where(F.col("record_key").isNotNull() & (F.col("error").isNull() | (F.col("error") == "TOMBSTONE")))
    cool = F.coalesce(F.col("error").isNull() & (F.col("temperature") < threshold), F.lit(False))
    told = with_previous(usable.select(*POSITION, "record_ts", "record_key", "id", "temperature", cool.alias("cool")), "record_key",
                         ["log_offset", "log_partition"], F.col("cool"), F.shiftright("log_offset", 14), "was_cool")
    return told.where("cool or was_cool").select(*POSITION, "record_ts", "record_key", *[F.when(F.col("cool"), F.col(c)).alias(c) for c in ("id", "temperature")],
                                                 (~F.col("cool")).alias("removed"))


def publish_cool_changes(changes: DataFrame, out_dir: str) -> None:
    """Write the changes as a log keyed by device; a removal has a null value."""
    value = F.when(~F.col("removed"), F.to_json(F.struct("id", "temperature")))
    changes.select(*POSITION, "record_ts", "record_key", value.alias("value")).write.parquet(out_dir)


def plain_text_records(decoded: DataFrame, partitions: int, folder: str) -> DataFrame:
    """Decoded readings as text records, dealt to ``partitions`` in turn by record time; ``folder`` takes the sorted readings."""
    readings = decoded.where("error is null").select(*POSITION, "record_ts", "record_key", "id", "temperature")
    dealt = indexed_rows(readings, ["record_ts", *POSITION], folder)
    return dealt.select((F.col("row_index") % partitions).cast("int").alias("out_partition"), F.floor(F.col("row_index") / partitions).alias("out_offset"), "record_ts",
                        "record_key", F.format_string('{"id":%d, "temperature":%d}', "id", "temperature").alias("value"))


def admitted_maxima(decoded: DataFrame, grace_ms: int = DEFAULT_GRACE_MS, seed=0) -> DataFrame:
    """Maximum temperature per device and minute of a decoded log with its stream time, without what came later than the grace."""
    admitted = decoded.where(F.col("error").isNull() & F.col("record_key").isNotNull()
                             & ~is_late(F.col("record_ts"), F.col("stream_time"), grace_ms))
    maxima = windowed_max(admitted, ["record_key"], "record_ts", "temperature", seed=seed)
    return maxima.select("record_key", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"),
                         F.col("max_temperature").cast("int").alias("max_temperature"))


def max_per_minute(log: DataFrame, reg: Registry, grace_ms: int = DEFAULT_GRACE_MS, seed=0) -> DataFrame:
    """Maximum temperature per device and minute, folded from ``seed``.

    Stream time counts every distinct record of the partition, decodable or
    not; records later than the grace are dropped before aggregating.
    """
    return admitted_maxima(decode_tagged(with_stream_time(log), reg), grace_ms, seed)


def max_temperature_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device one-minute maxima with the default grace period."""
    return max_per_minute(read_table(spark, tables_dir, "temperature_log"), registry(spark, tables_dir))


def publish_maxima(maxima: DataFrame, out_dir: str) -> None:
    """Write maxima to a log keyed by device, the value as decimal text."""
    (maxima.select("record_key", F.col("window_start").alias("record_ts"),
                   F.col("max_temperature").cast("string").alias("value"))
     .write.mode("append").parquet(out_dir))


JSON_SCHEMA = "id INT, temperature INT, humidity INT, read_at STRING, _corrupt_record STRING"
LOCAL_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def to_json_values(rows: DataFrame) -> DataFrame:
    """Readings as JSON text: id, temperature, humidity, read_at (ISO local time)."""
    body = F.struct("id", "temperature", "humidity",
                    F.date_format("read_at", LOCAL_TS_FORMAT).alias("read_at"))
    return rows.select(*POSITION, "record_key", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def from_json_values(values: DataFrame) -> DataFrame:
    """Parse JSON text values back into typed fields; bad text sets ``_corrupt_record``."""
    parsed = F.from_json("value", JSON_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return values.select(*[c for c in values.columns if c != "value"], parsed.alias("_p")).select(
        *[c for c in values.columns if c != "value"],
        "_p.id", "_p.temperature", "_p.humidity",
        F.to_timestamp_ntz(F.col("_p.read_at"), F.lit(LOCAL_TS_FORMAT)).alias("read_at"),
        "_p._corrupt_record")


def telemetry_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings (latest reader) as JSON text for plain-text consumers."""
    return to_json_values(read_as_version(spark, tables_dir))


def smoothed_per_minute(readings_df: DataFrame, alpha: float = 0.5, initial: float = 0.0,
                        chunk_offsets: int = 4096) -> DataFrame:
    """Exponentially smoothed temperature per device and minute, in log order."""
    from tidepool.operators.fold import ema_fold, windowed_fold

    folded = windowed_fold(readings_df, ["record_key"], "record_ts", ["log_offset", "log_partition"],
                           F.col("temperature").cast("double"), ema_fold(alpha, initial),
                           F.floor(F.col("log_offset") / chunk_offsets))
    return folded.select("record_key", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"), "records",
                         F.col("result").alias("smoothed_temperature"))


def windowed_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each device's readings per minute in log order: exponential smoothing from 0."""
    readings_df = decoded_readings(spark, tables_dir).where(
        F.col("error").isNull() & F.col("record_key").isNotNull())
    return smoothed_per_minute(readings_df)
