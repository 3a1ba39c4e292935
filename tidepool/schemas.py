"""Declared schemas of the landed tables.

Every log table shares the envelope of a partitioned message log; the payload
follows.  Reads enforce these schemas (see :func:`tidepool.sources.logs.read_table`).
"""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE = [
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
]

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

DEVICE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("serial", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("temperature_threshold", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def _log(*payload: T.StructField) -> T.StructType:
    return T.StructType(ENVELOPE + list(payload))


TABLES: dict[str, T.StructType] = {
    "sensor_readings": _log(
        T.StructField("sensor_id", T.StringType()),
        T.StructField("reading_ms", T.LongType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("humidity", T.FloatType()),
        T.StructField("soil_fertility", T.FloatType()),
    ),
    "temperature_log": _log(
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ),
    "device_changelog": _log(T.StructField("device", DEVICE)),
    "purchase_records": _log(
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.FloatType()),
    ),
    "user_signups": _log(
        T.StructField("registertime", T.LongType()),
        T.StructField("userid", T.StringType()),
        T.StructField("regionid", T.StringType()),
        T.StructField("gender", T.StringType()),
    ),
    "purchase_table": T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("txn_ts", T.TimestampType()),
    ]),
    "telemetry_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "schema_versions": T.StructType([
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("registered_ts", T.TimestampType()),
    ]),
    "schema_proposals": T.StructType([
        T.StructField("proposal_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("schema_json", T.StringType()),
    ]),
    "reader_offsets": T.StructType([
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
    ]),
}

LOG_TABLES = ["sensor_readings", "temperature_log", "device_changelog", "purchase_records", "user_signups"]
