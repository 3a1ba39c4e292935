"""Decode and encode schema-tagged binary values on Spark.

The five-byte header (magic byte, schema id) is parsed with built-in column
functions.  Only the body goes through Python, in Arrow batches, with the
writer schemas -- a handful of registry rows -- shipped in the closure.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import avro
from tidepool.sources.logs import read_table

_RAW_TYPES = {
    "int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
    "string": T.StringType(), "bytes": T.BinaryType(), "boolean": T.BooleanType(),
}

ERROR_TOMBSTONE = "TOMBSTONE"
ERROR_BAD_MAGIC = "BAD_MAGIC"
ERROR_UNKNOWN_SCHEMA = "UNKNOWN_SCHEMA"
ERROR_BAD_BODY = "BAD_BODY"


class Registry:
    """The registered versions of one subject: ``{schema_id: (version, schema)}``."""

    def __init__(self, subject: str, versions: dict[int, tuple[int, avro.RecordSchema]]):
        self.subject = subject
        self.versions = versions

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, subject: str) -> "Registry":
        rows = (read_table(spark, tables_dir, "schema_versions")
                .where(F.col("subject") == subject)
                .select("schema_id", "version", "schema_json").collect())
        return cls(subject, {r.schema_id: (r.version, avro.parse_schema(r.schema_json)) for r in rows})

    def by_version(self, version: int) -> avro.RecordSchema:
        for v, schema in self.versions.values():
            if v == version:
                return schema
        raise KeyError(f"{self.subject} has no version {version}")

    def latest(self) -> avro.RecordSchema:
        return max(self.versions.values(), key=lambda vs: vs[0])[1]

    def columns(self) -> list[tuple[str, tuple[str, str | None]]]:
        """Every field of every version, first appearance first, with its type."""
        seen: dict[str, tuple[str, str | None]] = {}
        for _, (_, schema) in sorted(self.versions.items(), key=lambda kv: kv[1][0]):
            for f in schema.fields:
                seen.setdefault(f.name, f.type.value_branch)
        return list(seen.items())


def spark_type(branch: tuple[str, str | None]) -> T.DataType:
    prim, logical = branch
    if prim == "long" and logical == "timestamp-millis":
        return T.TimestampType()
    if prim == "long" and logical == "local-timestamp-millis":
        return T.TimestampNTZType()
    return _RAW_TYPES[prim]


def from_raw(col: Column, branch: tuple[str, str | None]) -> Column:
    """Turn a decoded raw value into its Spark type (logical timestamps)."""
    prim, logical = branch
    if prim == "long" and logical == "timestamp-millis":
        return timestamp_from_millis(col)
    if prim == "long" and logical == "local-timestamp-millis":
        return ntz_from_millis(col)
    return col


# Timestamps are 64-bit microseconds, so these are the first and last milliseconds they can hold.
MIN_TIMESTAMP_MS = -(2**63 // 1000)
MAX_TIMESTAMP_MS = 2**63 // 1000


def in_timestamp_range(ms: Column) -> Column:
    return ms.between(F.lit(MIN_TIMESTAMP_MS), F.lit(MAX_TIMESTAMP_MS))


def timestamp_problem(ms: Column) -> Column:
    """``OUT_OF_RANGE`` for a number of milliseconds that no timestamp can hold, else null."""
    return F.when(~in_timestamp_range(ms), F.lit("OUT_OF_RANGE"))


def ntz_from_millis(ms: Column) -> Column:
    """Epoch milliseconds read as a wall-clock time, independent of session zone.

    Numbers outside the representable range give null instead of failing.
    """
    days, rest = F.floor(ms / 86_400_000), F.pmod(ms, F.lit(86_400_000))
    midnight = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("timestamp_ntz")
    return F.when(in_timestamp_range(ms), F.timestamp_add("MILLISECOND", rest, midnight))


def timestamp_from_millis(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, fraction kept; null outside the representable range."""
    return F.when(in_timestamp_range(ms), F.timestamp_millis(ms))


def header_schema_id(value: Column) -> Column:
    """The 4-byte big-endian schema id of a tagged value (signed int)."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned).cast("int")


def has_header(value: Column) -> Column:
    return (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(bytes([0])))


def _body_decoder(registry: Registry):
    columns = registry.columns()
    out_type = T.StructType([T.StructField(n, _RAW_TYPES[b[0]]) for n, b in columns]
                            + [T.StructField("_bad", T.BooleanType())])
    plans = {sid: (schema, [next((i for i, f in enumerate(schema.fields) if f.name == n), None)
                            for n, _ in columns])
             for sid, (_, schema) in registry.versions.items()}
    width = len(columns)
    decode_body, DecodeError = avro.decode_body, avro.DecodeError

    @F.pandas_udf(out_type)
    def decode(ids: pd.Series, values: pd.Series) -> pd.DataFrame:
        out = [[None] * len(ids) for _ in range(width)]
        bad = [None] * len(ids)
        for row, (sid, value) in enumerate(zip(ids, values)):
            if pd.isna(sid):
                continue
            schema, picks = plans[int(sid)]
            try:
                decoded = decode_body(value[5:], schema)
            except DecodeError:
                bad[row] = True
                continue
            bad[row] = False
            for c, i in enumerate(picks):
                if i is not None:
                    out[c][row] = decoded[i]
        frame = {n: pd.Series(out[c], dtype=object) for c, (n, _) in enumerate(columns)}
        frame["_bad"] = pd.Series(bad, dtype=object)
        return pd.DataFrame(frame)

    # Marked nondeterministic so the optimizer evaluates it once per row instead
    # of copying the call into every filter and projection that reads a field.
    return decode.asNondeterministic()


def decode_tagged(log: DataFrame, registry: Registry, value_col: str = "value") -> DataFrame:
    """Add ``schema_id``, ``version``, one column per registry field, and ``error``.

    ``error`` is null for a decoded record, else TOMBSTONE, BAD_MAGIC,
    UNKNOWN_SCHEMA or BAD_BODY; payload columns are null unless decoded.
    """
    value = F.col(value_col)
    ids = list(registry.versions)
    version_of = F.create_map(*[x for sid, (v, _) in registry.versions.items() for x in (F.lit(sid), F.lit(v))])
    staged = (log
              .withColumn("schema_id", F.when(value.isNotNull() & has_header(value), header_schema_id(value)))
              .withColumn("_known", F.col("schema_id").isin(ids))
              .withColumn("version", F.when(F.col("_known"), version_of[F.col("schema_id")]).cast("int")))
    decoder = _body_decoder(registry)
    body = decoder(F.when(F.col("_known"), F.col("schema_id")), value)
    staged = staged.withColumn("_body", body)
    error = (F.when(value.isNull(), F.lit(ERROR_TOMBSTONE))
             .when(~has_header(value), F.lit(ERROR_BAD_MAGIC))
             .when(~F.col("_known"), F.lit(ERROR_UNKNOWN_SCHEMA))
             .when(F.col("_body._bad"), F.lit(ERROR_BAD_BODY)))
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    for name, branch in registry.columns():
        staged = staged.withColumn(name, F.when(ok, from_raw(F.col(f"_body.{name}"), branch)).cast(spark_type(branch)))
    return staged.drop("_known", "_body")


def _body_encoder(schema: avro.RecordSchema, schema_id: int):
    tag, encode_body = avro.tag, avro.encode_body

    @F.arrow_udf(T.BinaryType())
    def encode(fields: pa.Array) -> pa.Array:
        columns = [fields.field(f.name).to_pylist() for f in schema.fields]
        return pa.array([tag(schema_id, encode_body(values, schema)) for values in zip(*columns)], pa.binary())

    return encode


def encode_tagged(df: DataFrame, schema: avro.RecordSchema, schema_id: int,
                  fields: dict[str, Column] | None = None) -> Column:
    """A binary column: each row encoded with ``schema`` and tagged with its id.

    ``fields`` maps schema field names to columns (default: same-named columns).
    Logical timestamps must already be epoch-millisecond longs.
    """
    fields = fields or {}
    struct = F.struct(*[fields.get(f.name, F.col(f.name)).alias(f.name) for f in schema.fields])
    return _body_encoder(schema, schema_id)(struct)
