"""Console-typed telemetry: keyed text lines to records, a log, and its compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changelog import latest_by_key
from tidepool.operators.windows import number_rows
from tidepool.sources.lines import parse_reading, split_keyed
from tidepool.sources.logs import read_table

LINE_CHUNK = 1 << 20


def ingest(lines: DataFrame) -> DataFrame:
    """Split every line into key and value and parse the JSON reading."""
    split = split_keyed(lines)
    return split.select("line_no", "record_key", "value", *parse_reading("value"), "error")


def keyed_text_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every console line as a keyed record with its parsed reading."""
    return ingest(read_table(spark, tables_dir, "telemetry_lines"))


def write_keyed_log(records: DataFrame, out_dir: str) -> None:
    """Write keyed records as a one-partition log, offsets in line order."""
    numbered = number_rows(records.where(F.col("error").isNull()), [], ["line_no"],
                           F.floor(F.col("line_no") / LINE_CHUNK), name="log_offset")
    (numbered.select(F.lit(0).alias("log_partition"), "log_offset", "record_key", "value")
     .write.mode("append").parquet(out_dir))


def replay_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a written log from its earliest offset, keys shown."""
    return spark.read.parquet(log_dir).orderBy("log_partition", "log_offset")


def latest_line_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value per key, as a compacted topic keeps the lines."""
    records = keyed_text_ingest(spark, tables_dir).where(F.col("error").isNull())
    return latest_by_key(records.drop("error"), "record_key", ["line_no"]).select(
        "record_key", "line_no", "value", "id", "temperature")


_INGEST_CTE = """
WITH s AS (SELECT line_no, line, instr(line, ',') AS p FROM telemetry_lines),
k AS (SELECT line_no,
             CASE WHEN p > 0 THEN substr(line, 1, p - 1) END AS record_key,
             CASE WHEN p > 0 THEN substr(line, p + 1) END AS value,
             CASE WHEN p = 0 THEN 'NO_SEPARATOR' END AS error
      FROM s),
j AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM k),
o AS (SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM j),
r AS (SELECT line_no, record_key, value,
             CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN try_cast(json_extract_string(obj, '$.id') AS INTEGER) END AS id,
             CASE WHEN json_type(obj, '$.temperature') IN ('BIGINT', 'UBIGINT')
                  THEN try_cast(json_extract_string(obj, '$.temperature') AS INTEGER) END AS temperature,
             error
      FROM o)
"""

KEYED_TEXT_INGEST_SQL = _INGEST_CTE + "SELECT * FROM r"

LATEST_LINE_BY_KEY_SQL = _INGEST_CTE + """
SELECT record_key, line_no, value, id, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY line_no DESC) AS rn
  FROM r WHERE error IS NULL) WHERE rn = 1
"""
