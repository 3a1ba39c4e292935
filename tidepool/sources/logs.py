"""Landed message logs: typed reads, copies, consumer positions and log writes.

A log table holds one row per delivered record.  ``(log_partition, log_offset)``
names a record; a repeated pair is an exact copy delivered again after a
restart.  Everything here is a DataFrame transformation; only tiny offset
tables are ever joined by broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.schemas import LOG_TABLES, TABLES
from tidepool.session import table_path

POSITION = ["log_partition", "log_offset"]


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared columns and types."""


def read_table(spark: SparkSession, tables_dir: str, name: str, streaming: bool = False) -> DataFrame:
    """Read a landed table with its declared schema.

    The file schema is checked against the declaration first (a footer read,
    no data), so a file with a missing column or another type fails here
    instead of producing silently cast values downstream.
    """
    declared = TABLES[name]
    path = table_path(tables_dir, name)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing in {path}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if streaming:
        return (spark.readStream.schema(declared).option("pathGlobFilter", f"{name}.parquet")
                .parquet(tables_dir))
    return spark.read.schema(declared).parquet(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: drops re-delivered copies.

    Copies are equal in every column, so keeping any one of them is exact.  The
    shuffle is keyed by the record position, which spreads evenly even when
    one message key or one log partition is hot.  A row number per position
    needs one sort after the shuffle; ``dropDuplicates`` over binary or array
    columns would fall back to a sort-based aggregate that sorts twice.  A
    stream cannot use windows, so it keeps Spark's stateful deduplication.
    """
    if log.isStreaming:
        return log.dropDuplicates(POSITION)
    first = F.row_number().over(Window.partitionBy(*POSITION).orderBy(F.lit(1)))
    return log.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")


def log_scan(spark: SparkSession, tables_dir: str, table: str = "sensor_readings",
             view_name: str | None = None) -> DataFrame:
    """Read a log from its earliest offset, once per record, typed.

    With ``view_name`` the result is also registered as a temporary view so
    SQL users can query it by name.
    """
    records = distinct_records(read_table(spark, tables_dir, table))
    if view_name:
        records.createOrReplaceTempView(view_name)
    return records


def dedup_report(log: DataFrame, table_name: str) -> DataFrame:
    """Per log partition: rows stored, distinct records, copies, offset range.

    Two aggregation levels keep it exact and cheap: copies collapse in a
    partial-aggregated count per position, then positions roll up per
    partition.
    """
    per_position = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_position.groupBy("log_partition")
        .agg(
            F.sum("n").alias("stored_rows"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.min("log_offset").alias("min_offset"),
            F.max("log_offset").alias("max_offset"),
        )
        .select(
            F.lit(table_name.lower()).alias("table_name"),
            "log_partition",
            F.col("stored_rows").cast("long").alias("stored_rows"),
            "distinct_records",
            (F.col("stored_rows") - F.col("distinct_records")).cast("long").alias("copies"),
            "min_offset",
            "max_offset",
        )
    )


def log_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies report over every landed log table."""
    reports = [dedup_report(read_table(spark, tables_dir, t).select(*POSITION), t) for t in LOG_TABLES]
    return reduce(DataFrame.unionByName, reports)


def write_deduplicated_logs(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write every log table with one row per record, partitioned by log partition."""
    written = {}
    for t in LOG_TABLES:
        target = f"{out_dir}/{t}"
        (distinct_records(read_table(spark, tables_dir, t))
         .write.mode("errorifexists").partitionBy("log_partition").parquet(target))
        written[t] = target
    return written


def group_offsets(offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The committed positions of one consumer group on one topic."""
    return (
        offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy("log_partition")
        .agg(F.max("committed_offset").alias("committed_offset"))
    )


def resume_after(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Records at or after the committed offset of their partition.

    A partition without a commit is read from the start.  ``committed`` has one
    row per log partition, so its size is bounded by the partition count and
    it is broadcast.
    """
    joined = records.join(F.broadcast(committed), "log_partition", "left")
    keep = F.col("committed_offset").isNull() | (F.col("log_offset") >= F.col("committed_offset"))
    return joined.where(keep).drop("committed_offset")


def log_resume(spark: SparkSession, tables_dir: str, group_id: str = "alerts-app",
               topic: str = "sensor_readings", offsets: DataFrame | None = None) -> DataFrame:
    """What a named consumer group reads next: records after its commits (default: those of ``reader_offsets``)."""
    committed = group_offsets(offsets if offsets is not None else read_table(spark, tables_dir, "reader_offsets"), group_id, topic)
    new = resume_after(read_table(spark, tables_dir, topic), committed)
    return distinct_records(new).select(*TABLES[topic].fieldNames())


def next_offsets(log: DataFrame, topic: str) -> DataFrame:
    """Per log partition, the offset after the last record: ``max + 1``."""
    return (log.groupBy("log_partition")
            .agg((F.max("log_offset") + 1).alias("end_offset"))
            .withColumn("topic", F.lit(topic)))


def commit_positions(offsets: DataFrame, ends: DataFrame, commit_ts=None) -> DataFrame:
    """New commits after every group consumed its topic to the end.

    One row per (group, topic, partition) present in the log or in the group's
    old commits; a commit never moves backwards.  Both inputs are bounded by
    groups x partitions.
    """
    commit_ts = commit_ts if commit_ts is not None else F.current_timestamp()
    offsets = offsets.where(F.col("topic").isin(LOG_TABLES))
    old = offsets.groupBy("group_id", "topic", "log_partition").agg(
        F.max("committed_offset").alias("old_offset"))
    groups = old.select("group_id", "topic").distinct()
    fresh = groups.join(ends, "topic")
    merged = fresh.join(old, ["group_id", "topic", "log_partition"], "full_outer")
    return merged.select(
        "group_id", "topic",
        F.col("log_partition").cast("int").alias("log_partition"),
        F.greatest("old_offset", "end_offset").cast("long").alias("committed_offset"),
        commit_ts.alias("commit_ts"),
    )


def commit_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New committed offsets for every consumer group in the offsets table."""
    offsets = read_table(spark, tables_dir, "reader_offsets")
    ends = reduce(DataFrame.unionByName, [
        next_offsets(read_table(spark, tables_dir, t).select(*POSITION), t) for t in LOG_TABLES])
    return commit_positions(offsets, ends)


BACKLOG_SCHEMA = ("group_id string, topic string, log_partition int, committed_offset long, end_offset long, "
                  "pending_records long")


def backlog(log: DataFrame, commits: DataFrame, topic: str, group_ids: list[str]) -> DataFrame:
    """Per consumer group and log partition: commit, log end and records still to read.

    ``pending_records`` counts the distinct records at or after the committed
    offset (all of them without a commit), exact even where offsets have gaps.
    One aggregate over the distinct positions has a count for each group, of which
    there is a handful.  Partitions with a commit but no records keep their row.
    """
    positions = distinct_records(log.select(*POSITION))
    mine = commits.where(F.col("topic") == topic)
    marks = mine.groupBy("log_partition").pivot("group_id", group_ids).agg(F.max("committed_offset"))
    marks = marks.toDF("log_partition", *[f"c{k}" for k in range(len(group_ids))])
    pending = [F.count(F.when(F.col(f"c{k}").isNull() | (F.col("log_offset") >= F.col(f"c{k}")), 1)) for k in range(len(group_ids))]
    seen = positions.join(F.broadcast(marks), "log_partition", "left").groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset"), *[n.alias(f"n{k}") for k, n in enumerate(pending)])
    both = seen.join(marks, "log_partition", "full_outer")
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("group_id"), F.col(f"c{k}").alias("committed_offset"), F.coalesce(f"n{k}", F.lit(0)).alias("pending_records"))
                                 for k, g in enumerate(group_ids)]))
    rows = both.select("log_partition", "end_offset", groups.alias("g")).where("end_offset is not null or g.committed_offset is not null")
    return rows.select("g.group_id", F.lit(topic).alias("topic"), F.col("log_partition").cast("int"), "g.committed_offset", "end_offset",
                       F.col("g.pending_records").cast("long").alias("pending_records"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog of every consumer group on every log topic it has commits for."""
    offsets = read_table(spark, tables_dir, "reader_offsets")
    commits = offsets.groupBy("group_id", "topic", "log_partition").agg(
        F.max("committed_offset").alias("committed_offset"))
    groups: dict[str, list[str]] = {}
    for r in commits.select("topic", "group_id").distinct().collect():
        if r.topic in LOG_TABLES:
            groups.setdefault(r.topic, []).append(r.group_id)
    parts = [backlog(read_table(spark, tables_dir, t), commits, t, sorted(g)) for t, g in sorted(groups.items())]
    if not parts:
        return spark.createDataFrame([], BACKLOG_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def store_offsets(spark: SparkSession, new_commits: DataFrame, offsets_dir: str) -> str:
    """Replace the offsets table atomically by writing a new version.

    The new version is written in full first; it becomes current only when
    Spark has marked it complete, so a reader never sees a half-written set of
    commits and an interrupted write leaves the previous version current.
    """
    from tidepool.streaming.versions import write_attempt

    return write_attempt(new_commits, offsets_dir)


def load_offsets(spark: SparkSession, offsets_dir: str, start: DataFrame | None = None) -> DataFrame:
    """The current (newest complete) version of an offsets table; ``start`` before the first one."""
    from tidepool.streaming.versions import newest_attempt

    path = newest_attempt(spark, offsets_dir)
    if path is not None:
        return spark.read.parquet(path)
    if start is None:
        raise FileNotFoundError(f"no committed offsets under {offsets_dir}")
    return start


def with_commits(offsets: DataFrame, group_id: str, topic: str, reached: DataFrame) -> DataFrame:
    """The offsets table after one group's commit; the rows of other groups and topics stay.

    ``reached`` has ``log_partition`` and ``end_offset``.  A commit never moves backwards, and
    partitions that have no records keep theirs.
    """
    own = (F.col("group_id") == group_id) & (F.col("topic") == topic)
    both = offsets.where(own).select("log_partition", "committed_offset").unionByName(
        reached.select("log_partition", F.col("end_offset").alias("committed_offset")))
    new = both.groupBy("log_partition").agg(F.max("committed_offset").alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "log_partition", "committed_offset",
        F.current_timestamp().alias("commit_ts"))
    return offsets.where(~own).unionByName(new)


def to_log(df: DataFrame, key: F.Column, value: F.Column, record_ts: F.Column,
           client: str | None = None) -> DataFrame:
    """Project rows into the log envelope: key, record time, value and headers.

    With ``client`` every record carries one ``client`` header holding its
    UTF-8 bytes; without it the header list is empty (never null).
    """
    header_type = TABLES["temperature_log"]["headers"].dataType
    headers = (F.array(F.struct(F.lit("client").alias("key"), F.encode(F.lit(client), "UTF-8").alias("value")))
               if client is not None else F.array().cast(header_type))
    return df.select(key.cast("string").alias("record_key"), record_ts.alias("record_ts"),
                     value.alias("value"), headers.alias("headers"))


def append_log(log: DataFrame, out_dir: str) -> None:
    """Append log records to a folder, one subfolder per log partition."""
    log.write.mode("append").partitionBy("log_partition").parquet(out_dir)


# Check SQL (DuckDB) stating what the log queries return; tables are views under their names.

LOG_SCAN_SQL = "SELECT DISTINCT * FROM sensor_readings"

LOG_DEDUP_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, log_partition, COUNT(*) AS stored_rows,
       COUNT(DISTINCT (log_partition, log_offset)) AS distinct_records,
       COUNT(*) - COUNT(DISTINCT (log_partition, log_offset)) AS copies,
       MIN(log_offset) AS min_offset, MAX(log_offset) AS max_offset
FROM {t} GROUP BY log_partition""" for t in LOG_TABLES)

LOG_RESUME_SQL = """
SELECT DISTINCT s.* FROM sensor_readings s
LEFT JOIN (SELECT log_partition, MAX(committed_offset) AS c FROM reader_offsets
           WHERE group_id = 'alerts-app' AND topic = 'sensor_readings' GROUP BY log_partition) o
  USING (log_partition)
WHERE o.c IS NULL OR s.log_offset >= o.c
"""

COMMIT_OFFSETS_SQL = """
WITH ends AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS topic, log_partition, MAX(log_offset) + 1 AS end_offset FROM {t} GROUP BY log_partition"
    for t in LOG_TABLES) + """),
old AS (SELECT group_id, topic, log_partition, MAX(committed_offset) AS old_offset FROM reader_offsets
        GROUP BY ALL),
groups AS (SELECT DISTINCT group_id, topic FROM old),
fresh AS (SELECT g.group_id, g.topic, e.log_partition, e.end_offset FROM groups g JOIN ends e USING (topic))
SELECT coalesce(f.group_id, o.group_id) AS group_id, coalesce(f.topic, o.topic) AS topic,
       coalesce(f.log_partition, o.log_partition) AS log_partition,
       greatest(coalesce(o.old_offset, f.end_offset), coalesce(f.end_offset, o.old_offset)) AS committed_offset
FROM fresh f FULL OUTER JOIN old o
  ON f.group_id = o.group_id AND f.topic = o.topic AND f.log_partition = o.log_partition
"""

CONSUMER_LAG_SQL = """
WITH ends AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS topic, log_partition, MAX(log_offset) + 1 AS end_offset FROM {t} GROUP BY log_partition"
    for t in LOG_TABLES) + """),
pos AS (""" + " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS topic, log_partition, log_offset FROM {t}" for t in LOG_TABLES) + """),
commits AS (SELECT group_id, topic, log_partition, MAX(committed_offset) AS committed_offset
            FROM reader_offsets GROUP BY ALL),
pairs AS (SELECT DISTINCT g.group_id, g.topic, e.log_partition
          FROM (SELECT DISTINCT group_id, topic FROM commits) g JOIN ends e USING (topic)
          UNION SELECT group_id, topic, log_partition FROM commits WHERE topic IN (SELECT topic FROM ends))
SELECT p.group_id, p.topic, p.log_partition, c.committed_offset, e.end_offset,
       (SELECT COUNT(*) FROM pos WHERE pos.topic = p.topic AND pos.log_partition = p.log_partition
          AND (c.committed_offset IS NULL OR pos.log_offset >= c.committed_offset)) AS pending_records
FROM pairs p LEFT JOIN commits c USING (group_id, topic, log_partition)
LEFT JOIN ends e USING (topic, log_partition)
"""
