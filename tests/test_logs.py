import pytest

from tidepool.sources import logs
from tests.compare import assert_same_rows, duckdb_rows


def test_log_scan_matches_sql(spark, sf_mid):
    got = logs.log_scan(spark, sf_mid, "sensor_readings", view_name="sensor_readings_scan")
    want = duckdb_rows(sf_mid, logs.LOG_SCAN_SQL)
    assert_same_rows(got, want, ["log_partition", "log_offset"])
    assert spark.sql("SELECT COUNT(*) AS n FROM sensor_readings_scan").first().n == len(want)


def test_log_scan_stream_gives_same_rows(spark, sf_small):
    from tidepool.session import run_dir

    stream = logs.distinct_records(logs.read_table(spark, sf_small, "sensor_readings", streaming=True))
    out = run_dir(spark, "scan-stream")
    q = (stream.writeStream.format("parquet").option("path", f"{out}/data")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/data")
    assert got.count() == logs.log_scan(spark, sf_small).count()


def test_schema_is_enforced(spark, tmp_path):
    # A table file with a wrong column type, made up for this test.
    bad = tmp_path / "sensor_readings.parquet"
    spark.createDataFrame([(1, "x")], "log_partition int, log_offset string").write.parquet(str(bad))
    with pytest.raises(logs.SchemaMismatch):
        logs.read_table(spark, str(tmp_path), "sensor_readings")


def test_dedup_report_matches_sql(spark, sf_mid):
    got = logs.log_dedup_report(spark, sf_mid)
    want = duckdb_rows(sf_mid, logs.LOG_DEDUP_REPORT_SQL)
    assert_same_rows(got, want, ["table_name", "log_partition"])


def test_log_resume_matches_sql(spark, sf_mid):
    got = logs.log_resume(spark, sf_mid)
    want = duckdb_rows(sf_mid, logs.LOG_RESUME_SQL)
    assert_same_rows(got, want, ["log_partition", "log_offset"])


def test_commit_offsets_matches_sql(spark, sf_mid):
    got = logs.commit_offsets(spark, sf_mid).drop("commit_ts")
    want = duckdb_rows(sf_mid, logs.COMMIT_OFFSETS_SQL)
    assert_same_rows(got, want, ["group_id", "topic", "log_partition"])


def test_offsets_replaced_atomically(spark, sf_small):
    from tidepool.session import run_dir

    root = run_dir(spark, "offsets")
    first = logs.commit_offsets(spark, sf_small)
    logs.store_offsets(spark, first, root)
    assert logs.load_offsets(spark, root).count() == first.count()
    logs.store_offsets(spark, first.where("group_id = 'alerts-app'"), root)
    assert logs.load_offsets(spark, root).select("group_id").distinct().count() == 1


def test_consumer_lag_matches_sql(spark, sf_mid):
    got = logs.consumer_lag(spark, sf_mid)
    want = duckdb_rows(sf_mid, logs.CONSUMER_LAG_SQL)
    assert_same_rows(got, want, ["group_id", "topic", "log_partition"])
    resume = logs.log_resume(spark, sf_mid).groupBy("log_partition").count().collect()
    lag = {r.log_partition: r.pending_records for r in got.where("group_id = 'alerts-app'").collect()}
    assert {r.log_partition: r["count"] for r in resume} == {p: n for p, n in lag.items() if n}
