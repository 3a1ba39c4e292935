"""Each job leaves the outputs that its docstring names."""

import pytest

from tests.compare import assert_same_rows
from tidepool.plans import jobs, purchases, telemetry
from tidepool.session import run_dir
from tidepool.sources.logs import load_offsets, read_table


@pytest.mark.parametrize("job, output, where", [
    ("category_sales_per_minute", "summary-log", "true"), ("critical_temperature_alerts", "alert-log", "true"),
    ("sensor_alert_documents", "alert-log", "true"), ("max_temperature_per_minute", "max-log", "true"), ("log_write", "log", "true"),
    ("log_partition", "log", "true"), ("low_temperature_feed", "cool-log", "true"), ("high_temperature_feed", "hot-log", "true"),
    ("generate_devices", "changelog", "true"), ("device_snapshot", "devices", "true"), ("keyed_text_ingest", "log", "error is null"),
    ("contract_gate", "rejected", "not accepted"), ("table_append_audit", "quarantine", "status != 'ADMITTED'"),
    ("decode_records", "quarantine", "error is not null and error != 'TOMBSTONE'"), ("category_summary_per_minute", "summary", "true"),
])
def test_outputs_hold_the_rows(spark, sf_small, job, output, where):
    work = run_dir(spark, "job-test")
    rows = getattr(jobs, job)(spark, sf_small, work=work)
    assert spark.read.parquet(f"{work}/{output}").count() == rows.where(where).count() > 0


def test_documents_counts_and_marks(spark, sf_small):
    work = run_dir(spark, "job-test")
    alerts = jobs.sensor_alert_documents(spark, sf_small, f"{work}/a").count()
    assert spark.read.json(f"{work}/a/documents").count() == alerts
    encoded = jobs.encode_sensor_readings(spark, sf_small, f"{work}/b").count()
    assert spark.read.parquet(f"{work}/b/skipped").first()[0] + encoded == jobs.log_scan(spark, sf_small).count() == spark.table("sensor_readings_log").count()
    assert jobs.table_increment(spark, sf_small, f"{work}/c").count() > 0
    assert purchases.MarkStore(spark, f"{work}/c/marks").load(purchases.EPOCH)[0] == 1
    assert jobs.table_increment(spark, sf_small, f"{work}/c").count() == 0


def test_consumers_and_commits(spark, sf_small):
    work = run_dir(spark, "job-test")
    first = jobs.telemetry_v2_consumer(spark, sf_small, f"{work}/v2")
    assert_same_rows(first, telemetry.telemetry_v2_consumer(spark, sf_small).toPandas(), ["log_partition", "log_offset"])
    assert jobs.telemetry_v2_consumer(spark, sf_small, f"{work}/v2").count() == first.count()
    assert jobs.log_resume(spark, sf_small, f"{work}/resume").count() > 0
    assert jobs.log_resume(spark, sf_small, f"{work}/resume").count() == 0
    others = "group_id != 'alerts-app' or topic != 'sensor_readings'"
    kept = load_offsets(spark, f"{work}/resume/offsets").where(others).count()
    assert kept == read_table(spark, sf_small, "reader_offsets").where(others).count()


def test_ingest_and_copies(spark, sf_small):
    work = run_dir(spark, "job-test")
    admitted = purchases.table_append_audit(spark, sf_small).where("status = 'ADMITTED'").count()
    assert jobs.purchase_ingest(spark, sf_small, f"{work}/i").count() == admitted == jobs.purchase_ingest(spark, sf_small, f"{work}/i").count()
    report = jobs.log_dedup_report(spark, sf_small, f"{work}/d").where("table_name = 'sensor_readings'").agg({"distinct_records": "sum"}).first()[0]
    assert spark.read.parquet(f"{work}/d/sensor_readings").count() == report
