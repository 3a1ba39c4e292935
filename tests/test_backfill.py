import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same_rows
from tidepool.plans import backfill, devices, telemetry
from tidepool.session import run_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backfill_equals_the_single_jobs(spark, data_root, tables, monkeypatch):
    tables, work = f"{data_root}/{tables}", run_dir(spark, "backfill-test")
    single = {
        "high": telemetry.high_temperature_feed(spark, tables), "low": telemetry.low_temperature_feed(spark, tables),
        "max": telemetry.max_temperature_per_minute(spark, tables).withColumnRenamed("max_temperature", "temperature"),
        "critical": devices.critical_temperature_alerts(spark, tables)}
    want = pd.concat([rows.groupBy("record_key").agg(
        F.count("*").alias("records"), F.min("temperature").alias("lowest"), F.max("temperature").alias("highest")).toPandas().assign(output=name)
        for name, rows in single.items()])[["output", "record_key", "records", "lowest", "highest"]]
    assert_same_rows(backfill.telemetry_backfill(spark, tables, work), want, ["output", "record_key"])

    def stopped(*_):
        raise RuntimeError("stopped before the commit")

    before = backfill.current_outputs(spark, work).count()
    with monkeypatch.context() as patch:
        patch.setattr(backfill.Commits, "add", stopped)
        with pytest.raises(RuntimeError):
            backfill.telemetry_backfill(spark, tables, work)
    assert backfill.current_outputs(spark, work).count() == before
    assert_same_rows(backfill.telemetry_backfill(spark, tables, work), want, ["output", "record_key"])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_firmware_report_equals_brute_force(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    changes = {}
    log = brute.distinct(brute.table(tables, "device_changelog"))
    for r in log[log.record_key.notna()].sort_values(["record_ts", "log_offset", "log_partition"]).itertuples():
        changes.setdefault(r.record_key, []).append((r.record_ts, r.device))
    found = {}
    decoded = brute.decode_all(tables)
    for r in decoded[decoded.error.isna() & decoded.record_key.notna()].itertuples():
        device = next((d for at, d in reversed(changes.get(r.record_key, [])) if at <= r.record_ts), None)
        if device is not None:
            limit = device["temperature_threshold"]
            excess = 0 if pd.isna(limit) else r.temperature - limit
            found.setdefault((device["firmware"], device["model"]), []).append((r.record_key, excess))
    want = pd.DataFrame([(*key, len({k for k, _ in rows}), len(rows), sum(e > 0 for _, e in rows), sum(e >= 5 for _, e in rows))
                         for key, rows in found.items()], columns=["firmware", "model", "devices", "readings", "alerts", "high_alerts"])
    assert_same_rows(devices.firmware_alert_report(spark, tables), want, ["firmware", "model"])
    assert want.alerts.sum() == devices.critical_temperature_alerts(spark, tables).count()
