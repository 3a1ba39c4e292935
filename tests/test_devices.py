import pandas as pd
import pytest

from tidepool.operators.joins import asof_join, interval_copies
from tidepool.plans import devices
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def decoded(sf_mid):
    return brute.decode_all(sf_mid)


def _snapshot(sf_dir):
    log = brute.distinct(brute.table(sf_dir, "device_changelog"))
    log = log[log.record_key.notna()]
    last = log.sort_values(["log_offset", "log_partition"]).groupby("record_key").tail(1)
    live = last[last.device.notna()]
    rows = []
    for r in live.itertuples():
        d = r.device
        rows.append(dict(record_key=r.record_key, log_partition=r.log_partition, log_offset=r.log_offset,
                         record_ts=r.record_ts, **{k: d[k] for k in devices.DEVICE_FIELDS}))
    return pd.DataFrame(rows, columns=devices.SNAPSHOT_COLUMNS)


def test_snapshot_bruteforce(spark, sf_mid):
    assert_same_rows(devices.device_snapshot(spark, sf_mid), _snapshot(sf_mid), ["record_key"])


def test_enrichment_bruteforce(spark, sf_mid, decoded):
    snap = _snapshot(sf_mid)
    ok = decoded[decoded.error.isna() & decoded.record_key.notna()]
    want = ok.merge(snap[["record_key", "serial", "model", "firmware", "temperature_threshold"]], on="record_key")
    want = want[["log_partition", "log_offset", "record_key", "id", "temperature", "serial", "model", "firmware",
                 "temperature_threshold"]]
    assert_same_rows(devices.device_enrichment(spark, sf_mid), want, ["log_partition", "log_offset"])


def _alerts(sf_dir, decoded):
    dev = brute.distinct(brute.table(sf_dir, "device_changelog"))
    dev = dev[dev.record_key.notna()]
    by_key = {}
    for r in dev.itertuples():
        by_key.setdefault(r.record_key, []).append((r.record_ts, r.log_offset, r.log_partition, r.device))
    for rows in by_key.values():
        rows.sort(key=lambda x: (x[0], x[1], x[2]))
    out = []
    ok = decoded[decoded.error.isna() & decoded.record_key.notna()]
    for r in ok.itertuples():
        best = None
        for row in by_key.get(r.record_key, []):
            if row[0] <= r.record_ts:
                best = row
            else:
                break
        if best is None or best[3] is None or pd.isna(best[3]["temperature_threshold"]):
            continue
        excess = int(r.temperature) - int(best[3]["temperature_threshold"])
        if excess <= 0:
            continue
        out.append(dict(log_partition=r.log_partition, log_offset=r.log_offset, record_key=r.record_key,
                        id=r.id, temperature=r.temperature,
                        temperature_threshold=int(best[3]["temperature_threshold"]), excess=excess,
                        alert_level="HIGH" if excess >= 5 else "WARNING"))
    return pd.DataFrame(out)


def test_asof_alerts_bruteforce(spark, sf_mid, decoded):
    got = devices.critical_temperature_alerts(spark, sf_mid).drop("alert_timestamp")
    assert_same_rows(got, _alerts(sf_mid, decoded), ["log_partition", "log_offset"])


def test_asof_bucket_size_does_not_change_result(spark, sf_mid):
    from tidepool.sources.logs import read_table
    log = read_table(spark, sf_mid, "temperature_log")
    bounds = devices.time_bounds(log)
    iv = devices.threshold_intervals(read_table(spark, sf_mid, "device_changelog"))
    r = devices.readings(spark, sf_mid)
    a = devices.grade_readings(r, iv, bounds, bucket_ms=60_000).drop("alert_timestamp")
    b = devices.grade_readings(r, iv, bounds, bucket_ms=6 * 3600_000).drop("alert_timestamp")
    rows_a = sorted(tuple(r) for r in a.collect())
    rows_b = sorted(tuple(r) for r in b.collect())
    assert rows_a == rows_b and rows_a


def test_changing_table_cases(spark):
    """Threshold 35 from t=10, 38 from t=30, deleted at t=50; readings of 40 (all made up for this test)."""
    from datetime import datetime, timedelta

    t0 = datetime(2026, 3, 2, 6, 0, 0)

    def at(seconds):
        return t0 + timedelta(seconds=seconds)

    schema = "record_key string, record_ts timestamp, log_offset long, log_partition int, device struct<temperature_threshold:int>"
    log = spark.createDataFrame([("7", at(10), 0, 0, (35,)), ("7", at(30), 1, 0, (38,)), ("7", at(50), 2, 0, None)],
                                schema)
    readings = spark.createDataFrame(
        [(0, i, "7", 7, 40, at(s)) for i, s in enumerate([5, 10, 30, 60])],
        "log_partition int, log_offset long, record_key string, id int, temperature int, record_ts timestamp")
    got = devices.grade_readings(readings, devices.threshold_intervals(log),
                                 (int(at(0).timestamp() * 1000) + 0, int(at(60).timestamp() * 1000)))
    levels = {r.log_offset: r.alert_level for r in got.collect()}
    assert levels == {1: "HIGH", 2: "WARNING"}


def test_interval_bucket_size_does_not_change_result(spark, sf_mid):
    from tidepool.operators.joins import validity_intervals
    from tidepool.sources.logs import distinct_records, read_table

    log = distinct_records(read_table(spark, sf_mid, "device_changelog")).select(
        "record_key", "record_ts", "log_offset", "log_partition")
    cols = ["record_key", "log_offset", "log_partition", "valid_from", "valid_to"]
    whole = sorted(map(tuple, validity_intervals(log, "record_key", "record_ts", ["log_offset", "log_partition"],
                                                 bucket_ms=10 ** 12).select(*cols).collect()))
    small = sorted(map(tuple, validity_intervals(log, "record_key", "record_ts", ["log_offset", "log_partition"],
                                                 bucket_ms=60_000).select(*cols).collect()))
    assert whole == small and len(whole) > 100
    assert sum(1 for r in whole if r[4] is None) == log.where("record_key is not null").select("record_key").distinct().count()


def test_threshold_history_matches_sql(spark, sf_mid):
    from tests.compare import duckdb_rows

    got = devices.device_threshold_history(spark, sf_mid)
    want = duckdb_rows(sf_mid, devices.DEVICE_THRESHOLD_HISTORY_SQL)
    assert_same_rows(got, want, ["record_key", "valid_from", "log_partition", "log_offset"])


def test_old_device_changes_make_no_copies(spark):
    # A device table with years of changes and one hour of readings, made up for this test.
    day = 86_400_000
    changes = spark.range(3000).selectExpr("'7' AS record_key", f"timestamp_millis(id * {day}) AS valid_from",
                                           f"timestamp_millis((id + 1) * {day}) AS valid_to", "cast(id AS int) AS threshold")
    lo = 2000 * day
    readings = spark.range(60).selectExpr("'7' AS record_key", f"timestamp_millis({lo} + id * 60000) AS record_ts")
    joined = asof_join(readings, changes, "record_key", "record_ts", (lo, lo + 59 * 60_000))
    assert [r.threshold for r in joined.collect()] == [2000] * 60
    always = changes.selectExpr("record_key", "timestamp_millis(0) AS valid_from", "CAST(NULL AS timestamp) AS valid_to", "threshold").limit(1)
    years = asof_join(readings.limit(1), always, "record_key", "record_ts", (0, 3000 * day))
    assert years.count() == 1
    assert interval_copies(changes, (lo, lo + 59 * 60_000), 900_000)[0].count() <= 6
    assert interval_copies(changes, (0, 3000 * day), 900_000)[0].count() <= 3000 + 96
