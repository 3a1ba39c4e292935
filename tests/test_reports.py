"""Report jobs against plain pandas versions of what they count."""

from collections import Counter

import pandas as pd

from tests import brute
from tests.compare import assert_same_rows
from tidepool.plans import devices, purchases, sensors


def test_quarantine_report_adds_up(spark, sf_mid):
    audited = purchases.table_append_audit(spark, sf_mid).toPandas()
    want = Counter(zip(audited.log_partition, audited.status))
    assert {(r.log_partition, r.status): r.records for r in purchases.purchase_quarantine_report(spark, sf_mid).collect()} == want


def test_reconciliation_against_plain_lookup(spark, sf_mid):
    messages = purchases.table_rows(purchases.audit(spark.read.parquet(f"{sf_mid}/purchase_records.parquet")), purchases.F.lit(None)).toPandas()
    table = brute.table(sf_mid, "purchase_table")
    fields = ["product_id", "category", "quantity", "price"]
    sales = {}
    for row in table.itertuples():
        sales.setdefault(row.transaction_id, []).append(tuple(getattr(row, f) for f in fields))
    sent = {row.transaction_id: tuple(getattr(row, f) for f in fields) for row in messages.itertuples()}
    want = {i: ("UNKNOWN" if i not in sent else "MISSING" if i not in sales else "MATCHED" if sent[i] in sales[i] else "DIFFERENT",
                len(sales.get(i, []))) for i in sent.keys() | sales.keys()}
    assert {r.transaction_id: (r.status, r.table_rows) for r in purchases.purchase_reconciliation(spark, sf_mid).collect()} == want


def test_sensor_health_against_pandas(spark, sf_mid):
    log = brute.distinct(brute.table(sf_mid, "sensor_readings"))
    end = log.record_ts.max()
    want = {}
    for sensor, rows in log[log.sensor_id.notna()].groupby("sensor_id"):
        times = rows.record_ts.sort_values()
        gap = times.diff().max()
        errors = [abs(int(ms) - int(t.timestamp() * 1000 + 0.5)) for ms, t in zip(rows.reading_ms, rows.record_ts) if pd.notna(ms)]
        want[sensor] = (len(rows), int(rows[["temperature", "humidity", "soil_fertility"]].isna().any(axis=1).sum()),
                        None if pd.isna(gap) else round(gap.total_seconds() * 1000), round((end - times.iloc[-1]).total_seconds() * 1000),
                        max(errors, default=None))
    got = sensors.sensor_health_report(spark, sf_mid).collect()
    assert {r.sensor_id: (r.readings, r.unusable, r.longest_silence_ms, r.silent_ms, None if r.max_clock_error_ms is None else int(r.max_clock_error_ms))
            for r in got} == want


def test_episodes_against_a_plain_walk(spark, sf_mid):
    rows = devices.measured(spark, sf_mid).select("record_key", "record_ts", "log_offset", "log_partition", "excess").toPandas()
    want = []
    for key, group in rows.sort_values(["record_ts", "log_offset", "log_partition"]).groupby("record_key"):
        run = None
        for r in group.itertuples():
            if r.excess > 0:
                run = run or dict(log_partition=r.log_partition, log_offset=r.log_offset, record_key=key, started_at=r.record_ts, recovered_at=pd.NaT, readings=0, max_excess=0)
                run.update(last_alert_at=r.record_ts, readings=run["readings"] + 1, max_excess=max(run["max_excess"], r.excess))
            elif run:
                want.append(run | {"recovered_at": r.record_ts})
                run = None
        if run:
            want.append(run)
    want = pd.DataFrame(want)
    want["alert_level"] = ["HIGH" if x >= 5 else "WARNING" for x in want.max_excess]
    got = devices.overheating_episodes(spark, sf_mid)
    assert_same_rows(got, want[got.columns], ["log_partition", "log_offset"])


def test_alert_counts_add_up(spark, sf_mid):
    counts = devices.alert_counts_per_minute(spark, sf_mid).toPandas()
    by_source = counts.groupby("source_type").alerts.sum().to_dict()
    assert by_source == {"sensor": sensors.sensor_alerts_at_record_time(spark, sf_mid).count(), "device": devices.critical_temperature_alerts(spark, sf_mid).count()}
    assert not counts.duplicated(["source_type", "alert_type", "window_start"]).any()
