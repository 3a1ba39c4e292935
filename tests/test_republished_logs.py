import pytest

from tidepool.operators.windows import indexed_rows
from tidepool.plans import devices, jobs, sensors, telemetry
from tidepool.session import run_dir
from tidepool.sources.logs import read_table
from tidepool.streaming.board import live_alert_board

KEY = ["log_offset", "log_partition"]


def decoded_in_order(spark, tables):
    rows = telemetry.decoded_readings(spark, tables).collect()
    return sorted(rows, key=lambda r: (r.log_offset, r.log_partition))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cool_table_changelog(spark, data_root, tables):
    table, want = {}, []
    for r in decoded_in_order(spark, f"{data_root}/{tables}"):
        if r.record_key is None or r.error not in (None, "TOMBSTONE"):
            continue
        if r.error is None and r.temperature < 30:
            table[r.record_key] = r
            want.append((r.log_partition, r.log_offset, r.record_ts, r.record_key, r.id, r.temperature, False))
        elif table.pop(r.record_key, None):
            want.append((r.log_partition, r.log_offset, r.record_ts, r.record_key, None, None, True))
    work = run_dir(spark, "cool-test")
    got = jobs.cool_table_changelog(spark, f"{data_root}/{tables}", work)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2]) and any(r[-1] for r in want)
    assert spark.read.parquet(f"{work}/cool-table-log").where("value is null").count() == sum(r[-1] for r in want)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_plain_text_log(spark, data_root, tables):
    readings = sorted((r for r in decoded_in_order(spark, f"{data_root}/{tables}") if r.error is None), key=lambda r: (r.record_ts, r.log_partition, r.log_offset))
    want = [(i % 3, i // 3, r.record_ts, r.record_key, f'{{"id":{r.id}, "temperature":{r.temperature}}}') for i, r in enumerate(readings)]
    assert sorted(map(tuple, jobs.plain_text_log(spark, f"{data_root}/{tables}").collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_rows_of_one_moment_are_numbered_by_several_tasks(spark):
    rows = spark.range(0, 40_000, 1, 4).selectExpr("1 AS moment", "id")
    folder = run_dir(spark, "index-test") + "/rows"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert indexed_rows(rows, ["moment", "id"], folder).where("id != row_index").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in spark.read.parquet(folder).selectExpr("shiftright(_place, 33) AS part").groupBy("part").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 20_000


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_live_alert_board(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    newest = {}
    for r in sorted(read_table(spark, folder, "sensor_readings").collect(), key=lambda r: (r.log_offset, r.log_partition)):
        if r.sensor_id is not None:
            newest["sensor", r.sensor_id] = (r.log_partition, r.log_offset, r.record_ts)
    for r in decoded_in_order(spark, folder):
        if r.record_key is not None and r.error in (None, "TOMBSTONE"):
            newest["device", r.record_key] = (r.log_partition, r.log_offset, r.record_ts)
    alerts = {("sensor", r.log_partition, r.log_offset): r.alert_type for r in sensors.sensor_alerts_at_record_time(spark, folder).collect()}
    alerts |= {("device", r.log_partition, r.log_offset): r.alert_level for r in devices.critical_temperature_alerts(spark, folder).collect()}
    want = {(*source, *record, alerts[source[0], *record[:2]]) for source, record in newest.items() if (source[0], *record[:2]) in alerts}
    rows = [tuple(r) for r in live_alert_board(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want and {r[0] for r in rows} == {"sensor", "device"}
