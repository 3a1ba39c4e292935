import json

from tests.compare import assert_same_rows
from tidepool.operators.codec import decode_tagged
from tidepool.plans import consumers, telemetry
from tidepool.session import run_dir


def test_hourly_runs_deliver_everything_once(spark, sf_small):
    work = run_dir(spark, "runs-test")
    rows = consumers.telemetry_consumer_runs(spark, sf_small, work=work)
    assert_same_rows(rows.drop("run_no"), telemetry.telemetry_v2_consumer(spark, sf_small).toPandas(), ["log_partition", "log_offset"])
    assert rows.select("run_no").distinct().count() > 1
    again = consumers.telemetry_consumer_runs(spark, sf_small, work=work)
    assert_same_rows(again, rows.toPandas(), ["log_partition", "log_offset"])
    assert telemetry.run_consumer(spark, sf_small, "max-temp-app", 2, f"{work}/more", f"{work}/offsets") == {"decoded": 0, "skipped": 0}


def test_upgraded_log_reads_like_the_old_one(spark, sf_small):
    work = run_dir(spark, "upgrade-test")
    upgraded = consumers.telemetry_log_upgrade(spark, sf_small, work)
    reg = telemetry.registry(spark, sf_small)
    decoded = decode_tagged(upgraded, reg).toPandas().set_index(["log_partition", "log_offset"])
    assert set(decoded.error.dropna()) == {"TOMBSTONE"} and set(decoded.version.dropna()) == {3}
    before = telemetry.read_as_version(spark, sf_small).toPandas().set_index(["log_partition", "log_offset"])
    same = decoded.loc[before.index]
    for name in ("id", "temperature", "humidity", "read_at", "record_key"):
        assert (same[name].eq(before[name]) | (same[name].isna() & before[name].isna())).all(), name
    saved = decoded[decoded.error.isna()].drop(before.index)
    values = {(r.log_partition, r.log_offset): r.value for r in telemetry.decoded_readings(spark, sf_small).where("error = 'BAD_MAGIC'").collect()}
    assert len(saved) > 0 and all(json.loads(bytes(values[i]))["temperature"] == r.temperature for i, r in saved.iterrows())
    assert spark.read.parquet(f"{work}/quarantine").count() + upgraded.count() == telemetry.decoded_readings(spark, sf_small).count()
