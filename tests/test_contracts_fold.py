import pandas as pd

from tidepool.plans import telemetry
from tests import brute


def test_fold_matches_sequential(spark, sf_mid):
    decoded = brute.decode_all(sf_mid)
    ok = decoded[decoded.error.isna() & decoded.record_key.notna()].copy()
    ok["ws"] = ok.record_ts.dt.floor("min").dt.tz_localize(None) if ok.record_ts.dt.tz is not None else ok.record_ts.dt.floor("min")
    want = {}
    for (k, ws), g in ok.sort_values(["log_offset", "log_partition"]).groupby(["record_key", "ws"]):
        s = 0.0
        for x in g.temperature:
            s = 0.5 * x + 0.5 * s
        want[(k, ws)] = (len(g), s)
    readings = telemetry.decoded_readings(spark, sf_mid).where("error is null and record_key is not null")
    for chunk in (4096, 3):
        got = telemetry.smoothed_per_minute(readings, chunk_offsets=chunk).collect()
        assert len(got) == len(want)
        for r in got:
            n, s = want[(r.record_key, pd.Timestamp(r.window_start))]
            assert r.records == n and abs(r.smoothed_temperature - s) < 1e-9


def test_a_fold_that_cannot_be_merged(spark):
    """Made-up readings: how often an alarm starts that rings from 30 degrees on until it is below 20, over many Arrow batches."""
    import random

    from tidepool.operators.fold import ordered_fold

    def step(state, reading):
        starts, rings = divmod(state, 2)
        return 2 * (starts + (reading >= 30 and not rings)) + (reading >= 30 or (rings == 1 and reading >= 20))

    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.8 else f"d{rng.randrange(9)}", k, rng.randrange(40)) for k in range(5000)] + [(None, 1, 35)]
    log = spark.createDataFrame(rows, "device string, log_offset bigint, temperature int").selectExpr("*", "timestamp_seconds(log_offset div 3000 * 60) AS record_ts").repartition(7)
    want = {}
    for device, offset, reading in rows:
        key = device, offset // 3000 * 60_000
        want[key] = (want.get(key, (0, 0))[0] + 1, step(want.get(key, (0, 0))[1], reading))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = ordered_fold(log, ["device"], "record_ts", ["log_offset"], log.temperature, step, 0, "bigint").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.device, r.window_start_ms): (r.records, r.result) for r in got} == want
