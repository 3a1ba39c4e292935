import pandas as pd
import pytest

from tidepool.plans import telemetry
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def decoded(sf_mid):
    return brute.decode_all(sf_mid)


def test_decode_records_matches_bruteforce(spark, sf_mid, decoded):
    got = telemetry.decode_records(spark, sf_mid)
    want = decoded[telemetry.DECODED_COLUMNS]
    assert_same_rows(got, want, ["log_partition", "log_offset"])
    errors = set(want["error"].dropna())
    assert {"TOMBSTONE", "BAD_MAGIC", "UNKNOWN_SCHEMA", "BAD_BODY"} <= errors


def test_error_summary_totals(spark, sf_mid, decoded):
    got = telemetry.decode_error_summary(spark, sf_mid).toPandas()
    assert got["records"].sum() == len(decoded)
    want = decoded.groupby(["error", "schema_id"], dropna=False).size().reset_index(name="records")
    want["schema_id"] = want["schema_id"].astype("Int64").astype(object)
    assert_same_rows(telemetry.decode_error_summary(spark, sf_mid), want[["error", "schema_id", "records"]],
                     ["error", "schema_id"])


def test_gate_accepts_registered_ids(spark, sf_mid):
    got = telemetry.contract_gate(spark, sf_mid).toPandas()
    log = brute.distinct(brute.table(sf_mid, "temperature_log"))
    assert len(got) == len(log)
    reasons = {}
    for r in log.itertuples():
        tagged = r.value is not None and len(r.value) >= 5 and r.value[0] == 0
        schema_id = int.from_bytes(r.value[1:5], "big", signed=True) if tagged else None
        reasons[r.log_partition, r.log_offset] = (
            None if r.value is None or schema_id in (1, 2, 7) else "UNREGISTERED" if tagged else "NO_SCHEMA_ID")
    assert {"NO_SCHEMA_ID", "UNREGISTERED", None} == set(reasons.values())
    for r in got.itertuples():
        assert r.reason == reasons[r.log_partition, r.log_offset] and r.accepted == (r.reason is None)


def _ok(decoded):
    return decoded[decoded["error"].isna()]


def test_reader_versions(spark, sf_mid, decoded):
    ok = _ok(decoded)
    got = telemetry.read_as_version(spark, sf_mid)
    want = ok[["log_partition", "log_offset", "record_key", "schema_id", "id", "temperature", "humidity", "read_at"]]
    assert_same_rows(got, want, ["log_partition", "log_offset"])
    v1 = telemetry.telemetry_v1_consumer(spark, sf_mid)
    assert_same_rows(v1, ok[["log_partition", "log_offset", "record_key", "id", "temperature"]],
                     ["log_partition", "log_offset"])


def test_v2_consumer_resumes(spark, sf_mid, decoded):
    offsets = brute.table(sf_mid, "reader_offsets")
    mine = offsets[(offsets.group_id == "max-temp-app") & (offsets.topic == "temperature_log")]
    commit = dict(zip(mine.log_partition, mine.committed_offset))
    ok = _ok(decoded)
    keep = [commit.get(p) is None or o >= commit[p] for p, o in zip(ok.log_partition, ok.log_offset)]
    want = ok[keep][["log_partition", "log_offset", "record_key", "id", "temperature", "humidity"]]
    assert_same_rows(telemetry.telemetry_v2_consumer(spark, sf_mid), want, ["log_partition", "log_offset"])


def test_feeds_and_compactions(spark, sf_mid, decoded):
    ok = _ok(decoded)
    cols = ["log_partition", "log_offset", "record_ts", "record_key", "id", "temperature"]
    hot = ok[ok.temperature >= 30][cols]
    assert_same_rows(telemetry.high_temperature_feed(spark, sf_mid), hot, ["log_partition", "log_offset"])
    cool = ok[ok.record_key.notna() & (ok.temperature < 30)][cols]
    assert_same_rows(telemetry.low_temperature_feed(spark, sf_mid), cool, ["log_partition", "log_offset"])
    last = (cool.sort_values(["log_offset", "log_partition"]).groupby("record_key").tail(1)
            [["record_key", "log_partition", "log_offset", "record_ts", "id", "temperature"]])
    assert_same_rows(telemetry.last_cool_reading_by_device(spark, sf_mid), last, ["record_key"])
    usable = decoded[decoded.record_key.notna() & (decoded.error.isna() | (decoded.error == "TOMBSTONE"))]
    current = usable.sort_values(["log_offset", "log_partition"]).groupby("record_key").tail(1)
    now = current[current.error.isna() & (current.temperature < 30)][
        ["record_key", "log_partition", "log_offset", "id", "temperature"]]
    assert_same_rows(telemetry.cool_devices_now(spark, sf_mid), now, ["record_key"])


def test_max_per_minute_bruteforce(spark, sf_mid, decoded):
    d = decoded.sort_values(["log_partition", "log_offset"]).copy()
    ms = d.record_ts.astype("int64") // 10 ** 6 if d.record_ts.dt.tz is None else (
        d.record_ts.dt.tz_convert("UTC").dt.tz_localize(None).astype("int64") // 10 ** 6)
    d["ms"] = ms.values
    d["st"] = d.groupby("log_partition")["ms"].transform(lambda s: s.cummax().shift(1))
    d["ws"] = (d.ms // 60000) * 60000
    late = d.st.notna() & (d.ws + 60000 + telemetry.DEFAULT_GRACE_MS <= d.st)
    adm = d[d.error.isna() & d.record_key.notna() & ~late]
    g = adm.groupby(["record_key", "ws"])["temperature"].max().clip(lower=0).reset_index()
    want = pd.DataFrame({
        "record_key": g.record_key,
        "window_start": pd.to_datetime(g.ws, unit="ms"),
        "window_end": pd.to_datetime(g.ws + 60000, unit="ms"),
        "max_temperature": g.temperature.astype(int),
    })
    assert_same_rows(telemetry.max_temperature_per_minute(spark, sf_mid), want, ["record_key", "window_start"])


def test_json_round_trip(spark, sf_mid):
    rows = telemetry.read_as_version(spark, sf_mid)
    back = telemetry.from_json_values(telemetry.to_json_values(rows))
    joined = rows.alias("a").join(back.alias("b"), ["log_partition", "log_offset"])
    assert joined.count() == rows.count()
    for c in ("id", "temperature", "humidity", "read_at"):
        assert joined.where(f"not (a.{c} <=> b.{c})").count() == 0, c
    assert back.where("_corrupt_record is not null").count() == 0
    # A deliberately broken JSON value, made up for this test.
    bad = rows.sparkSession.createDataFrame([(0, 0, "k", "{broken")], "log_partition int, log_offset long, record_key string, value string")
    parsed = telemetry.from_json_values(bad).first()
    assert parsed["_corrupt_record"] == "{broken" and parsed["id"] is None


def test_run_consumer_commits_after_processing(spark, sf_small):
    from tidepool.session import run_dir
    from tidepool.sources.logs import load_offsets

    work = run_dir(spark, "consumer-test")
    counts = telemetry.run_consumer(spark, sf_small, "max-temp-app", 2, f"{work}/out", f"{work}/offsets")
    written = spark.read.parquet(f"{work}/out")
    assert written.count() == counts["decoded"] == telemetry.telemetry_v2_consumer(spark, sf_small).count()
    log = brute.distinct(brute.table(sf_small, "temperature_log"))
    ends = (log.groupby("log_partition").log_offset.max() + 1).to_dict()
    offsets = brute.table(sf_small, "reader_offsets")
    old = offsets[(offsets.group_id == "max-temp-app") & (offsets.topic == "temperature_log")]
    for p, c in zip(old.log_partition, old.committed_offset):
        ends[p] = max(ends.get(p, c), c)  # a commit never moves backwards

    def commits():
        rows = load_offsets(spark, f"{work}/offsets").toPandas()
        own = (rows.group_id == "max-temp-app") & (rows.topic == "temperature_log")
        assert dict(zip(rows[own].log_partition, rows[own].committed_offset)) == ends
        return set(zip(rows[~own].group_id, rows[~own].topic, rows[~own].log_partition, rows[~own].committed_offset))

    others = offsets[~offsets.index.isin(old.index)]
    assert commits() == set(zip(others.group_id, others.topic, others.log_partition, others.committed_offset))
    assert telemetry.run_consumer(spark, sf_small, "max-temp-app", 2, f"{work}/out", f"{work}/offsets") == {"decoded": 0, "skipped": 0}
    assert spark.read.parquet(f"{work}/out").count() == counts["decoded"]
    commits()
