import math
import os

import pandas as pd

from tidepool.functions import avro
from tidepool.plans import console, sensors
from tidepool.sources.lines import parse_reading, split_keyed
from tests import brute
from tests.compare import assert_same_rows, duckdb_rows


def test_alerts_match_sql(spark, sf_mid):
    got = sensors.sensor_alerts_at_record_time(spark, sf_mid)
    want = duckdb_rows(sf_mid, sensors.SENSOR_ALERTS_AT_RECORD_TIME_SQL)
    assert_same_rows(got, want, ["log_partition", "log_offset"])


def test_alert_rule_boundaries(spark):
    # Readings made up for this test: rule boundaries, NaN, nulls and a missing sensor id.
    rows = [(0, 0, "s", 35.0, 20.0), (0, 1, "s", 35.5, 50.0), (0, 2, "s", 35.0, 19.5), (0, 3, "s", 40.0, 10.0),
            (0, 4, "s", float("nan"), 50.0), (0, 5, "s", None, None), (0, 6, None, 40.0, 10.0),
            (0, 7, "s", 20.0, float("nan"))]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, sensor_id string, temperature float, humidity float")
    got = {r.log_offset: (r.alert_type, r.details) for r in sensors.sensor_alerts(df).collect()}
    assert got == {1: ("HIGH_TEMPERATURE", "Temperature exceed 35ºC"),
                   2: ("LOW_HUMIDITY", "humidity below 20%"),
                   3: ("HIGH_TEMPERATURE", "Temperature exceed 35ºC")}


def test_processing_time_alerts_have_same_rows(spark, sf_mid):
    a = sensors.sensor_alert_documents(spark, sf_mid).drop("timestamp")
    b = sensors.sensor_alerts_at_record_time(spark, sf_mid).drop("timestamp")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_encoding_round_trip(spark, sf_mid):
    got = sensors.encode_sensor_readings(spark, sf_mid).toPandas()
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    arrow = pq.read_table(os.path.join(sf_mid, "sensor_readings.parquet"))
    present = None
    for c in sensors.ENCODE_FIELDS:
        m = pc.is_valid(arrow[c])
        present = m if present is None else pc.and_(present, m)
    raw = brute.distinct(arrow.to_pandas())
    full = brute.distinct(arrow.filter(present).to_pandas())
    assert len(got) == len(full)
    assert sensors.skipped_for_nulls(spark, sf_mid) == len(raw) - len(full)
    schema = avro.parse_schema(brute.table(sf_mid, "schema_versions").set_index("schema_id").loc[4, "schema_json"])
    by_pos = full.set_index(["log_partition", "log_offset"])
    for r in got.itertuples():
        v = bytes(r.value)
        assert v[:5] == bytes.fromhex("0000000004")
        decoded = avro.decode_body(v[5:], schema)
        src = by_pos.loc[(r.log_partition, r.log_offset)]
        assert decoded[0] == src.sensor_id and decoded[1] == src.reading_ms
        for x, y in zip(decoded[2:], (src.temperature, src.humidity, src.soil_fertility)):
            assert (math.isnan(x) and math.isnan(y)) or x == y
        if math.isnan(src.temperature):
            assert v[5:].find(bytes.fromhex("0000c07f")) > 0


def test_keyed_ingest_matches_sql(spark, sf_mid):
    got = console.keyed_text_ingest(spark, sf_mid)
    want = duckdb_rows(sf_mid, console.KEYED_TEXT_INGEST_SQL)
    assert_same_rows(got, want, ["line_no"])


def test_latest_line_matches_sql(spark, sf_mid):
    got = console.latest_line_by_key(spark, sf_mid)
    want = duckdb_rows(sf_mid, console.LATEST_LINE_BY_KEY_SQL)
    assert_same_rows(got, want, ["record_key"])


def test_line_edge_cases(spark):
    # Console lines made up for this test, including deliberately broken JSON.
    lines = [(1, "1,{\"id\": 1, \"temperature\": 15}"), (2, ""), (3, "{\"id\": 3, \"temperature\": 4}"),
             (4, " 7 ,{\"id\":7,\"temperature\":22}"), (5, ",{\"id\": 5, \"temperature\": 20}"),
             (6, "8,{\"id\": \"8\", \"temperature\": 9}"), (7, "9,{\"id\": 9, \"temperature\": }"),
             (8, "5,{\"id\": 5, \"temperature\": 17, \"note\": \"réparée\"}"), (9, "no separator")]
    got = {r.line_no: r for r in console.ingest(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert got[1].record_key == "1" and got[1].id == 1 and got[1].temperature == 15
    assert got[2].error == "NO_SEPARATOR" and got[2].record_key is None and got[9].error == "NO_SEPARATOR"
    assert got[3].record_key == "{\"id\": 3" and got[3].id is None
    assert got[4].record_key == " 7 " and got[4].id == 7
    assert got[5].record_key == "" and got[5].temperature == 20
    assert got[6].id is None and got[6].temperature == 9
    assert got[7].id is None and got[7].temperature is None
    assert got[8].temperature == 17 and "réparée" in got[8].value


def test_keyed_log_replay(spark, sf_small):
    from tidepool.session import run_dir

    out = run_dir(spark, "keyed-log-test")
    records = console.keyed_text_ingest(spark, sf_small)
    console.write_keyed_log(records, out)
    replay = console.replay_log(spark, out).toPandas()
    assert list(replay.log_offset) == list(range(len(replay)))
    ok = records.where("error is null").orderBy("line_no").toPandas()
    assert list(replay.record_key) == list(ok.record_key)


def test_minute_summary_matches_sql(spark, sf_mid):
    got = sensors.sensor_minute_summary(spark, sf_mid)
    want = duckdb_rows(sf_mid, sensors.SENSOR_MINUTE_SUMMARY_SQL)
    assert_same_rows(got, want, ["sensor_id", "window_start"], rel=1e-6)


def test_only_one_valid_json_object_is_read(spark):
    # Lines made up for this test: quotes of the wrong kind, further text after the object, lists and numbers.
    lines = ['1,{"id": 1, "temperature": 20}', "2,{'id': 2}", '3,{"id": 3} and more', '4,{"id": 4},{"id": 5}', "6,[6]", "7,7", "8,", '9, {"id": 9} ']
    df = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "line_no long, line string")
    got = split_keyed(df).select("record_key", *parse_reading()).collect()
    assert {r.record_key: r.id for r in got} == {"1": 1, "2": None, "3": None, "4": None, "6": None, "7": None, "8": None, "9": 9}
