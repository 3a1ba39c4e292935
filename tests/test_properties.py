"""Property tests over changelogs and logs that hypothesis makes up for each example."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators.changelog import latest_by_key, table_snapshot
from tidepool.operators.lateness import with_stream_time

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

changelog_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", " a", None]), st.integers(0, 3), st.integers(0, 40),
              st.one_of(st.none(), st.integers(-5, 50))),
    min_size=1, max_size=40)


def _dedup_positions(rows):
    seen = {}
    for key, part, off, value in rows:
        seen.setdefault((part, off), (key, part, off, value))
    return list(seen.values())


@SETTINGS
@given(changelog_rows)
def test_snapshot_matches_bruteforce_idempotent_and_partition_free(spark, rows):
    rows = _dedup_positions(rows)
    df = spark.createDataFrame(rows, "k string, p int, o int, v int")
    want = {}
    for key, part, off, value in rows:
        if key is None:
            continue
        if key not in want or (off, part) > (want[key][2], want[key][1]):
            want[key] = (key, part, off, value)
    want = {k: r for k, r in want.items() if r[3] is not None}
    got = table_snapshot(df, "k", "v", ["o", "p"])
    assert {r.k: tuple(r) for r in got.collect()} == want
    again = table_snapshot(got, "k", "v", ["o", "p"])
    assert sorted(map(tuple, again.collect())) == sorted(want.values())
    spread = table_snapshot(df.repartition(7), "k", "v", ["o", "p"])
    assert sorted(map(tuple, spread.collect())) == sorted(want.values())


log_rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(0, 600)), min_size=1, max_size=50)


@SETTINGS
@given(log_rows, st.integers(1, 8))
def test_stream_time_matches_bruteforce(spark, rows, chunk):
    base = dt.datetime(2026, 3, 2, 6, 0, 0)
    records = {}
    for part, off, sec in rows:
        records.setdefault((part, off), base + dt.timedelta(seconds=sec))
    stored = [(p, o, t) for (p, o), t in records.items()]
    stored += stored[: len(stored) // 3]  # re-delivered copies
    df = spark.createDataFrame(stored, "log_partition int, log_offset long, record_ts timestamp")
    got = {(r.log_partition, r.log_offset): r.stream_time for r in with_stream_time(df, chunk=chunk).collect()}
    assert len(got) == len(records)
    for (p, o), _ in records.items():
        earlier = [t for (p2, o2), t in records.items() if p2 == p and o2 < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


@SETTINGS
@given(changelog_rows)
def test_latest_keeps_tombstones_for_callers(spark, rows):
    rows = _dedup_positions(rows)
    df = spark.createDataFrame(rows, "k string, p int, o int, v int")
    got = latest_by_key(df, "k", ["o", "p"]).collect()
    assert len(got) == len({r[0] for r in rows if r[0] is not None})
