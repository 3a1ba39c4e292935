import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tidepool.functions.murmur2 import key_partition, key_partition_expr, murmur2
from tidepool.operators.codec import ntz_from_millis
from tidepool.plans import purchases, users
from tidepool.sources import logs
from tests import brute
from tests.compare import assert_same_rows, duckdb_rows


def _murmur2(data: bytes) -> int:
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = (0x9747B28C ^ len(data)) & mask
    n4 = len(data) // 4
    for i in range(n4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = ((h * m) & mask) ^ k
    rest = data[4 * n4:]
    if len(rest) == 3:
        h ^= rest[2] << 16
    if len(rest) >= 2:
        h ^= rest[1] << 8
    if len(rest) >= 1:
        h ^= rest[0]
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


def test_murmur2_matches_python(spark):
    from pyspark.sql import functions as F

    keys = ["", "a", "ab", "abc", "abcd", "abcde", "tx12345", "résumé – º", "x" * 77, "21", "foobar"]
    rows = (spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
            .select("k", murmur2(F.col("k")).alias("h"), key_partition(F.col("k"), 6).alias("p"),
                    key_partition_expr(F.col("k"), 6).alias("q")).collect())
    got = {r.k: (r.h, r.p, r.q) for r in rows}
    for k in keys:
        h = _murmur2(k.encode("utf-8"))
        assert got[k] == (h, (h & 0x7FFFFFFF) % 6, (h & 0x7FFFFFFF) % 6), k
    assert got[None] == (None, None, None)
    assert got["foobar"][0] == -790332482 and got["21"][0] == -973932308


def test_log_partition_layout(spark, sf_mid):
    got = purchases.log_partition(spark, sf_mid).toPandas()
    table = brute.table(sf_mid, "purchase_table")
    assert len(got) == len(table)
    for p, rows in got.groupby("log_partition"):
        rows = rows.sort_values(["txn_ts", "transaction_id"])
        assert list(rows.log_offset) == list(range(len(rows)))
    sample = got.drop_duplicates("transaction_id").head(200)
    for r in sample.itertuples():
        assert r.log_partition == (_murmur2(r.transaction_id.encode()) & 0x7FFFFFFF) % 6


def test_log_write_records(spark, sf_small):
    import json

    got = purchases.log_write(spark, sf_small).toPandas()
    table = brute.table(sf_small, "purchase_table")
    assert len(got) == len(table)
    r = got.iloc[0]
    assert r.headers[0]["key"] == "client" and bytes(r.headers[0]["value"]) == b"purchase-writer"
    body = json.loads(r.value)
    assert set(body) == {"transaction_id", "product_id", "category", "quantity", "price", "txn_ts"}
    assert body["transaction_id"] == r.record_key
    assert body["txn_ts"] == int(pd.Timestamp(r.record_ts).value // 10 ** 6)
    assert got.groupby("record_key").log_partition.nunique().max() == 1


def test_table_increment_matches_sql(spark, sf_mid):
    got = purchases.table_increment(spark, sf_mid)
    want = duckdb_rows(sf_mid, purchases.TABLE_INCREMENT_SQL)
    assert_same_rows(got, want, ["transaction_id", "txn_ts"])
    none = purchases.table_increment(spark, sf_mid, mark=dt.datetime(2030, 1, 1), now=dt.datetime(2030, 1, 2))
    assert none.count() == 0


def test_poll_series_bruteforce(spark, sf_mid):
    got = purchases.purchase_poll_series(spark, sf_mid).toPandas()
    table = brute.table(sf_mid, "purchase_table")
    ts = table.txn_ts.dt.tz_convert("UTC").dt.tz_localize(None)
    mark = pd.Timestamp("1970-01-01")
    rows = []
    for k in range(1, 9):
        upper = pd.Timestamp("2026-03-02 06:00:00") + pd.Timedelta(hours=k) - pd.Timedelta(seconds=5)
        sel = (ts > mark) & (ts < upper)
        for tid, t in zip(table.transaction_id[sel], ts[sel]):
            rows.append((tid, t, k))
        if sel.any():
            mark = max(mark, ts[sel].max())
    want = pd.DataFrame(rows, columns=["transaction_id", "txn_ts", "poll_no"])
    assert len(got) == len(want)
    assert not got.duplicated(["transaction_id", "txn_ts"]).any()
    assert_same_rows(purchases.purchase_poll_series(spark, sf_mid), want, ["transaction_id", "txn_ts"])


def test_audit_matches_sql(spark, sf_mid):
    got = purchases.table_append_audit(spark, sf_mid)
    want = duckdb_rows(sf_mid, purchases.TABLE_APPEND_AUDIT_SQL)
    assert_same_rows(got, want, ["log_partition", "log_offset"])
    statuses = set(got.toPandas().status)
    assert {"ADMITTED", "NULL_FIELD", "TOO_LONG", "BAD_PRICE", "KEY_CLASH"} <= statuses


def test_ingest_publishes_admitted(spark, sf_mid):
    got = purchases.purchase_ingest(spark, sf_mid).toPandas()
    audit = purchases.table_append_audit(spark, sf_mid).toPandas()
    assert len(got) == (audit.status == "ADMITTED").sum()
    assert got.transaction_id.is_unique and (got.topic == "sales-transactions").all()
    assert (got.record_key == got.category).all() and got.timestamp.nunique() == 1
    assert ((got.price * 100).round() - got.price * 100).abs().max() < 1e-6


def test_ingest_job_with_poll(spark, sf_small):
    from tidepool.session import run_dir

    work = run_dir(spark, "ingest-test")
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(minutes=1)
    purchases.run_ingest(spark, sf_small, work, now=later)
    published = spark.read.parquet(f"{work}/sales-transactions")
    admitted = purchases.table_append_audit(spark, sf_small).where("status = 'ADMITTED'").count()
    assert published.count() == admitted
    purchases.run_ingest(spark, sf_small, work, now=later + dt.timedelta(hours=1))
    assert spark.read.parquet(f"{work}/sales-transactions").count() == admitted  # a rerun loads and publishes nothing anew


def test_user_tables(spark, sf_mid):
    got = users.user_tables_sync(spark, sf_mid)
    want = duckdb_rows(sf_mid, users.USER_TABLES_SYNC_SQL)
    assert_same_rows(got, want, ["registertime", "userid", "regionid", "gender"])
    assert dict(got.dtypes)["registertime"] == "timestamp"


def test_latest_registrations_matches_sql(spark, sf_mid):
    got = users.latest_registrations(spark, sf_mid)
    want = duckdb_rows(sf_mid, users.LATEST_REGISTRATIONS_SQL)
    assert_same_rows(got, want, ["rank"])


def test_latest_registrations_with_copies(spark):
    # Registrations made up for this test: one record delivered 31 times and a null time.
    rows = [(0, i, 1000 + i, f"User_{i}", "Region_1", "MALE") for i in range(5)]
    rows += [rows[-1]] * 30 + [(1, 0, None, "User_0", None, None)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, registertime long, userid string, "
                                     "regionid string, gender string")
    got = users.newest(df, 3).collect()
    assert [r.registertime for r in got] == [1004, 1003, 1002] and [r.rank for r in got] == [1, 2, 3]


def test_table_evolve_adds_columns_only(spark, sf_small):
    table = users.table_evolve(spark, sf_small)
    assert dict(table.dtypes)["registertime"] == "bigint" and "registered_at" in table.columns
    assert table.count() == logs.log_scan(spark, sf_small, "user_signups").count()
    from tidepool.session import run_dir
    from tidepool.sources.tables import ColumnTypeChange, SinkTable

    sink = SinkTable(spark, run_dir(spark, "evolve-test"), "t")
    sink.append(spark.createDataFrame([(1, "a")], "x long, y string"))
    sink.append(spark.createDataFrame([(2, "b", 3.0)], "x long, y string, z double"))
    assert [f.name for f in sink.schema().fields] == ["x", "y", "z"] and sink.read().count() == 2
    try:
        sink.append(spark.createDataFrame([("bad",)], "x string"))
        raise AssertionError("type change accepted")
    except ColumnTypeChange:
        pass


def test_every_time_that_fits_is_converted_and_the_rest_has_a_reason(spark):
    # Registration times made up for this test: one normal, one beyond year 9999, one that no timestamp can hold.
    df = spark.createDataFrame([(1, 1519269649108), (2, 9_000_000_000_000_000), (3, 10_000_000_000_000_000), (4, None)], "n int, registertime long")
    times = users.convert_timestamp(df, "registertime").select(F.unix_millis("registertime"), ntz_from_millis(F.lit(9_000_000_000_000_000)).cast("string"))
    got = times.collect()
    assert [r[0] for r in got] == [1519269649108, 9_000_000_000_000_000, None, None] and got[0][1] == "+287168-08-24 16:00:00"
    assert [(r.reason, r.records) for r in users.unconverted(df, "registertime").collect()] == [("OUT_OF_RANGE", 1)]
