from tidepool.plans import sales
from tests.compare import assert_same_rows, duckdb_rows


def test_category_summary_matches_sql(spark, sf_mid):
    got = sales.category_summary_per_minute(spark, sf_mid)
    want = duckdb_rows(sf_mid, sales.CATEGORY_SUMMARY_PER_MINUTE_SQL)
    assert_same_rows(got, want, ["category", "window_start"])


def test_category_sales_matches_sql(spark, sf_mid):
    got = sales.category_sales_per_minute(spark, sf_mid)
    want = duckdb_rows(sf_mid, sales.CATEGORY_SALES_PER_MINUTE_SQL)
    assert_same_rows(got, want, ["category", "window_start"])


def test_late_records_match_sql(spark, sf_mid):
    got = sales.late_records_dropped(spark, sf_mid)
    want = duckdb_rows(sf_mid, sales.LATE_RECORDS_DROPPED_SQL)
    assert_same_rows(got, want, ["log_partition", "log_offset"])


def test_lateness_profile_matches_sql(spark, sf_mid):
    got = sales.purchase_lateness_profile(spark, sf_mid)
    want = duckdb_rows(sf_mid, sales.LATENESS_PROFILE_SQL)
    assert_same_rows(got, want, ["log_partition", "grace_seconds"])
    rows = got.orderBy("log_partition", "grace_seconds").collect()
    for a, b in zip(rows, rows[1:]):
        if a.log_partition == b.log_partition:
            assert b.dropped <= a.dropped


def test_change_stream_matches_sql(spark, sf_mid):
    got = sales.summary_change_stream(spark, sf_mid)
    want = duckdb_rows(sf_mid, sales.SUMMARY_CHANGE_STREAM_SQL)
    assert_same_rows(got, want, ["transaction_id", "txn_ts"])


def test_first_changes_match_sql(spark, sf_mid):
    got = sales.summary_changes_first_100(spark, sf_mid)
    want = duckdb_rows(sf_mid, sales.SUMMARY_CHANGES_FIRST_100_SQL)
    assert got.count() == 100
    assert_same_rows(got, want, ["transaction_id", "txn_ts"])


def test_stream_time_is_chunk_independent(spark, sf_mid):
    from tidepool.operators.lateness import with_stream_time
    from tidepool.sources.logs import read_table
    log = read_table(spark, sf_mid, "purchase_records").select("log_partition", "log_offset", "record_ts")
    whole = with_stream_time(log).withColumnRenamed("stream_time", "a")
    tiny = with_stream_time(log, chunk=7).withColumnRenamed("stream_time", "b")
    joined = whole.join(tiny, ["log_partition", "log_offset", "record_ts"])
    assert joined.count() == log.dropDuplicates(["log_partition", "log_offset"]).count()
    assert joined.where("not (a <=> b)").count() == 0


def test_sales_tolerate_absurd_prices(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 6, 0, 1)
    # Messages made up for this test: one price far beyond any exact decimal type.
    rows = [(0, 0, t, "k", "x", "p", "feed", 1, 10.5), (0, 1, t, "k", "y", "p", "feed", 2, 3.0e30)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, record_ts timestamp, record_key string, "
                                     "transaction_id string, product_id string, category string, quantity int, "
                                     "price float")
    got = sales.sales_per_minute(df).collect()
    assert len(got) == 1 and got[0].total_quantity == 3
    import numpy as np

    assert got[0].total_sales == 10.5 + float(np.float32(3.0e30))


def test_sensor_lateness_profile_matches_sql(spark, sf_mid):
    got = sales.sensor_lateness_profile(spark, sf_mid)
    want = duckdb_rows(sf_mid, sales.SENSOR_LATENESS_PROFILE_SQL)
    assert_same_rows(got, want, ["log_partition", "grace_seconds"])
