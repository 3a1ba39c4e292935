from tidepool.plans import devices, sensors, users
from tidepool.streaming import sinks
from tests.compare import assert_same_rows


def test_alert_documents_once(spark, sf_small):
    got = sinks.sensor_alerts_stream_restart(spark, sf_small)
    want = sensors.sensor_alerts_at_record_time(spark, sf_small).drop("timestamp").toPandas()
    assert_same_rows(got.drop("timestamp"), want, ["log_partition", "log_offset"])


def test_users_stream_equals_sync(spark, sf_small):
    got = sinks.user_tables_stream(spark, sf_small)
    want = users.user_tables_sync(spark, sf_small).toPandas()
    assert_same_rows(got, want, ["registertime", "userid", "regionid", "gender"])


def test_device_upsert_equals_snapshot(spark, sf_mid):
    got = sinks.device_table_upsert(spark, sf_mid)
    want = devices.device_snapshot(spark, sf_mid).toPandas()
    assert_same_rows(got, want, ["record_key"])


def test_enrichment_stream_equals_batch_once_table_is_current(spark, sf_small):
    got = sinks.device_enrichment_stream(spark, sf_small)
    want = devices.device_enrichment(spark, sf_small).toPandas()
    assert_same_rows(got, want, ["log_partition", "log_offset"])
