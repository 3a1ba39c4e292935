import glob
import os

from tidepool.plans import devices, telemetry
from tidepool.streaming import temperature
from tests.compare import assert_same_rows


def test_max_stream_equals_batch(spark, sf_small):
    got = temperature.max_temperature_stream_restart(spark, sf_small)
    want = telemetry.max_temperature_per_minute(spark, sf_small).toPandas()
    assert_same_rows(got, want, ["record_key", "window_start"])


def test_critical_stream_equals_batch(spark, sf_mid):
    got = temperature.critical_temperature_stream(spark, sf_mid)
    want = devices.critical_temperature_alerts(spark, sf_mid).drop("alert_timestamp").toPandas()
    assert got.groupBy("log_partition", "log_offset").count().where("count > 1").count() == 0
    assert_same_rows(got.drop("alert_timestamp"), want, ["log_partition", "log_offset"])


def test_hot_feed_stream_equals_batch_and_counts_batches(spark, sf_small):
    got = temperature.high_temperature_stream(spark, sf_small)
    want = telemetry.high_temperature_feed(spark, sf_small).toPandas()
    assert_same_rows(got, want, ["log_partition", "log_offset"])
    runs = glob.glob(spark.conf.get("spark.checkpoint.dir").replace("file:", "") + "/tidepool/high-temperature-stream/*")
    counts = temperature.batch_metrics(spark, max(runs, key=os.path.getmtime)).collect()
    assert len(counts) == 4 and sum(r.passed for r in counts) == len(want)
