import json

from pyspark.sql import functions as F

from tidepool.plans import devices, sales, sensors, telemetry
from tidepool.session import run_dir
from tidepool.sources.logs import read_table, to_log
from tests.compare import assert_same_rows


def test_summary_sql_equals_dataframe_plan(spark, sf_mid):
    table = read_table(spark, sf_mid, "purchase_table")
    got = sales.summary_sql(spark, table)
    want = sales.category_summary_per_minute(spark, sf_mid).toPandas()
    assert_same_rows(got, want, ["category", "window_start"])


def test_publishers_write_readable_logs(spark, sf_small):
    out = run_dir(spark, "sink-test")
    metrics = telemetry.publish_high_temperatures(spark, sf_small, f"{out}/hot")
    hot = spark.read.parquet(f"{out}/hot")
    assert metrics["passed"] == hot.count() == telemetry.high_temperature_feed(spark, sf_small).count()
    assert hot.where("substring(value, 1, 5) != X'0000000001'").count() == 0

    maxima = telemetry.max_temperature_per_minute(spark, sf_small)
    telemetry.publish_maxima(maxima, f"{out}/max")
    assert spark.read.parquet(f"{out}/max").count() == maxima.count()

    alerts = devices.critical_temperature_alerts(spark, sf_small)
    devices.publish_alerts(alerts, f"{out}/critical")
    first = spark.read.parquet(f"{out}/critical").first()
    if first is not None:
        assert json.loads(first.value)["alert_level"] in ("WARNING", "HIGH")

    sensor_alerts = sensors.sensor_alerts_at_record_time(spark, sf_small)
    sensors.write_alert_log(sensor_alerts, f"{out}/alert-log")
    sensors.write_documents(sensor_alerts, f"{out}/documents")
    docs = spark.read.json(f"{out}/documents")
    assert docs.count() == sensor_alerts.count() and set(docs.columns) == {"sensor_id", "alert_type", "timestamp",
                                                                              "details"}

    summary = sales.category_sales_per_minute(spark, sf_small)
    sales.publish_sales_summary(summary, f"{out}/summary")
    assert spark.read.parquet(f"{out}/summary").where("record_key is null").count() == 0


def test_log_envelope(spark):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    row = to_log(df, df.id, df.v, F.current_timestamp(), client="w").first()
    assert row.record_key == "1" and bytes(row.headers[0].value) == b"w"
    assert to_log(df, df.id, df.v, F.current_timestamp()).first().headers == []
