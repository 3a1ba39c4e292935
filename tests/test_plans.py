"""Physical-plan checks: pushdown, pruning, and Python only where it is needed."""

import contextlib
import io

from tidepool.plans import devices, purchases, sales, sensors, telemetry


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_rule_operators_stay_in_the_jvm(spark, sf_small):
    for df in (sensors.sensor_alerts_at_record_time(spark, sf_small),
               sales.category_summary_per_minute(spark, sf_small),
               sales.category_sales_per_minute(spark, sf_small),
               devices.device_snapshot(spark, sf_small)):
        text = plan(df)
        assert "EvalPython" not in text and "MapInPandas" not in text, text


def test_increment_range_reaches_the_scan(spark, sf_small):
    text = plan(purchases.table_increment(spark, sf_small))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThan(txn_ts" in pushed[0] and "LessThan(txn_ts" in pushed[0], pushed


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan(sales.category_summary_per_minute(spark, sf_small))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "transaction_id" not in schema and "product_id" not in schema
    text = plan(sales.late_records_dropped(spark, sf_small))
    assert all("category" not in line for line in text.splitlines() if "ReadSchema" in line)


def test_decode_runs_once_per_plan(spark, sf_small):
    assert plan(telemetry.decode_records(spark, sf_small)).count("ArrowEvalPython (") == 1
    assert plan(telemetry.high_temperature_feed(spark, sf_small)).count("ArrowEvalPython (") == 1
