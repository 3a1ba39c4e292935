"""Every batch job over the small odd tables: nulls, repeated rows, repeated keys.

Each job must run and return one row per key.
"""

import os

import pytest

from tidepool.plans import (devices, sales, sensors, telemetry,
                            users)

POS = ["log_partition", "log_offset"]


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


STREAM_EQUALS_BATCH = {
    "category_sales": ("tidepool.streaming.sales", "category_sales_stream", sales.category_sales_per_minute, []),
    "summary_upsert": ("tidepool.streaming.sales", "category_summary_upsert", sales.category_summary_per_minute, []),
    "max_temperature": ("tidepool.streaming.temperature", "max_temperature_stream_restart",
                        telemetry.max_temperature_per_minute, []),
    "critical": ("tidepool.streaming.temperature", "critical_temperature_stream",
                 devices.critical_temperature_alerts, ["alert_timestamp"]),
    "device_table": ("tidepool.streaming.sinks", "device_table_upsert", devices.device_snapshot, []),
    "enrichment": ("tidepool.streaming.sinks", "device_enrichment_stream", devices.device_enrichment, []),
    "hot_feed": ("tidepool.streaming.temperature", "high_temperature_stream", telemetry.high_temperature_feed, []),
    "users_v2": ("tidepool.streaming.sinks", "user_tables_stream", users.user_tables_sync, []),
    "alert_documents": ("tidepool.streaming.sinks", "sensor_alerts_stream_restart", sensors.sensor_alert_documents,
                        ["timestamp"]),
}


@pytest.mark.parametrize("name", sorted(STREAM_EQUALS_BATCH))
def test_stream_equals_batch_on_odd_tables(spark, odd, name):
    import importlib

    module, fn_name, batch_fn, volatile = STREAM_EQUALS_BATCH[name]
    stream = getattr(importlib.import_module(module), fn_name)(spark, odd).drop(*volatile)
    batch = batch_fn(spark, odd).drop(*volatile)
    assert _as_text(stream.collect()) == _as_text(batch.collect())


def _as_text(rows):
    """Rows as sorted text tuples: exact equality, doubles included."""
    return sorted(tuple(str(v) for v in r) for r in rows)
