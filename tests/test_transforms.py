from decimal import Decimal

from pyspark.sql import functions as F

from tidepool.operators import transforms
from tidepool.sources.logs import read_table


def test_best_fit_types(spark):
    df = spark.createDataFrame([(Decimal("12.34"), Decimal("7"), Decimal("123456"), Decimal("12345678901"),
                                 Decimal("1" * 20), "x")],
                               "a decimal(10,2), b decimal(2,0), c decimal(9,0), d decimal(18,0), "
                               "e decimal(20,0), s string")
    got = dict(transforms.fit_numeric(df).dtypes)
    assert got == {"a": "double", "b": "tinyint", "c": "int", "d": "bigint", "e": "decimal(20,0)", "s": "string"}


def test_tap_counts_without_changing_rows(spark, sf_small):
    log = read_table(spark, sf_small, "sensor_readings")
    tapped, obs = transforms.tap(log, "readings", F.count(F.lit(1)).alias("n"))
    rows = tapped.count()
    assert obs.get["n"] == rows == log.count()


def test_bounded_read(spark, sf_small):
    log = read_table(spark, sf_small, "sensor_readings")
    head = transforms.bounded_read(log, 5).collect()
    assert [(r.log_partition, r.log_offset) for r in head] == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4)]
