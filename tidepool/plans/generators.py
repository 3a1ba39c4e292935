"""Synthetic stand-ins for the landed tables, built from field rules.

Each generator takes its size and time range from the table it stands in for
(row count, earliest time), so generated data grows with the real data, and
follows the field rules of the producer that writes that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.generate import Iteration, Options, Range, Regex, generate
from tidepool.sources.logs import read_table

DEFAULT_SEED = 42

# How many values a generated device's firmware and model, and its coordinates, are chosen from.
DEVICE_KINDS, DEVICE_PLACES = 5, 15
# The shop's six product categories.
PURCHASE_CATEGORIES = ("irrigation", "seedlings", "fertilizer", "tools", "feed", "greenhouse")
USER_GENDERS = ("MALE", "FEMALE", "OTHER")
USERS_FROM_MS = int(dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def device_rules(n: int, firmware: list[str], models: list[str], latitudes: list[float], longitudes: list[float]) -> dict:
    return {
        "id": Iteration(start=1, step=1, max=n),
        "serial": Regex("SN[A-Z0-9]{8}"),
        "firmware": Options(tuple(firmware)),
        "model": Options(tuple(models)),
        "temperature_threshold": Range(35, 40, "int"),
        "latitude": Options(tuple(latitudes)),
        "longitude": Options(tuple(longitudes)),
    }


def observed_options(values: DataFrame, column: str, size: int, filler) -> list:
    """The ``size`` smallest distinct values of a column; ``filler(k)`` makes up for missing ones."""
    found = [r[0] for r in values.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).limit(size).collect()]
    made = (value for value in map(filler, range(size * 2)) if value not in found)
    return found + [next(made) for _ in range(size - len(found))]


def generate_devices(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Device master rows for ids 1..n, in the shape of the device changelog's device struct.

    Firmware, models and coordinates are chosen from values that the changelog holds.
    """
    known = read_table(spark, tables_dir, "device_changelog").select("device.*")
    rules = device_rules(
        n, observed_options(known, "firmware", DEVICE_KINDS, "v{}.0".format), observed_options(known, "model", DEVICE_KINDS, "model-{}".format),
        observed_options(known, "latitude", DEVICE_PLACES, float), observed_options(known, "longitude", DEVICE_PLACES, float))
    return generate(spark, n, seed, rules).drop("i")


def write_device_changelog(devices_df: DataFrame, out_dir: str) -> None:
    """Write generated devices as a changelog keyed by id as text."""
    (devices_df.select(F.col("id").cast("string").alias("record_key"), F.struct(*devices_df.columns).alias("device"))
     .repartition("record_key").write.mode("append").parquet(out_dir))


def sensor_rules(start_ms: int, step_ms: int = 1000) -> dict:
    return {
        "sensor_id": Regex("sensor_[0-9]{5}"),
        "reading_ms": Iteration(start=start_ms, step=step_ms),
        "temperature": Range(15.0, 50.0, "float"),
        "humidity": Range(10.0, 80.0, "float"),
        "soil_fertility": Range(30.0, 90.0, "float"),
    }


def sensor_readings(spark: SparkSession, n: int, seed: int, start_ms: int, step_ms: int = 1000) -> DataFrame:
    rows = generate(spark, n, seed, sensor_rules(start_ms, step_ms))
    return rows.select("i", F.col("sensor_id").alias("record_key"), "sensor_id", "reading_ms", "temperature",
                       "humidity", "soil_fertility")


def generate_sensor_readings(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many readings as the sensor log holds, one per second from its first record."""
    log = read_table(spark, tables_dir, "sensor_readings")
    stats = log.agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_millis("record_ts")).alias("start")).first()
    return sensor_readings(spark, stats.n, seed, stats.start or 0)


def purchase_rules(categories=PURCHASE_CATEGORIES) -> dict:
    return {
        "transaction_id": Regex("tx[1-9]{5}"),
        "product_id": Regex("prod_[1-9]{3}"),
        "category": Options(tuple(categories)),
        "quantity": Range(1, 10, "int"),
        "price": Range(10.0, 200.0, "float"),
    }


def purchases(spark: SparkSession, n: int, seed: int, categories=PURCHASE_CATEGORIES) -> DataFrame:
    rows = generate(spark, n, seed, purchase_rules(categories))
    return rows.select("i", F.col("transaction_id").alias("record_key"), "transaction_id", "product_id",
                       "category", "quantity", "price")


def generate_purchases(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many raw purchase messages as the purchase log holds."""
    n = read_table(spark, tables_dir, "purchase_records").count()
    return purchases(spark, n, seed)


def user_rules(t0: int, t1: int) -> dict:
    return {
        "registertime": Range(t0, t1, "long"),
        "userid": Regex("User_[1-9]"),
        "regionid": Regex("Region_[1-9]"),
        "gender": Options(USER_GENDERS),
    }


def users(spark: SparkSession, n: int, seed: int, t0: int, t1: int) -> DataFrame:
    return generate(spark, n, seed, user_rules(t0, t1))


def generate_users(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many registrations as the signup log holds, registered from 2017 to its last record."""
    log = read_table(spark, tables_dir, "user_signups")
    stats = log.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_millis("record_ts")).alias("end")).first()
    return users(spark, stats.n, seed, USERS_FROM_MS, (stats.end or USERS_FROM_MS) + 1)
