import re

from tidepool.plans import generators
from tidepool.sources.generate import Iteration, Options, Range, Regex, generate


def test_devices_follow_rules(spark, sf_small):
    df = generators.generate_devices(spark, sf_small).toPandas()
    assert list(df.id) == list(range(1, 101))
    assert df.serial.str.fullmatch(r"SN[A-Z0-9]{8}").all()
    assert df.temperature_threshold.between(35, 39).all()
    assert df.firmware.nunique() == df.model.nunique() == 5
    assert 10 <= df.latitude.nunique() <= 15 and 10 <= df.longitude.nunique() <= 15
    assert not df.isna().any().any()


def test_options_are_made_up_where_the_table_has_too_few(spark):
    # One firmware version, made up for this test.
    known = spark.createDataFrame([("v1.0",), (None,), ("v1.0",)], "firmware string")
    assert generators.observed_options(known, "firmware", 3, "v{}.0".format) == ["v1.0", "v0.0", "v2.0"]


def test_same_rows_however_split(spark):
    rules = generators.purchase_rules()
    a = sorted(map(tuple, generate(spark, 500, 7, rules, num_partitions=1).collect()))
    b = sorted(map(tuple, generate(spark, 500, 7, rules, num_partitions=13).collect()))
    c = sorted(map(tuple, generate(spark, 500, 8, rules, num_partitions=1).collect()))
    assert a == b and a != c


def test_purchases_and_sensors(spark, sf_small):
    p = generators.generate_purchases(spark, sf_small).toPandas()
    assert p.transaction_id.str.fullmatch(r"tx[1-9]{5}").all() and p.product_id.str.fullmatch(r"prod_[1-9]{3}").all()
    assert p.quantity.between(1, 9).all() and ((p.price >= 10) & (p.price < 200)).all()
    assert (p.record_key == p.transaction_id).all() and set(p.category) <= set(generators.PURCHASE_CATEGORIES)
    s = generators.generate_sensor_readings(spark, sf_small).toPandas()
    assert s.sensor_id.str.fullmatch(r"sensor_[0-9]{5}").all()
    assert (s.reading_ms.diff().dropna() == 1000).all()
    for c, lo, hi in (("temperature", 15, 50), ("humidity", 10, 80), ("soil_fertility", 30, 90)):
        assert ((s[c] >= lo) & (s[c] < hi)).all(), c
    u = generators.generate_users(spark, sf_small).toPandas()
    assert u.userid.str.fullmatch(r"User_[1-9]").all() and u.regionid.str.fullmatch(r"Region_[1-9]").all()
    assert set(u.gender) <= {"MALE", "FEMALE", "OTHER"} and (u.registertime >= generators.USERS_FROM_MS).all()


def test_rule_kinds(spark):
    rules = {"k": Iteration(1, 1, 3), "r": Regex("a[0-1]{2}-z"), "o": Options(("x",)), "f": Range(0.0, 1.0, "float")}
    rows = generate(spark, 6, 1, rules).collect()
    assert [r.k for r in rows] == [1, 2, 3, 1, 2, 3]
    assert all(re.fullmatch(r"a[01]{2}-z", r.r) and r.o == "x" and 0 <= r.f < 1 for r in rows)
