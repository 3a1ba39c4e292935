from tidepool.plans import sales
from tidepool.sources.logs import read_table
from tidepool.streaming import sales as stream_sales
from tests.compare import assert_same_rows


def test_exact_stream_equals_batch(spark, sf_small):
    got = stream_sales.category_sales_stream(spark, sf_small)
    want = sales.category_sales_per_minute(spark, sf_small).toPandas()
    assert_same_rows(got, want, ["category", "window_start"], rel=0)


def test_upsert_stream_equals_batch(spark, sf_small):
    got = stream_sales.category_summary_upsert(spark, sf_small)
    want = sales.category_summary_per_minute(spark, sf_small).toPandas()
    assert_same_rows(got, want, ["category", "window_start"])
    assert got.groupBy("category", "window_start").count().where("count > 1").count() == 0


def test_watermark_rule_counts_no_sale_twice(spark, sf_small):
    got = stream_sales.late_zero_grace_watermark(spark, sf_small).toPandas()
    everything = sales.sales_per_minute(read_table(spark, sf_small, "purchase_records"), grace_ms=10**12).toPandas().set_index(["category", "window_start"])
    assert len(got) > 0 and not got.duplicated(["category", "window_start"]).any()
    windows = set(zip(got.category, got.window_start))
    assert windows <= set(everything.index)  # only windows that some record falls into
    exact = sales.category_sales_per_minute(spark, sf_small).toPandas()
    on_time = exact.merge(got, on=["category", "window_start"], suffixes=("", "_got"))
    assert (on_time.total_quantity == on_time.total_quantity_got).mean() > 0.5
