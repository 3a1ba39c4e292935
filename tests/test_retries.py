"""A retried micro-batch must change nothing."""

from tidepool.plans import sales
from tidepool.session import run_dir
from tidepool.sources.logs import read_table
from tidepool.streaming.replay import offset_slices
from tidepool.streaming.sales import exact_sales_batches
from tidepool.streaming.versions import BatchOutput, BatchVersions
from tests.compare import assert_same_rows


def test_retried_batches_leave_the_summary_unchanged(spark, sf_small):
    work = run_dir(spark, "retry-test")
    sliced = offset_slices(read_table(spark, sf_small, "purchase_records"), 3).persist()
    each, sums, changes = exact_sales_batches(spark, work)
    for batch_id in range(3):
        batch = sliced.where(f"_slice = {batch_id}").drop("_slice")
        each(batch, batch_id)
        each(batch, batch_id)  # the same batch delivered again after a failure
    got = sales.finish_sales(sums.read())
    want = sales.category_sales_per_minute(spark, sf_small).toPandas()
    assert_same_rows(got, want, ["category", "window_start"], rel=0)
    per_batch = {p.rsplit("batch=", 1)[1].split("/")[0] for p in changes.paths()}
    assert len(per_batch) == 3 and len(changes.paths()) == 3


def test_state_stays_level_over_many_batches(spark):
    """Made-up purchases of two log partitions, ten minutes in each batch; a third partition starts late, far behind."""
    rows = [(b, p, 600 * b + k, f"2026-03-02 {6 + b // 6:02}:{b % 6}{k // 60}:{k % 60:02}") for b in range(12) for p in (0, 1) for k in range(0, 600, 30)]
    rows += [(8, 2, k, f"2026-03-02 06:0{k}:10") for k in range(3)] + [(b, 2, 10 * b, f"2026-03-02 {6 + b // 6:02}:{b % 6}9:50") for b in range(8, 12)]
    log = spark.createDataFrame(rows, "b int, log_partition int, log_offset bigint, at string").selectExpr(
        "b", "log_partition", "log_offset", "timestamp(at) AS record_ts", "'tools' AS category", "1 AS quantity", "2.5f AS price").persist()
    each, sums, changes = exact_sales_batches(spark, run_dir(spark, "level-test"))
    sizes = []
    for batch_id in range(12):
        each(log.where(f"b = {batch_id}").drop("b"), batch_id)
        sizes.append(sums.open.latest().count())
    assert max(sizes) <= 2 and sums.closed.read(sums.schema).count() > 100
    assert_same_rows(sales.finish_sales(sums.read()), sales.sales_per_minute(log.drop("b")).toPandas(), ["category", "window_start"], rel=0)
    again = changes.read("category string, window_start long, total_quantity long", since=8, before=9).where("window_start < 1772432400000").collect()
    assert sorted(r.total_quantity for r in again) == [5, 5, 5]  # four from the first batch and one from the late partition


def test_versions_and_outputs_count_a_batch_once(spark):
    work = run_dir(spark, "versions-test")
    out = BatchOutput(spark, f"{work}/out")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    out.write(0, df)
    out.write(0, df)
    out.write(1, df.limit(1))
    assert out.read("x int").count() == 3
    versions = BatchVersions(spark, f"{work}/state", "x int")
    versions.write(0, df)
    versions.write(1, df.limit(1))
    versions.write(1, df.limit(1))
    assert versions.ids() == [0, 1] and versions.latest().count() == 1 and versions.before(1).count() == 2
