import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tidepool.plans import jobs, pages, sales
from tidepool.session import run_dir


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_site_boilerplate(spark, data_root, tables):
    want = duckdb_rows(f"{data_root}/{tables}", pages.SITE_BOILERPLATE_SQL)
    assert_same_rows(pages.site_boilerplate(spark, f"{data_root}/{tables}"), want, ["site", "line"])
    assert len(want) > 0


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_sales_summary_corrections(spark, data_root, tables):
    work = run_dir(spark, "corrections-test")
    want = duckdb_rows(f"{data_root}/{tables}", sales.SALES_SUMMARY_CORRECTIONS_SQL)
    assert_same_rows(jobs.sales_summary_corrections(spark, f"{data_root}/{tables}", work), want, ["category", "window_start"], rel=1e-6)
    assert spark.read.parquet(f"{work}/summary-log").count() == len(want) > 0
