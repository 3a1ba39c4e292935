import datetime as dt

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tidepool.plans import shop
from tidepool.session import run_dir
from tidepool.sources.keyed import Commits, KeyedTable
from tidepool.sources.logs import read_table

KEY = ["category", "window_start"]


def test_an_upsert_rewrites_only_its_buckets(spark):
    table = KeyedTable(spark, run_dir(spark, "keyed-test"), "name string, n long, note string", ["name"], buckets=8)
    frame = lambda rows: spark.createDataFrame(rows, "name string, n long, note string, gone boolean")
    table.upsert(frame([(f"k{k}", k, "old", False) for k in range(50)]), {"step": 1}, removed="gone")
    before = table.files()
    table.upsert(frame([("k7", 1, "new", False)]), {"step": 2}, add=["n"])
    after = table.files()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    table.upsert(frame([("k8", None, None, True), ("none", None, None, True), ("x", 5, None, None)]), {"step": 3}, removed="gone")
    rows = {r.name: (r.n, r.note) for r in table.read().collect()}
    assert len(rows) == 50 and rows["k7"] == (8, "new") and "k8" not in rows and rows["x"] == (5, None) and table.progress() == {"step": 3}
    table.upsert(frame([]), {"step": 4})
    assert table.read().count() == 50 and table.progress() == {"step": 4}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_summary_equals_its_sql_and_a_rerun_adds_nothing(spark, data_root, tables):
    work, folder = run_dir(spark, "flow-test"), f"{data_root}/{tables}"
    want = duckdb_rows(folder, shop.SALES_MESSAGES_TO_SUMMARY_SQL)
    assert_same_rows(shop.sales_messages_to_summary(spark, folder, work), want, KEY)
    flow = shop.SalesFlow(spark, work)
    counts = [log.read().count() for log in (flow.sales, flow.quarantine, flow.published)]
    assert_same_rows(shop.sales_messages_to_summary(spark, folder, work), want, KEY)
    assert counts == [log.read().count() for log in (flow.sales, flow.quarantine, flow.published)] and counts[0] == counts[2]
    assert sum(counts[:2]) == read_table(spark, folder, "purchase_records").select("log_partition", "log_offset").distinct().count()


@pytest.mark.parametrize("step", range(4))
def test_a_stop_before_any_commit_loses_and_repeats_nothing(spark, sf_small, monkeypatch, step):
    """The flow commits its quarantine, table, log and summary in turn; the next run has more records, some of them below the mark."""
    work, records = run_dir(spark, "flow-test"), read_table(spark, sf_small, "purchase_records")
    add, made = Commits.add, []

    def stopped(self, part, state):
        made.append(part)
        if len(made) > step:
            raise InterruptedError
        add(self, part, state)

    monkeypatch.setattr(Commits, "add", stopped)
    with pytest.raises(InterruptedError):
        shop.sales_messages_to_summary(spark, sf_small, work, records.where("log_partition % 2 = 0 or log_offset < 100"))
    monkeypatch.setattr(Commits, "add", add)
    assert_same_rows(shop.sales_messages_to_summary(spark, sf_small, work), duckdb_rows(sf_small, shop.SALES_MESSAGES_TO_SUMMARY_SQL), KEY)


def test_rows_are_published_once_they_are_old_enough(spark, sf_small):
    flow = shop.SalesFlow(spark, run_dir(spark, "flow-test"))
    records = read_table(spark, sf_small, "purchase_records")
    flow.load(records.where("log_partition = 0"))
    flow.poll(dt.datetime(2026, 3, 2, 8))
    first = flow.published.read()
    assert 0 < first.count() < flow.sales.read().count()
    assert first.where("timestamp > unix_millis(timestamp '2026-03-02 07:59:55')").count() == 0
    flow.load(records)
    flow.poll()
    flow.poll()
    assert flow.published.read().count() == flow.sales.read().count()
