import re
from collections import Counter, defaultdict

from tidepool.llm import sharding


def shard(spark, nodes, links, shards):
    frame = sharding.balanced_shards(spark.createDataFrame([(n, "x") for n in nodes], "node bigint, other string"),
                                     spark.createDataFrame(links, "node bigint, hub string"), shards)
    return frame.collect()


def test_shards_are_even_and_keep_groups(spark):
    links = [(k, f"g{k // 4}") for k in range(400)] + [(k, "hot") for k in range(1000, 1700)]
    rows = shard(spark, [*range(1000), *range(1000, 1700), None, 5], links, 12)
    assert len(rows) == 1702
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(12)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    at = {r.node: r.shard for r in rows}
    whole = sum(len({at[n] for n in range(4 * g, 4 * g + 4)}) == 1 for g in range(100))
    assert whole >= 90
    assert len({at[n] for n in range(1000, 1700)}) <= 10  # five shards' worth of rows


def test_a_group_of_many_windows_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_WINDOW", 20)
    rows = shard(spark, range(600), [(k, "large") for k in range(110)] + [(k, f"g{k // 3}") for k in range(150, 300)], 4)
    assert len({r.shard for r in rows if r.node < 110}) == 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(4) for k in range(150)]


def test_no_rows_and_few_rows(spark):
    assert shard(spark, [], [], 4) == []
    assert sorted(r.slot for r in shard(spark, [1, 2], [(1, "a"), (2, "a")], 4)) == [0, 0]


def test_sharding_runs_without_python(spark):
    nodes = spark.range(10).withColumnRenamed("id", "node")
    frame = sharding.balanced_shards(nodes, nodes.selectExpr("node", "node % 3 as hub"), 2)
    assert not re.search("Python|Pandas|Arrow", frame._jdf.queryExecution().executedPlan().toString())
