"""Balanced sharding that keeps linked documents together.

Label propagation under quotas: documents start on a shard by hash; in each round they move to
the shard where most of their neighbours are, as far as it has room.  At the end the
rows beyond a shard's exact quota, unlinked ones first, fill the free places elsewhere.
Column functions and joins only; documents are known by id, texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import written
from tidepool.operators.windows import number_rows

ROUNDS = 4
#: Documents that are numbered in one window, about.
ROWS_PER_WINDOW = 100_000


def _groups(links: DataFrame, quota: int) -> DataFrame:
    """Links without groups of one; groups beyond most of a shard are split into even parts.

    ``slices`` is the number of windows that it takes to number a group.
    """
    links = links.select(F.col("node"), F.xxhash64("hub").alias("hub")).where("node is not null and hub is not null").distinct()
    parts = F.ceil(F.count("*") / max(1, int(quota * 0.8)))
    sizes = links.groupBy("hub").agg(F.count("*").alias("n"), parts.alias("parts")).where("n > 1")
    slices = F.ceil(F.col("n") / F.col("parts") / ROWS_PER_WINDOW).cast("int")
    return links.join(sizes, "hub").select("node", F.xxhash64("hub", F.pmod(F.xxhash64("node"), "parts")).alias("hub"), slices.alias("slices"))


def _window(code: str, rows: int, slices: str) -> Column:
    """The window that a row is numbered in: one of a range of 64-bit codes, or a slice of its group if that is large.

    The large groups of a range come one after the other, so each group stays in one piece.
    """
    large = F.col(slices) > 1
    return F.struct(F.floor((F.col(code) / F.lit(2.0**64) + 0.5) * max(1, rows // ROWS_PER_WINDOW)).alias("range"),
                    F.when(large, F.col(code)).otherwise(0).alias("group"),
                    F.when(large, F.pmod(F.xxhash64("node", F.lit(2)), slices)).otherwise(0).alias("slice"))


def propagate(links: DataFrame, shards: int, quota: int, rounds: int = ROUNDS) -> DataFrame:
    """``node``, ``shard``, ``code`` (order that keeps a group together) and the group's ``slices`` of every linked document."""
    links = written(links, "links")
    state = written(links.groupBy("node").agg(F.min("hub").alias("code"), F.min_by("slices", "hub").alias("slices")).withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "labels-0")
    linked = state.count()
    for number in range(1, rounds + 1):
        load = {row.shard: row.n for row in state.groupBy("shard").agg(F.count("*").alias("n")).collect()}
        room = F.array(*[F.lit(max(0.01, 1 - load.get(s, 0) / (1.2 * quota))) for s in range(shards)])
        votes = links.join(state.select("node", "shard"), "node").groupBy("hub", "shard").agg(F.count("*").alias("n"))
        wish = F.struct((F.col("n") * F.element_at(room, F.col("shard") + 1)).alias("pull"), F.xxhash64("hub", "shard"), "shard")
        hubs = votes.groupBy("hub").agg(F.max(wish).alias("wish"))
        wishes = links.join(hubs, "hub").groupBy("node").agg(F.max(F.struct("wish.pull", "hub", "wish.shard", "slices")).alias("best"))
        asked = written(state.select("node", "shard").join(wishes, "node").select(
            "node", "shard", F.col("best.shard").alias("goal"), F.col("best.hub").alias("code"), F.col("best.slices").alias("slices")), f"wishes-{number}")
        stays = {row.shard: row.n for row in asked.where("shard = goal").groupBy("shard").agg(F.count("*").alias("n")).collect()}
        free = F.array(*[F.lit(max(0, quota - stays.get(s, 0))) for s in range(shards)])
        queue = number_rows(asked.where("shard != goal"), ["goal"], ["code", "node"], _window("code", linked, "slices"), "place")
        moved = queue.select("node", "code", "slices", F.when(F.col("place") < F.element_at(free, F.col("goal") + 1), F.col("goal")).otherwise(F.col("shard")).alias("shard"))
        state = written(moved.unionByName(asked.where("shard = goal").select("node", "code", "slices", "shard")), f"labels-{number}")
        if not stays or sum(stays.values()) == linked:
            break
    return state


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard, no gaps) to the rows of ``nodes``.

    ``nodes`` has a column ``node`` (the id) and any others; ``links`` has ``node`` and ``hub``, and
    documents with the same hub are linked.  Row counts of the shards differ by one at most.  Repeated
    rows each get a slot; rows with a null id or without links go where there is room.
    """
    rows = nodes.count()
    quota = max(1, -(-rows // shards))
    labels = propagate(_groups(links, quota), shards, quota, rounds)
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    spread = F.shiftright(F.xxhash64("node", F.lit(1)), 1)
    # Linked documents take the lower half of the codes, so they are numbered, and placed, first.
    labels = labels.select("node", F.col("shard").alias("_label"), F.col("code").alias("_hub"), F.col("slices").alias("_slices"))
    placed = nodes.join(labels, "node", "left").select(
        *nodes.columns, F.coalesce("_label", start).alias("shard"), "_slices",
        F.when(F.col("_hub").isNotNull(), F.shiftright("_hub", 1) - F.lit(2**62)).otherwise(spread + F.lit(2**62)).alias("_code"))
    numbered = written(number_rows(placed, ["shard"], ["_code", "node"], _window("_code", rows, "_slices"), "slot"), "numbered")
    counts = {row.shard: row.n for row in numbered.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    quotas = [rows // shards + (s < rows % shards) for s in range(shards)]
    taken = [min(quotas[s], counts.get(s, 0)) for s in range(shards)]
    before = [sum(quotas[:s]) - sum(taken[:s]) for s in range(shards)]  # free places on the shards before
    in_quota = F.col("slot") < F.element_at(F.array(*[F.lit(q) for q in quotas]), F.col("shard") + 1)
    surplus = number_rows(numbered.where(~in_quota).drop("slot").withColumn("_all", F.lit(0)), ["_all"], ["_code", "node"], _window("_code", rows, "_slices"), "place")
    to = F.size(F.filter(F.array(*[F.lit(b) for b in before]), lambda b: b <= F.col("place")))
    moved = surplus.withColumn("shard", to - 1).withColumn(
        "slot", F.col("place") - F.element_at(F.array(*[F.lit(b) for b in before]), to) + F.element_at(F.array(*[F.lit(t) for t in taken]), to))
    columns = [*nodes.columns, F.col("shard").cast("int"), F.col("slot").cast("long")]
    return numbered.where(in_quota).select(*columns).unionByName(moved.select(*columns))
