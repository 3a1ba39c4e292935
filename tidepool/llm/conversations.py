"""Cheapest repair of damaged conversations, so that user and assistant take turns.

A whole conversation is an optional system turn, then user and assistant turns in pairs.  Its rows are read from left to
right; an item says how many rows are read and whose turn is next, and each edit of the next row, or an inserted turn, deduces a
further item.  Items leave an agenda by their weight, the cost and then the list of edits, which no deduction
lowers.  So the first time that an item leaves it, its repair is the cheapest, and the search ends with the goal.

Conversations may have any length: their rows are sorted over all tasks and repaired in blocks for each way to enter
and to leave a block, and the ways are then joined like single edits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import written

#: Rows repaired at once.
BLOCK = 64
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Whose turn is next: by state, the state after a turn of each role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER}, AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
WHOLE = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
#: A row's first fault: no visible sign, the same turn as an earlier one, or no end of a sentence.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
LEGAL = {"su", "ua", "au"}

Ways = dict[tuple[int, int], tuple[int, str]]


def spoken(state: int) -> str:
    """The role of a turn that a repair makes up: the assistant answers, else the user speaks."""
    return "a" if state == AFTER_USER else "u"


def edits(role: str, fault: str, state: int) -> Iterable[tuple[int, str, int]]:
    """Cost, letter and next state of each edit of a row."""
    yield DELETE_COST, DELETE, state
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        yield REROLE_COST + more, REROLE, NEXT[state][spoken(state)]
        if role in NEXT[state]:
            yield more, KEEP, NEXT[state][role]


@lru_cache(50_000)
def ways_through(roles: str, faults: str) -> Ways:
    """Cheapest cost and edits to pass a block of rows, by the state before and after it."""
    found: Ways = {}
    system = any(role == "s" and fault not in (BLANK, DUPLICATE) for role, fault in zip(roles, faults, strict=True))
    for entry in NEXT:
        goals = {entry, AFTER_USER, AFTER_ASSISTANT} | ({AFTER_SYSTEM} if entry == START and system else set())
        agenda, done = [(0, "", 0, entry)], set()
        while goals:
            cost, audit, row, state = heappop(agenda)
            if (row, state) in done:
                continue
            done.add((row, state))
            if row == len(roles):
                found[entry, state] = cost, audit
                goals.discard(state)
            else:
                for more, letter, after in edits(roles[row], faults[row], state):
                    heappush(agenda, (cost + more, audit + letter, row + 1, after))
            heappush(agenda, (cost + INSERT_COST, audit + INSERT, row, NEXT[state][spoken(state)]))
    return found


def joined_ways(left: Ways, right: Ways) -> Ways:
    """Ways through two blocks.  Of equal cost and rows, no list of edits begins with another, so the least parts make the least whole."""
    found: Ways = {}
    for (entry, middle), (cost, audit) in left.items():
        for (state, leave), (more, rest) in right.items():
            if state == middle and ((entry, leave) not in found or (cost + more, audit + rest) < found[entry, leave]):
                found[entry, leave] = cost + more, audit + rest
    return found


def cheapest(blocks: list[Ways]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation."""
    while len(blocks) > 1:
        blocks = [joined_ways(*blocks[k:k + 2]) if k + 1 < len(blocks) else blocks[k] for k in range(0, len(blocks), 2)]
    return min(blocks[0][START, state] for state in WHOLE if (START, state) in blocks[0])


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of turns that belong to a conversation, with a number ``row`` for each; nulls become one space."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return written(turns.where("conv_id is not null").select("conv_id", "turn", *filled, F.monotonically_increasing_id().alias("row")), "turns")


def judged(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``row``, the role's initial and ``fault`` of all rows, sorted by conversation and turn over all partitions.

    Rows of one turn go by role and text.  Equal ones are parted by their number, so that any number of them can be dealt to several tasks.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    told = rows.select("conv_id", F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                       F.struct("turn", "role", F.substring("text", 1, 64).alias("start"), F.sha2("text", 256).alias("digest"), "row").alias("key"))
    same = ["conv_id", "role", "digest"]
    told = told.select("*", "key.role", "key.digest")
    firsts = told.groupBy(*same).agg(F.min("key").alias("first"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("key") != F.col("first"), DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    narrow = told.join(firsts, same).select("conv_id", "key", F.when(F.col("initial") == "", " ").otherwise(F.col("initial")).alias("initial"), fault.alias("fault"))
    ordered = written(narrow, "faults").repartitionByRange("conv_id", "key").sortWithinPartitions("conv_id", "key")
    return ordered.select("conv_id", F.monotonically_increasing_id().alias("place"), "key.row", "initial", "fault")


BLOCKS = "conv_id bigint, place bigint, rows array<bigint>, roles string, faults string, ways string"


def blocks(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks of up to ``BLOCK`` rows of one conversation, with the ways through them."""
    for table in tables:
        ids = table["conv_id"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)] if len(ids) else [0]
        cuts = sorted({*starts, *(k for start, end in pairwise(starts) for k in range(start, end, BLOCK))})
        roles, faults = table["initial"].to_pylist(), table["fault"].to_pylist()
        found = [("".join(roles[start:end]), "".join(faults[start:end])) for start, end in pairwise(cuts)]
        yield pa.RecordBatch.from_arrays(
            [table["conv_id"].take(pa.array(cuts[:-1], pa.int64())), table["place"].take(pa.array(cuts[:-1], pa.int64())),
             pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), table["row"]), pa.array([r for r, _ in found], pa.string()),
             pa.array([f for _, f in found], pa.string()), pa.array([told_ways(*f) for f in found], pa.string())],
            ["conv_id", "place", "rows", "roles", "faults", "ways"])


@lru_cache(50_000)
def told_ways(roles: str, faults: str) -> str:
    return json.dumps([[*key, *way] for key, way in ways_through(roles, faults).items()])


@lru_cache(50_000)
def read_ways(told: str) -> Ways:
    return {(entry, leave): (cost, audit) for entry, leave, cost, audit in json.loads(told)}


REPAIRS = ("conv_id bigint, step bigint, edit string, role string, row bigint, cost bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint")


def repairs(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of a conversation in order, after one with step -1 that has all of them, their cost and the number of faults.

    Takes blocks that are sorted by conversation and place.
    """
    names = [column.split()[0] for column in REPAIRS.split(", ")]
    kinds = [pa.string() if " string" in column else pa.int64() for column in REPAIRS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names)

    found: list[tuple] = []
    parts = ((conv, table["rows"][k], roles, faults, ways) for table in tables for k, (conv, roles, faults, ways) in enumerate(
        zip(*(table[c].to_pylist() for c in ("conv_id", "roles", "faults", "ways")), strict=True)))
    for conv, group in groupby(parts, itemgetter(0)):
        _, rows, roles, faults, ways = zip(*group, strict=True)
        cost, audit = cheapest([read_ways(w) for w in ways])
        roles, faults = "".join(roles), "".join(faults)
        illegal = sum(pair not in LEGAL for pair in map("".join, pairwise(roles)))
        found.append((conv, -1, audit, None, None, cost, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal))
        state, at, numbers = START, 0, chain.from_iterable(part.values.to_pylist() for part in rows)
        for step, edit in enumerate(audit):
            role, row = None, None
            if edit != INSERT:
                row, initial, at = next(numbers), roles[at], at + 1
            if edit != DELETE:
                role = ROLES[spoken(state)] if edit != KEEP else None
                state = NEXT[state][initial if edit == KEEP else spoken(state)]
            found.append((conv, step, edit, role, row, *[None] * 5))
            if len(found) >= 10_000:
                yield batch(found)
                found = []
    yield batch(found)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``conv_id``, ``turn``, ``role`` and ``text`` as cheaply as can be.

    First come the reports, one row per conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` rows,
    ``illegal`` neighbours, and the ``cost`` and ``audit`` of the repair, one letter per edit.  Of equally cheap repairs the
    audit that sorts first wins.  Then come the repaired turns: ``conv_id``, ``step`` (their order), ``edit``, ``role`` and ``text``.

    Keeping a row is free, another role costs 3, deleting it 4, a new empty turn 3, and a truncated row that stays 3.  Blank and repeated rows go.
    Null roles and texts count as one space, null turns come first, and rows without a ``conv_id`` belong to no conversation.
    An empty table gives empty ones.  Other columns are left out.
    """
    rows = numbered(turns)
    found = judged(rows).mapInArrow(blocks, BLOCKS)
    found = written(written(found, "blocks").repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(repairs, REPAIRS), "repairs")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    reports = found.where("step < 0").join(gaps, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edit").alias("audit"))
    left = found.where("step >= 0").where(F.col("edit") != DELETE).select("conv_id", "step", "edit", F.col("role").alias("given"), "row")
    repaired = left.join(rows.select("row", "role", "text"), "row", "left").select(
        "conv_id", "step", "edit", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return reports, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its turns as ``role:text``, in order of ``step`` and parted by newlines.

    The turns stream through the task of their conversation, so none is held in memory whole.
    """
    def digested(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for table in tables:
            done = []
            for own, role, text in zip(table["conv_id"].to_pylist(), table["role"].to_pylist(), table["text"], strict=True):
                turn = f"{role}:{text.as_py()}".encode()
                if own == conv:
                    digest.update(b"\n" + turn)
                    continue
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = own, sha256(turn)
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()), "sha256": [digest.hexdigest()]})

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(digested, "conv_id bigint, sha256 string")


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The reports of ``repair`` for all of ``conversations`` (``conv_id``), with the digest of the repaired turns as ``repaired_sha256``.

    Conversations without turns have zeros, an empty audit and the digest of an empty text.
    """
    reports, repaired = repair(turns)
    found = conversations.where("conv_id is not null").select("conv_id").distinct().join(reports, "conv_id", "left").join(conversation_digests(repaired), "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
