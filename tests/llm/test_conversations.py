import random
import re
from hashlib import sha256
from itertools import product

from tidepool.llm import conversations as c

ROLES = {"u": "user", "a": "assistant"}


def every_repair(rows):
    """The cheapest repair of a few (role, text) rows, by trying all of them."""
    seen, faults = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else ".")
        seen.add((role, text))
    gap = [("", ()), *[("I" * len(r), tuple((ROLES[x], "") for x in r)) for r in ("u", "a", "ua", "au")]]
    per_row = []
    for (role, text), fault in zip(rows, faults, strict=True):
        late = 3 if fault == "t" else 0
        kept = [] if fault in "bd" else [(late, "K", ((role, text),)), *[(3 + late, "R", ((r, text),)) for r in ROLES.values()]]
        per_row.append([(4, "D", ()), *kept])
    best = None
    for edits in product(*per_row):
        for gaps in product(gap, repeat=len(rows) + 1):
            turns = [*gaps[0][1]]
            audit, cost = gaps[0][0], 3 * len(gaps[0][0])
            for (more, letter, turn), (inserted, new) in zip(edits, gaps[1:], strict=True):
                turns += [*turn, *new]
                audit, cost = audit + letter + inserted, cost + more + 3 * len(inserted)
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in turns)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, turns
    return best, faults


def test_cheapest_repair_against_all_repairs(spark):
    rng = random.Random(3)
    told = {}
    for conv in range(40):  # made-up turns, some of them broken on purpose
        told[conv] = [(rng.choice(["system", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "No!", "and", "", " \n", "Why? "])) for _ in range(rng.randint(1, 3))]
    table = spark.createDataFrame([(conv, k, role, text) for conv, rows in told.items() for k, (role, text) in enumerate(rows)],
                                  "conv_id bigint, turn bigint, role string, text string").repartition(5)
    found = {row.conv_id: row for row in c.repair_reports(table, table.select("conv_id")).collect()}
    for conv, rows in told.items():
        (cost, audit, turns), faults = every_repair(rows)
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit), rows
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, "bdt"))
        assert row.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_blocks_join_to_the_repair_of_the_whole():
    rng = random.Random(4)
    for _ in range(60):
        size = rng.randint(2, 14)
        roles, faults = "".join(rng.choices("suax", k=size)), "".join(rng.choices("...tbd", k=size))
        cuts = [0, *sorted(rng.sample(range(1, size), rng.randint(1, size - 1))), size]
        parts = [c.ways_through(roles[a:b], faults[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert c.cheapest(parts) == c.cheapest([c.ways_through(roles, faults)])


def test_one_long_conversation_over_many_tasks(spark):
    # Made up: one conversation of 3,000 turns, half of them one repeated row, among short ones.
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(1500)] + [(1, 7, "user", "Again.")] * 1500 + [(2, 0, "user", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(6)
    reports, repaired = c.repair(table)
    found = {row.conv_id: row for row in reports.collect()}
    assert found[1].duplicate == 1499 and found[1].gaps == 0
    assert len(found[1].audit.replace("I", "")) == 3000 and found[1].audit.count("D") >= 1499
    turns = [row for row in repaired.orderBy("conv_id", "step").collect() if row.conv_id == 1]
    assert [t.role for t in turns] == ["user", "assistant"] * (len(turns) // 2)
    assert found[2].audit == "KI" and found[2].cost == 3


def test_odd_rows(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, step string, fault string"
    rows = [(1, None, "system", "S.", "x", None), (1, 5, None, "No role.", None, None), (1, 2, "assistant", None, None, None),
            (1, None, "user", "U.", None, None), (None, 1, "user", "Nobody.", None, None), (2, None, "", "Empty role.", None, None)]
    table = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id bigint")
    found = {row.conv_id: row for row in c.repair_reports(table, ids).collect()}
    assert set(found) == {1, 2, 3}
    # Nulls first: system, user; then the empty text, then the turn without a role.
    assert (found[1].gaps, found[1].blank, found[1].audit, found[1].cost) == (2, 1, "KKDR", 7)
    assert (found[2].gaps, found[2].audit) == (0, "D")
    assert tuple(found[3])[1:8] == (0, 0, 0, 0, 0, 0, "") and found[3].repaired_sha256 == sha256(b"").hexdigest()
    assert c.repair_reports(table.limit(0), ids.limit(0)).count() == 0
