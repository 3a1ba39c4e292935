import random
import re

import numpy as np
import pytest

from tests.llm.conftest import sentence
from tidepool.llm import line_dedup, minhash_dedup, repeats, staging
from tidepool.llm.components import connected_components

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text):
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().translate(LOWER)) if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def roots(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert found == roots(nodes, edges)


@pytest.fixture(scope="module")
def copies():
    """Made-up texts with exact copies and copies that differ by more and more words."""
    rng = random.Random(11)
    rows = []
    for group in range(25):
        words = sentence(rng, rng.choice([3, 5, 40, 200])).split()
        for change in range(6):
            other = list(words)
            for _ in range(change * len(words) // 60):
                other[rng.randrange(len(other))] = sentence(rng, 1)
            rows.append((len(rows), ("  " if change % 2 else "").join([" ".join(other).upper() if change == 3 else "\t".join(other)])))
    return rows


def test_near_duplicates_equal_brute_force(spark, copies, odd_docs):
    rows = spark.createDataFrame([(i + 100, t) for i, t in copies], "doc_id bigint, text string").unionByName(odd_docs.where("doc_id is not null").select("doc_id", "text"))
    texts = {r.doc_id: r.text for r in rows.collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    edges = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and 100 * len(a & b) >= 75 * len(a | b)]
    root = roots(sets, edges)
    found = minhash_dedup.near_duplicates(rows).collect()
    assert len(found) == rows.count()
    for r in found:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_rows_without_id_are_kept(odd_docs, no_docs):
    found = [r for r in minhash_dedup.near_duplicates(odd_docs).collect() if r.doc_id is None]
    assert [(r.component_id, r.kept) for r in found] == [(None, True)]
    assert minhash_dedup.near_duplicates(no_docs).collect() == []


def remaining(texts):
    """Bytes left, removed and runs removed of each text, by looking at every window."""
    first = {}
    for i, text in sorted(texts.items()):
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    for i, text in texts.items():
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        yield i, (bytes(c for c, g in zip(text, gone, strict=True) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_passages_equal_brute_force(spark, odd_docs):
    rng = random.Random(12)
    passages = [sentence(rng, 40) for _ in range(8)] + ["ab" * 60, "a" * 130]
    rows = [(100 + k, sentence(rng, rng.randint(0, 30)).join(p[rng.randint(0, 40):rng.randint(60, len(p))] for p in rng.choices(passages, k=4))) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").unionByName(odd_docs.where("doc_id is not null").select("doc_id", "text"))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    found = repeats.without_repeats(docs).collect()
    assert len(found) == docs.count()
    expected = dict(remaining(texts))
    for r in found:
        assert (bytes(r.kept), r.n_removed, r.n_spans) == expected[r.doc_id]


def test_codes_tell_where_each_byte_stands():
    text = np.arange(1, 51, dtype=np.uint8)
    codes = [repeats.Codes(text)]
    for i in range(50):
        for j in range(i):
            swapped = text.copy()
            swapped[[i, j]] = text[[j, i]]
            codes.append(repeats.Codes(swapped))
    assert len({int(c.windows(np.array([0]))[0]) for c in codes}) == len(codes)
    assert len({int(c.triggers[0]) for c in codes}) == 1 + 20 * 19 // 2 + 20 * 30


def test_passages_in_parts_leave_only_the_result_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "SHARED_AT_ONCE", 0)
    monkeypatch.setattr(repeats, "GATHERED", 100)
    made = []

    def folder(*_):
        made.append(tmp_path / str(len(made)))
        return str(made[-1])

    monkeypatch.setattr(staging, "run_dir", folder)
    rng = random.Random(14)
    passages = [sentence(rng, 40) for _ in range(8)]
    texts = {k: sentence(rng, rng.randint(0, 9)).join(p[rng.randint(0, 40):rng.randint(60, len(p))] for p in rng.choices(passages, k=4)).encode() for k in range(90)}
    found = repeats.without_repeats(spark.createDataFrame([(k, t.decode()) for k, t in texts.items()], "doc_id bigint, text string").repartition(5))
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()} == dict(remaining(texts))
    assert len(made) > 10 and [path.name for f in made if f.exists() for path in f.iterdir()] == ["runs"]


def test_passages_of_odd_tables(odd_docs, no_docs):
    found = repeats.without_repeats(odd_docs)
    assert [r.n_removed for r in found.where("doc_id is null").collect()] == [0]
    assert {"hub", "first", "n_removed"} <= set(found.columns) and found.count() == odd_docs.count()
    assert repeats.without_repeats(no_docs).collect() == []


def test_boilerplate_lines_go_by_site(spark):
    pages = [(k, "news", f"menu\narticle {k} {k * k}\n\nfooter {k % 2}") for k in range(40)] + [(100 + k, "blog", f"menu {k}\npost {k}") for k in range(40)]
    pages += [(200, "news", "menu"), (201, None, "menu\nother"), (202, "news", None)] + [(300 + k, "shop", "the same page\ntwice") for k in range(40)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.without_boilerplate(spark.createDataFrame(pages, "doc_id bigint, source string, text string")).collect()}
    assert found[3] == ("article 3 9\n", 2) and found[100] == ("menu 0\npost 0", 0)
    assert found[200] == ("menu", 0) and found[201] == ("menu\nother", 0) and found[202] == (None, 0)
    assert found[300] == ("the same page\ntwice", 0)  # copies of one page count once


def test_near_copies_of_a_page_count_once(spark):
    """Made-up pages: a third of them are one article with a line of its own each; all have a long notice."""
    rng = random.Random(13)
    notice, article = sentence(rng, 45), "\n".join(sentence(rng, 20) for _ in range(6))
    pages = [(k, "news", f"{article}\nread {k} times\n{notice}") for k in range(50)]
    pages += [(k, "news", "\n".join([sentence(rng, 20), sentence(rng, 15), notice])) for k in range(50, 150)]
    found = line_dedup.without_boilerplate(spark.createDataFrame(pages, "doc_id bigint, source string, text string")).collect()
    texts = {k: text for k, _, text in pages}
    assert {r.doc_id: r.text for r in found} == {k: text.removesuffix("\n" + notice) for k, text in texts.items()}


def test_boilerplate_of_small_sites(spark):
    """Made-up sites of five pages: one with a common footer, one with near copies of one page; and a site of two."""
    rng = random.Random(14)
    article = "\n".join(sentence(rng, 20) for _ in range(6))
    pages = [(k, "footer", f"{sentence(rng, 20)}\nall rights reserved") for k in range(5)] + [(10 + k, "copies", f"{article}\nread {k} times") for k in range(5)]
    pages += [(20 + k, "two", f"{sentence(rng, 20)}\nall rights reserved") for k in range(2)]
    found = line_dedup.without_boilerplate(spark.createDataFrame(pages, "doc_id bigint, source string, text string")).collect()
    assert {r.doc_id: r.n_dropped for r in found} == {k: int(site == "footer") for k, site, _ in pages}


def test_boilerplate_of_odd_tables(odd_docs, no_docs):
    found = line_dedup.without_boilerplate(odd_docs)
    assert sorted(str(r.text) for r in found.collect()) == sorted(str(r.text) for r in odd_docs.collect())
    assert line_dedup.without_boilerplate(no_docs).collect() == []


def test_boilerplate_runs_without_python(odd_docs):
    plan = line_dedup.without_boilerplate(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_components_of_a_star_around_the_largest_node(spark):
    links = spark.createDataFrame([(9, 1), (9, 2), (3, 9), (8, 4), (8, 5)], "a bigint, b bigint")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (8, 4), (9, 1)]


def test_comparisons_grow_with_the_copies(spark, monkeypatch):
    """Copies of one text that are less like each other: each is compared with the text, wherever its id stands."""
    compared = []
    promising = minhash_dedup.promising
    monkeypatch.setattr(minhash_dedup, "promising", lambda pairs, sketches: compared.append(pairs.count()) or promising(pairs, sketches))
    rng = random.Random(8)
    words = sentence(rng, 400).split()
    for copies in (60, 240):
        texts = []
        for _ in range(copies):  # made-up edits: 9 words of 400 change, and with each the 5 shingles around it
            changed = list(words)
            for at in rng.sample(range(400), 9):
                changed[at] = sentence(rng, 1)
            texts.append(" ".join(changed))
        docs = spark.createDataFrame(list(enumerate([*texts, " ".join(words)])), "doc_id bigint, text string")
        compared.append(None)
        assert {row.component_id for row in minhash_dedup.near_duplicates(docs).collect()} == {0}
    few, many = sum(compared[1:compared.index(None, 1)]), sum(compared[compared.index(None, 1) + 1:])
    assert many <= 6 * few


def test_texts_that_differ_too_much_from_their_centre_still_find_each_other(spark):
    rng = random.Random(21)
    words = sentence(rng, 150).split()
    texts = [" ".join(words)]
    for changes in [4] * 25 + [7] * 50:  # made-up edits: few words and places, so that some copies share them
        changed = list(words)
        for at in rng.sample(range(5, 150, 12), changes):
            changed[at] = f"other{rng.randrange(2)}"
        texts.append(" ".join(changed))
    for _ in range(50):  # made-up cuts: such copies have no words of their own
        start = rng.randrange(60)
        texts.append(" ".join(words[start:start + rng.randrange(80, 110)]))
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    edges = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and 100 * len(a & b) >= 75 * len(a | b)]
    beside = sum(1 for i, j in edges if i and (0, i) not in edges and (0, j) not in edges)
    assert beside > 20
    found = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == roots(sets, edges)


def test_copies_that_link_with_nothing_are_hardly_compared(spark, monkeypatch):
    compared, promising = [], minhash_dedup.promising
    monkeypatch.setattr(minhash_dedup, "promising", lambda pairs, sketches: compared.append(pairs.count()) or promising(pairs, sketches))
    rng = random.Random(9)
    words = sentence(rng, 400).split()
    texts = []
    for copy in range(200):  # made-up edits: 14 words of 400 change, which leaves 70 % of the shingles in common with the first text
        changed = list(words)
        for at in rng.sample(range(4, 396, 6), 14):
            changed[at] = f"new{copy}x{at}"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate([" ".join(words), *texts])), "doc_id bigint, text string")
    assert minhash_dedup.near_duplicates(docs).where("kept").count() == 201
    assert sum(compared) < 6 * 201


def test_texts_that_quote_a_second_passage_are_hardly_compared(spark, monkeypatch):
    compared, promising = [], minhash_dedup.promising
    monkeypatch.setattr(minhash_dedup, "promising", lambda pairs, sketches: compared.append(pairs.count()) or promising(pairs, sketches))
    rng = random.Random(10)
    first, seconds = sentence(rng, 100), [sentence(rng, 20) for _ in range(4)]
    # Made-up texts: all quote the first passage and one of four others, and each has 40 words of its own, too many for a link.
    texts = [first, *(f"{first} {seconds[k % 4]} {sentence(rng, 40)}" for k in range(200))]
    # Two more share their other words too, so they link with each other only.
    other = sentence(rng, 40)
    texts += [f"{first} {seconds[0]} {other}", f"{first} {seconds[0]} {other} {sentence(rng, 5)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: row.component_id for row in minhash_dedup.near_duplicates(docs).collect()}
    assert found == {k: min(k, 201) for k in range(203)}
    assert sum(compared) < 6 * 203
