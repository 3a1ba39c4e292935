import numpy as np
import pytest

from tidepool.llm import embedding_dedup, neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, component_id string, width string, key string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "c", "w", "k") for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Clusters of close vectors, exact copies and vectors that take no part."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 64))
    rows = [(k, np.float32(centres[k % 40] + rng.normal(size=64) * (0.05 if k % 3 else 0.3)), k % 2) for k in range(700)]
    rows += [(1000 + k, np.float32(centres[0]), 0) for k in range(60)]
    odd = [(2000, None, 0), (2001, [0.0] * 64, 0), (2002, [float("nan")] + [1.0] * 63, 0), (2003, [None] + [1.0] * 63, 0),
           (2004, [float("inf")] * 64, 1), (2100, np.float32(centres[0]), None), (2200, [1.0, 2.0], 0)]
    return rows + odd


def clean(rows):
    return [(i, np.asarray(v, float), y) for i, v, y in rows if v is not None and None not in list(v) and np.isfinite(np.asarray(v, float)).all() and np.any(v)]


def test_nearest_equals_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_CELL", 200)
    monkeypatch.setattr(neighbours, "QUERIES_PER_CELL", 5)
    frame = table(spark, vectors)
    found = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    able = [x for x in clean(vectors)]
    for i, v, _ in able:
        if i % 50 == 0:
            ranked = sorted((float(np.sqrt(((w - v) ** 2).sum())), j) for j, w, _ in able if j != i and len(w) == len(v))[:10]
            assert [(k + 1, j) for k, (_, j) in enumerate(ranked)] == [(k, j) for k, j, _ in found.pop(i, [])]
    assert not found


def test_vector_links_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table(spark, vectors)).collect()}
    assert found.keys() == {i for i, _, _ in vectors}
    able = {i: (v / np.linalg.norm(v), y) for i, v, y in clean(vectors) if y is not None}
    links = {i: {j for j, (w, z) in able.items() if j != i and z == y and len(w) == len(v) and v @ w >= 0.98} for i, (v, y) in able.items()}
    missed = sum(len(x) for x in links.values()) - sum(found[i].n_links for i in links)
    assert 0 <= missed <= 0.005 * sum(len(x) for x in links.values())
    for i in found.keys() - able.keys():
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    for i, others in links.items():
        assert found[i].kept == (found[i].component_id == i)
        assert found[i].component_id <= min([i, *others])


def test_empty_tables(spark):
    nothing = table(spark, [])
    assert neighbours.nearest(nothing, nothing, 10).collect() == []
    assert embedding_dedup.near_duplicates(nothing).collect() == []
