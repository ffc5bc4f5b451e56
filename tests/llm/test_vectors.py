"""Vector operators and link graphs against comparing everything with everything."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from layerhouse.llm.components import connected
from layerhouse.llm.embedding_links import near_duplicate_vectors
from layerhouse.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score double"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with a cluster, near and exact copies, and rows that can't be compared."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 16))
    x[100:400] = x[100] + rng.normal(scale=0.1, size=(300, 16))
    x[500:520] = x[500]
    x[600:640] = x[560:600] * 3 + rng.normal(scale=0.2, size=(40, 16))
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0], []]
    rows += [(1000 + 20 * i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), x.astype(np.float64)


def test_linked_vectors(spark, vectors):
    df, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    while True:
        new = np.where(near, group, len(x)).min(axis=1)
        if np.array_equal(new, group):
            break
        group = new
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    assert len(got) == df.count()
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    assert near_duplicate_vectors(df.where("vec_id >= 1000 and embedding is null")).count() == 1
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_inside_a_crowded_topic_are_linked(spark):
    """Vectors made up at a cosine of 0.8 to each other, with pairs at 0.92 among them."""
    rng = np.random.default_rng(5)
    rows, pairs, dim = 12_000, 300, 64
    own = rng.normal(size=(rows, dim - 1))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    other = rng.normal(size=(pairs, dim - 1))
    other -= (other * own[:pairs]).sum(axis=1, keepdims=True) * own[:pairs]
    own[-pairs:] = 0.6 * own[:pairs] + 0.8 * other / np.linalg.norm(other, axis=1, keepdims=True)
    x = np.hstack([np.full((rows, 1), 0.8 ** 0.5), 0.2 ** 0.5 * own])
    table = pa.table({"vec_id": np.arange(rows), "embedding": pa.FixedSizeListArray.from_arrays(
        pa.array(x.ravel()), dim).cast(pa.list_(pa.float64()))})
    got = {r.vec_id: r.component_id for r in near_duplicate_vectors(spark.createDataFrame(table)).collect()}
    assert sum(got[i] == got[rows - pairs + i] for i in range(pairs)) >= 0.99 * pairs


def test_nearest_vectors(spark, vectors):
    df, x = vectors
    rows = nearest(df, df.where("vec_id % 20 = 0"), k=10).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert sorted(found) == list(range(0, 900, 20))
    right = 0
    for q, answers in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        want = np.lexsort((np.arange(len(x)), -score.round(10)))[:10]
        assert [r["rank"] for r in answers] == list(range(1, 11))
        assert np.allclose([r.score for r in answers], [score[r.vec_id] for r in answers])
        assert all((-a.score, a.vec_id) < (-b.score, b.vec_id) for a, b in zip(answers, answers[1:]))
        right += len({r.vec_id for r in answers} & set(want.tolist()))
    assert right >= 0.9 * 10 * len(found)
    few = nearest(df.where("vec_id < 3"), df.where("vec_id = 0")).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert nearest(spark.createDataFrame([], SCHEMA), df).count() == 0


def test_components_of_chains_hubs_and_rings(spark):
    chain = [(i, i + 1) for i in range(200)]
    hub = [(1000, 1000 + i) for i in range(1, 300)] + [(1000, 1001), (1000, 1000)]
    ring = [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    edges = spark.createDataFrame(chain + hub + ring, "a long, b long")
    roots = {r.node: r.root for r in connected(edges).collect()}
    for nodes in (range(201), range(1000, 1300), range(2000, 2050)):
        assert len({roots[n] for n in nodes}) == 1
    assert len(set(roots.values())) == 3
    assert connected(edges.where("a < 0")).count() == 0


@pytest.mark.parametrize("n", [2, 18, 21, 24, 40])
def test_small_tables_give_every_neighbour(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 8))
    for scale in (1.0, 1e-8):
        rows = [(i, [float(v) for v in row * scale]) for i, row in enumerate(x)]
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = nearest(df, df).collect()
        want = {(q, r + 1, int(i)) for q in range(n) for r, i in
                enumerate(sorted((i for i in range(n) if i != q), key=lambda i: -float(x[i] @ x[q]))[:20])}
        found = {(r.query_id, r["rank"], r.vec_id) for r in got}
        assert len(found) == n * min(20, n - 1)
        if n <= 21:
            assert found == want
        assert all(abs(r.score / scale ** 2 - x[r.query_id] @ x[r.vec_id]) < 1e-12 for r in got)
