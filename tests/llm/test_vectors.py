"""Vector operators against comparing all pairs."""

import numpy as np

from tableflow.llm import vector_duplicates, vector_search
from tableflow.llm.graph import connected_components


def table(spark, vectors, odd=()):
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


ODD = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0] * 3]


def clustered(seed, n=3000, dimension=24):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 20, dimension))
    return (centres[rng.integers(0, len(centres), n)] + 0.25 * rng.standard_normal((n, dimension))).astype(np.float32)


def test_hilbert_neighbours_are_adjacent_cells():
    bits, axes = 3, 3
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = vector_search.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_recall(spark):
    vectors = clustered(1)
    found = vector_search.nearest(table(spark, vectors, ODD), "vec_id % 20 = 0", k=10, block_rows=100).collect()
    by = {}
    for r in found:
        by.setdefault(r.query_id, []).append(r)
    assert sorted(by) == list(range(0, len(vectors), 20))
    hits, wide = 0, vectors.astype(np.float64)
    for query, rows in by.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11)) and query not in {r.vec_id for r in rows}
        scores = wide @ wide[query]
        assert np.allclose([r.score for r in rows], scores[[r.vec_id for r in rows]], rtol=1e-12)
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        scores[query] = -np.inf
        hits += len({r.vec_id for r in rows} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(by)


def test_search_ties_and_few_rows(spark):
    found = vector_search.nearest(table(spark, [[1, 0], [2, 0], [2, 0], [2, 0], [0, 1]]), "vec_id in (0, 4)", k=3).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(found)] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (4, 1, 0), (4, 2, 1), (4, 3, 2)]


def test_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE", 150)
    rng = np.random.default_rng(2)
    vectors = clustered(3, 1200)
    vectors = np.concatenate([vectors, vectors[:40], np.tile(vectors[0], (300, 1)) + 0.02 * rng.standard_normal((300, 24)), vectors[1:2].repeat(50, axis=0)]).astype(np.float32)
    found = {r.vec_id: r for r in vector_duplicates.near_duplicates(table(spark, vectors, ODD)).collect()}
    units = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    links = sum(found[i].n_links for i in range(len(vectors)))
    assert 0.97 * near.sum() <= links <= near.sum()
    label = np.arange(len(vectors))
    while (low := np.minimum(label, np.where(near, label, len(label)).min(axis=1))).tolist() != label.tolist():
        label = low
    assert np.mean([found[i].component_id == label[i] for i in range(len(vectors))]) > 0.97
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(len(vectors), len(vectors) + len(ODD)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 7 + i) for i in range(1, 50)] + [(200, 200), (300, 299), (299, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 57)} | {299: 299, 300: 299}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_collision_threshold():
    assert vector_duplicates.enough_collisions(0.9, 1.0, 12, 0.99) == 10
