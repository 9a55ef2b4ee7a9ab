"""Vector links against the cosine of every pair."""

import math

import numpy as np

from parvis.llm import embeddings as E


def _expected(rows, similarity=0.93):
    good = [(i, l, np.array(v, float)) for i, v, l in rows if i is not None and l is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    root, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, (i, l, v) in enumerate(good):
        for j, m, w in good[:a]:
            if l == m and len(v) == len(w) and v @ w / math.sqrt(v @ v) / math.sqrt(w @ w) >= similarity:
                links[i], links[j] = links[i] + 1, links[j] + 1
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {(i, links[i], find(i)) for i in root}


def test_links_match_all_pairs(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(40, 8))
    rows = [(i, (centres[i % 40] + rnd.normal(size=8) * rnd.choice([0.05, 0.3, 0.6])).tolist(), i % 3) for i in range(500)]
    rows += [(500 + i, rows[7][1], 7 % 3) for i in range(30)] + [(600, [x * 4 for x in rows[7][1]], 1)]
    rows += [(700, None, 1), (701, [0.0] * 8, 1), (702, [float("nan")] + [1.0] * 7, 1), (703, [None] + [1.0] * 7, 1),
             (704, rows[7][1], None), (705, rows[7][1][:4], 1), (706, [], 1), (707, [float("inf")] * 8, 1)]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows]
    got = E.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {tuple(r) for r in got.collect()} == _expected(rows) and got.count() == len(rows)


def test_small_blocks_and_tree_pairs():
    rnd = np.random.default_rng(2)
    v = np.repeat(rnd.normal(size=(60, 5)), 20, axis=0) + rnd.normal(size=(1200, 5)) * 0.2
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    want = {(i, j) for i, j in zip(*np.nonzero(np.triu(v @ v.T >= 0.95, 1)))}
    got = E.close_pairs(v, None, 0.95)
    assert len(got) == len(want) and {tuple(sorted(p)) for p in got.tolist()} == want
    across = {(int(i), int(j)) for i, j in zip(*np.nonzero(v[:500] @ v[500:].T >= 0.95))}
    got = E.close_pairs(v[:500], v[500:], 0.95)
    assert len(got) == len(across) and {tuple(p) for p in got.tolist()} == across


def test_blocks_give_the_same_links(spark):
    rnd = np.random.default_rng(3)
    v = np.repeat(rnd.normal(size=(10, 4)), 12, axis=0) + rnd.normal(size=(120, 4)) * 0.1
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, 0, x.tolist(), 1) for i, x in enumerate(v)], "id long, group int, unit array<double>, rows long")
    sums = lambda block: {tuple(r) for r in E.vector_links(df, block=block).groupBy("id").sum("links").collect()}
    assert sums(17) == sums(1000) != set()


def test_empty_table(spark):
    assert E.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
