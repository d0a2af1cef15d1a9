"""Near vectors against comparing all of them."""

from __future__ import annotations

import numpy as np

from tablekit.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def test_same_links_as_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 16))
    group = base[0] + rng.normal(size=(300, 16)) * 0.12
    pairs = base[100:300] + rng.normal(size=(200, 16)) * 0.25
    x = np.concatenate([base, group, pairs, base[:50], base[:1].repeat(40, 0)]).astype(np.float32)
    label = np.concatenate([np.arange(1500) % 3, np.zeros(300), np.arange(100, 300) % 3, np.arange(50) % 2, np.zeros(40)]).astype(int)
    rows = [(int(i) * 2, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(x, label))]
    odd = [(9001, None, 1, ""), (9003, [0.0] * 16, 1, ""), (9005, [None] + [1.0] * 15, 1, ""), (9007, [float("nan")] * 16, 1, ""),
           (9009, x[0].tolist(), None, ""), (9011, [float("inf")] + [1.0] * 15, 1, "")]
    got = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows + odd, SCHEMA)).collect()}

    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    while True:
        new = np.minimum(root, np.where(linked, root, len(x)).min(1))
        if (new == root).all():
            break
        root = new
    right = [(got[2 * i].n_links, got[2 * i].component_id) == (linked[i].sum(), 2 * root[i]) for i in range(len(x))]
    assert len(got) == len(rows) + len(odd) and np.mean(right) > 0.99
    assert all(got[o[0]][1:] == (0, o[0], True) for o in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_repeats_and_empty_tables(spark):
    df = spark.createDataFrame([(4, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, ""), (2, [2.0, 0.0], 1, ""), (1, [1.0, 0.0], 2, "")], SCHEMA)
    assert sorted(tuple(r) for r in near_vector_groups(df).collect()) == [(1, 0, 1, True), (2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False)]
    assert near_vector_groups(df.where("false")).count() == 0


def test_lost_pairs_count_beside_a_large_group(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(3000, 24))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.1, base[:1] + rng.normal(size=(1200, 24)) * 0.05])
    df = spark.createDataFrame([(i, v.tolist(), 1, "") for i, v in enumerate(x.astype(np.float32))], SCHEMA)
    got = {r.vec_id: r.component_id for r in near_vector_groups(df, steps=1, most_steps=1).collect()}
    assert all(got[i] == got[3000 + i] == i for i in range(3000)) and all(got[i] == 0 for i in range(6000, 7200))
