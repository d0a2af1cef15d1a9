"""Text statistics against plain Python; trees against held-out rows and their constraints."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tablekit.llm.quality_rules import COUNTS, fit_trees, quality_verdicts


def plain(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_counts_and_rules(spark):
    rnd = random.Random(3)
    texts = [None, "", "\n\n", " a\n a\na \n\n", "x", "é # é\né # é", "w " * 40]
    for _ in range(400):
        pool = ["the", "The", "é&", "<b>", "of", "𝒳", "\n", "a b c d e f g h\n", "\t", "z" * 30] + [str(i) for i in range(rnd.choice([1, 9, 90]))]
        texts.append(" ".join(rnd.choice(pool) for _ in range(rnd.randrange(80))))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    for r in quality_verdicts(df.repartition(3), labels).collect():
        assert tuple(r[c] for c in COUNTS) == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(r.kept != r.base_failed for r in quality_verdicts(df, labels.where("false")).collect())
    assert quality_verdicts(df.where("false"), labels).count() == 0


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2) | (rng.random(6000) < 0.05)).astype(float)
    trees = fit_trees(x[:4000], y[:4000], [-1, 0, 0])
    assert ((trees.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.93
    line = np.linspace(0, 1, 200)
    for a, b in rng.random((50, 2)):
        assert (np.diff(trees.score(np.stack([line, np.full(200, a), np.full(200, b)], 1))) <= 1e-12).all()
