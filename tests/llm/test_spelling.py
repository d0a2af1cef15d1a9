"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from tablekit.llm.spelling import LETTERS, spelling_groups


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` out of ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_same_variants_as_comparing_all_pairs(spark):
    rnd = random.Random(3)
    made = ["".join(rnd.choices("abé", (8, 3, 1), k=rnd.randrange(4, 8))) for _ in range(5000)]
    made += ["aaaaa", "aaaaaa", "baaaaa"] * 40 + ["straße", "strasse", "Straßen", "ÉCOLE", "École", "école"] * 5 + ["z" * 5000] * 3
    rnd.shuffle(made)
    texts = ["-".join(made[i: i + 90]) for i in range(0, len(made), 90)] + [None, "", "12 ... 日本語 ×÷"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(4)
    lower = Counter(w for t in texts for w in LETTERS.findall((t or "").encode().lower().decode()))
    counts = {w: n for w, n in lower.items() if len(w) >= 5 and n >= 3}
    forms, linked = {}, {}
    for w, n in counts.items():
        linked[w] = [v for v in counts if near(w, v)]
        best = min(linked[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    got = {r.word: tuple(r)[1:] for r in spelling_groups(df).collect()}
    assert got == {w: (forms[w], root(w), n, len(linked[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert len(got) > 150 and any(root(w) != forms[w] for w in counts if forms[w])
    assert spelling_groups(df.where("false")).count() == 0
