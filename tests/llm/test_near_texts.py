"""The near-text join against comparing every pair, on texts made up for the test."""

from __future__ import annotations

import random

from tablekit.llm.near_texts import near_text_groups, one_per_group


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[top(i)] = top(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[top(i)] = min(doc, smallest.get(top(i), doc))
    return sorted((doc, len(sets[i]), smallest[top(i)]) for i, (doc, _) in enumerate(rows))


def families(seed):
    """Copies with a few words changed, chains of copies of copies, and shared passages."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefghij") + str(rnd.randrange(3000))
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(45):
        text = [word() for _ in range(rnd.choice([1, 3, 5, 8, 20, 60, 200, 700]))]
        for _ in range(rnd.choice([1, 1, 2, 4, 9])):
            new = list(text)
            for _ in range(int(len(text) * rnd.choice([0, 0.005, 0.01, 0.02, 0.025, 0.03]))):
                new[rnd.randrange(len(new))] = word()
            if rnd.random() < 0.2:
                new += [word() for _ in range(len(text) // 6)]
            if rnd.random() < 0.5:
                text = new
            rows.append((passage + new if rnd.random() < 0.1 else new))
    rnd.shuffle(rows)
    return [(i * 3, rnd.choice([" ", "\n", "\t  "]).join(t)) for i, t in enumerate(rows)]


def test_same_groups_as_all_pairs(spark):
    for seed in (1, 2):
        rows = families(seed)
        rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "One"), (5004, "oNE"), (5005, rows[0][1]), (5006, "É é")]
        df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, node string, key int")
        got = sorted(tuple(r) for r in near_text_groups(df.repartition(5)).collect())
        assert got == brute_force(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d  e f")],
                               "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_text_groups(df).collect()), key=str)
    assert got == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (None, 2, 2)]
    assert near_text_groups(df.where("false")).count() == 0


def test_different_texts_under_one_id(spark):
    """Two unrelated texts share each doc_id from 100; each has a near copy under another id."""
    rnd = random.Random(4)
    rows, stay = [], []
    for i in range(15):
        a, b = (" ".join(f"w{rnd.randrange(10 ** 6)}" for _ in range(60)) for _ in range(2))
        rows += [(100 + i, a), (100 + i, b), (i, a + " more"), (200 + i, b + " more")]
        stay += [(i, a + " more"), (100 + i, b)]
    rows += [(300, "one two three"), (300, "one two three"), (300, "ONE two three"), (301, ""), (301, "")]
    df = spark.createDataFrame([(d, t, d) for d, t in rows], "doc_id long, text string, row long")
    assert sorted(tuple(r) for r in near_text_groups(df).collect()) == brute_force(rows)
    kept = one_per_group(df)
    assert kept.columns == df.columns
    got = sorted((r.doc_id, r.text) for r in kept.collect())
    assert [g for g in got if g[0] != 300] == sorted([*stay, (301, "")])
    assert [g[1].lower() for g in got if g[0] == 300] == ["one two three"]


def test_variants_that_drifted_apart(spark):
    """Many versions of two texts, about as often just similar enough to each other as not."""
    rnd = random.Random(3)
    rows = []
    for size in (40, 150):
        text = [f"w{rnd.randrange(10 ** 6)}" for _ in range(size)]
        for _ in range(90):
            new = text[: size - rnd.choice([0, 0, size // 8, size // 5])]
            for _ in range(rnd.randrange(1 + size // 16)):
                new[rnd.randrange(len(new))] = rnd.choice("abc") + str(rnd.randrange(40))
            rows.append((len(rows), " ".join(new)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_text_groups(df).collect()) == brute_force(rows)
