"""Rates of documents against a plain evaluation of the same steps."""

from __future__ import annotations

import random

from tablekit.llm.source_mixing import mixed, solved_steps


def test_what_steps_leave_open_is_told(spark, caplog):
    rnd = random.Random(3)
    rows = [(rnd.randrange(1, 500), [p, 1 - p]) for p in (rnd.choice([0.0, 0.2, 0.9, 1.0]) for _ in range(400))]
    df = spark.createDataFrame(rows, "n_tokens long, odds array<double>").coalesce(2)
    shares = [0.6, 0.4]
    steps = solved_steps(df, shares, 1.0, most_steps=15)

    def totals(steps):
        sums = [0.0, 0.0]
        for n, odds in rows:
            rate = 1.0
            for step in steps:
                rate = max(1.0, rate + sum(o * s for o, s in zip(odds, step)))
            sums = [t + n * rate * o for t, o in zip(sums, odds)]
        return sums

    goal = max(t / s for t, s in zip(totals([]), shares))
    gaps = [max(abs(t - goal * s) for t, s in zip(totals(steps[:k]), shares)) / goal for k in (0, 5, 15)]
    assert gaps[0] > gaps[1] > gaps[2] > 0.002
    assert f"still {100 * gaps[2]:.2f} % of all tokens off" in caplog.text


def test_mixing_reads_back_what_it_knows_of_texts(spark):
    words = {"a": ["ka", "to", "mi"], "b": ["ung", "der", "ein"]}  # made-up languages
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choice(words["ab"[i % 4 == 0]]) for _ in range(20)), "ab"[i % 4 == 0]) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3, "doc_id")
    found = mixed(df, df.selectExpr("doc_id", "lang AS label"), {"a": 0.5, "b": 0.5})
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()  # no text is classified again
    got = [tuple(r) for r in found.collect()]
    assert set(got) == set(rows) and found.columns == df.columns
    assert len(got) > len(rows)
