"""The subword classifier on held-out texts, and domain rates against their targets."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tablekit.llm.source_mixing import domain_rates, mixed
from tablekit.llm.subwords import quality_scores

SYLLABLES = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ein", "der"], "zz": ["ción", "ado", "que", "los"]}


def text(rnd, lang, words):
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy(spark):
    rnd = random.Random(1)
    rows = [(i, text(rnd, "xx" if i % 5 else "yy", rnd.randrange(1, 90)) + ("!" if i % 5 else ""), int(i % 5 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows + [(9999, None, 1), (9998, "", 0)], "doc_id long, text string, score int")
    labels = df.where("doc_id % 3 = 0 AND doc_id < 600").select("doc_id", F.col("score").alias("quality"))
    got = {r.doc_id: r["score"] for r in quality_scores(df, labels).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    held = [(got[i] > 0.5) == bool(y) for i, _, y in rows if i % 3]
    assert sum(held) / len(held) > 0.97
    assert {r["score"] for r in quality_scores(df, labels.where("quality = 1")).collect()} == {0.5}


def test_rates_meet_the_targets_and_keep_every_document(spark):
    rnd = random.Random(2)
    langs = ["xx"] * 1200 + ["yy"] * 300 + ["zz"] * 300
    rows = [(i, text(rnd, lang, rnd.randrange(5, 120)), lang, 1.5) for i, lang in enumerate(langs)] + [(5000, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, rate double")
    labels, targets = df.where("doc_id % 2 = 0").select("doc_id", F.col("lang").alias("label")), {"xx": 2, "yy": 1, "zz": 1}
    out = domain_rates(df, labels, targets).collect()
    assert len(out) == len(rows) and min(r.rate for r in out) >= 1
    tokens = Counter()
    for r in out:
        tokens[r.lang] += r.n_tokens * r.rate
    total = sum(tokens.values())
    assert abs(tokens["xx"] / total - 0.5) < 0.03 and abs(tokens["yy"] / total - 0.25) < 0.03
    short = domain_rates(df, labels, targets, columns=["doc_id"])
    assert short.columns == ["doc_id", "n_tokens", "odds", "rate", "copies"]
    assert sorted(short.select("doc_id", "copies").collect()) == sorted((r.doc_id, r.copies) for r in out)
    again = mixed(df, labels, targets)
    assert again.columns == df.columns and again.select("doc_id").distinct().count() == len(rows)
    assert mixed(df.where("false"), labels, targets).count() == 0
