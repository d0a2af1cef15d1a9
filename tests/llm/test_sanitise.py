"""Spans of personal data against plain Python, on invented addresses and numbers."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tablekit.llm.reports import personal_data_spans
from tablekit.llm.sanitise import listed, personal_spans, sanitised

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card":
                total = sum(d if i % 2 == 0 else (2 * d - 9 * (d > 4)) for i, d in enumerate(digits[::-1]))
                if not 14 <= len(digits) <= 19 or total % 10:
                    continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for _, _, x in sorted(out))


def spans_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return dict(personal_spans(df).select("doc_id", listed(F.col("spans"))).collect())


def test_spans_like_plain_python(spark):
    # Invented test input: fragments that nearly or fully form addresses and numbers.
    rnd = random.Random(5)
    parts = ["a@b.c", "_d@e.f", "x%y+z@q-1.r.s", "@", ".", "..", "1.2.3.4", "256.1.1.1", ".5", "007.8.9.10", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "5500000000000004", "+1 (555) 010-0199", "+44 20 7946 0018", "+", "9", " ", "-", "é", "𝒳",
             "\u0001", "\u0002", "\n", "(", ")", "word", "a@b", "$1", "\\"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(25))) for _ in range(1500)]
    texts += ["", "7" * 50_000, "1 " * 30_000, "a" * 200_000 + "@x.y", "+1" + " " * 50_000 + "2"]
    got = spans_of(spark, texts)
    for i, t in enumerate(texts):
        kept = ",".join(x for x in got[i].split(",") if not x.startswith("term"))
        assert kept == plain_spans(t), t[:300]


def test_words_that_reveal_a_value_are_spans_too(spark):
    # The name and address are made up.
    texts = [f"number {i}: write to Zephyrine at zed@example.org soon, dear {'xyz'[i % 3]}" for i in range(6)]
    texts += [f"write to us soon, dear reader {i} at number {i}" for i in range(200)] + [None]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    out = {r.doc_id: r.text for r in sanitised(df).collect()}
    assert out[0] == "number 0: write to [TERM] at [EMAIL] soon, dear x"
    assert out[100] == texts[100] and out[206] is None and len(out) == len(texts)
    assert sanitised(df).columns == df.columns and sanitised(df.where("false")).count() == 0


def test_terms_far_from_the_value_and_in_texts_without_it(spark):
    # The names and addresses are made up.
    texts = [f"Zephyrine wrote {i} of these many long letters, all of them sent from zed@example.org" for i in range(6)]
    texts += [f"ask quim@example.org Quimbly{'.' * i}" for i in range(5)] + ["a letter by Zephyrine"]
    texts += [f"wrote these many long letters, all of them sent from here, ask reader {i}" for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in sanitised(df).collect()}
    assert out[0] == "[TERM] wrote 0 of these many long letters, all of them sent from [EMAIL]"
    assert out[6] == "ask [EMAIL] [TERM]" and out[11] == "a letter by [TERM]" and out[12] == texts[12]


def test_short_names_and_clashing_columns(spark):
    # The names and addresses are made up.
    texts = [f"Ann Li wrote from zed@example.org {i}" for i in range(5)] + [f"she wrote from home {i}" for i in range(200)]
    df = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], "doc_id long, text string, _key string, spans string, row string")
    out = {r.doc_id: tuple(r)[1:] for r in sanitised(df).collect()}
    assert out[0] == ("[TERM] [TERM] wrote from [EMAIL] 0", "a", "b", "c") and out[9] == (texts[9], "a", "b", "c")


def test_report_counts_each_kind(spark, tmp_path):
    # The addresses and numbers are made up.
    texts = ["a@b.example, c@d.example and e@f.example", "from 1.2.3.4 call +1 (555) 010-0199 or +44 20 7946 0018",
             "4111 1111 1111 1111 of g@h.example", "nothing", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = personal_data_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [spans.count(f"{kind}:") for kind in PLAIN]
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
