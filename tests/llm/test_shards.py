"""Shards: even row counts, gapless slots, and equal texts kept together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from tablekit.llm.shards import balanced_shards


def test_even_counts_slots_and_groups(spark):
    texts = [None, "", "é"] + [f"pair {i // 2}" for i in range(600)] + ["hot"] * 500 + [f"one {i}" for i in range(398)]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = balanced_shards(df.repartition(3), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, where = defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    counts = [len(s) for s in slots.values()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    together = Counter(len(s) for t, s in where.items() if t and t.startswith("pair"))
    assert together[1] >= 0.95 * 300


def test_fewer_rows_than_shards_and_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    rows = balanced_shards(df, 24).collect()
    assert len({r.shard for r in rows}) == 3 and {r.slot for r in rows} == {0}
    assert balanced_shards(df.where("false"), 24).count() == 0


def test_only_groups_larger_than_a_shard_are_split(spark):
    texts = ["third"] * 800 + [f"large {i % 10}" for i in range(700)] + [f"one {i}" for i in range(900)]
    for texts, most in ((texts, 9), ([f"pair {i // 2}" for i in range(48)], 1)):
        where = defaultdict(set)
        for r in balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
            where[texts[r.doc_id]].add(r.shard)
        assert len(where[texts[0]]) <= most
        assert all(len(s) == 1 for t, s in where.items() if t != "third")
