"""The language model: base statistics against plain Python, better odds on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from tablekit.llm.text_model import PREDICTORS, BitPredictors, text_scores
from tablekit.llm.words import hashes_since


def test_base_and_held_out_scores(spark):
    rnd = random.Random(6)
    parts = {"a": ["ka", "To", "mi", "ra", "ne"], "b": ["sch", "ung", "ein", "der", "é"]}
    rows = []
    for i in range(500):
        lang = "ab"[i % 3 == 0]
        rows.append((i, " ".join("".join(rnd.choice(parts[lang]) for _ in range(rnd.randrange(1, 5))) for _ in range(rnd.randrange(90))), lang))
    rows += [(900, None, None), (901, " \n", "a"), (902, "w" * 3000, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4, "doc_id")
    got = {r.doc_id: r for r in text_scores(df, "doc_id % 5 = 0", "lang").collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(ws), sum(w in counts for w in ws), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base) and r.score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert text_scores(df, "true").count() == len(rows) and text_scores(df.where("false"), "true").count() == 0


def test_spelling_is_a_distribution():
    speller = BitPredictors()
    words = [b"ab", b"abc", b"b", b"ca"] * 50
    speller.count(words)
    speller.learn(words)
    every = [bytes([i]) for i in range(256)]
    first = [speller.log10([x])[0] for x in every if x != b" "]
    assert sum(10 ** np.array(first)) < 1
    assert speller.log10([b"abc"])[0] > speller.log10([b"xyz"])[0] + 2


def test_word_order_counts(spark):
    rnd = random.Random(8)
    line = "one two three four five six seven eight nine ten".split()
    starts = [rnd.randrange(10) for _ in range(400)]
    rows = [(i, " ".join(line[(s + k) % 10] for k in range(40))) for i, s in enumerate(starts)]
    mixed = [(1000 + i, " ".join(rnd.sample(t.split(), 40))) for i, t in rows[:20]]
    df = spark.createDataFrame(rows + mixed, "doc_id long, text string")
    score = {r.doc_id: r.score for r in text_scores(df, "doc_id >= 1000 OR doc_id < 20").collect()}
    assert all(score[i] > score[1000 + i] / 2 for i in range(20))


def test_rare_words_keep_their_counts(spark):
    rnd = random.Random(9)
    rows = [(i, " ".join(f"w{int(rnd.paretovariate(0.6)) % 500}" for _ in range(30)), "ab"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(2)
    all_held, few_held = [{r.doc_id: r for r in text_scores(df, "doc_id % 5 = 0", "lang", frequent_words=n).collect()} for n in (1 << 18, 5)]
    for i, r in all_held.items():
        assert abs(r.score - few_held[i].score) < 1e-6 * -r.score and r.n_known == few_held[i].n_known


def test_odds_of_four_bits_match_their_counts():
    speller = BitPredictors()
    speller.count([b"abba cab", b"bad cab"] * 3)
    rows = np.flatnonzero(speller.counts.sum(1))
    for others in (False, True):
        odds = speller._bit_odds(others).view(np.int16).reshape(-1, 16, 4)[rows] / 1024
        for counts, found in zip(speller.counts[rows].tolist(), odds):
            for value in np.flatnonzero(counts).tolist():
                for place in range(4):
                    alike = [v for v in range(16) if v >> 4 - place == value >> 4 - place]
                    n = [sum(counts[v] for v in alike if v >> 3 - place & 1 == bit) for bit in (0, 1)]
                    n[value >> 3 - place & 1] -= others
                    assert abs(found[value, place] - math.log((n[1] + 0.3) / (n[0] + 0.3))) < 0.002


def test_runs_of_places_hash_alike():
    data, since, places = np.frombuffer(b"one two three", np.uint8), np.array([[0, 4, 8], [0, 0, 4]]), np.array([4, 4, 5])
    assert (hashes_since(data, since, places) == hashes_since(data, np.repeat(since, places, 1))).all()


def test_weights_follow_how_many_predictors_know():
    speller, rnd = BitPredictors(), np.random.default_rng(3)
    speller.weights = rnd.normal(size=speller.weights.shape).astype(np.float32)
    odds = (rnd.integers(-3000, 3000, (PREDICTORS, 80)) * rnd.integers(0, 2, (PREDICTORS, 80))).astype(np.float32)
    odds[:, :20] += 5000
    even = np.array([odds[:, i] @ speller.weights[4 + i % 4, -1] / 1024 for i in range(80)], np.float32)
    total, _, _ = speller._mixed(4, odds, even, 4)
    for i in range(80):
        expected = odds[:, i] @ speller.weights[4 + i % 4, np.count_nonzero(odds[:, i])] / 1024
        assert abs(total[i] - np.clip(expected, -12, 12)) < 1e-3


def test_bytes_have_the_odds_that_weights_and_counts_give():
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(["bad", "cab", "dab", "abba", "cabbage"]) for _ in range(40)).encode() + b" " for _ in range(30)]
    speller = BitPredictors()
    speller.count(texts[:20])
    speller.learn(texts[:20])
    refined = (speller.seen[:, :, 1] + 20 / (1 + np.exp(-(np.arange(33) - 16) * 0.75))) / (speller.seen.sum(2) + 20)
    expected, every = np.zeros(sum(map(len, texts)) + len(texts)), speller._bit_odds()
    for own, first, at, half in speller.halves(texts):
        odds = every[at].view(np.int16).reshape(*at.shape, 4) / 1024
        for k in range(4):
            weights = speller.weights[first + k, (odds[:, :, k] != 0).sum(0)]
            total = np.clip((odds[:, :, k].T * weights).sum(1), -12, 12)
            one = (1 / (1 + np.exp(-total)) + np.interp(total * 4 / 3 + 16, np.arange(33), refined[first + k])) / 2
            expected[own] += np.log10(np.where(half >> 3 - k & 1, one, 1 - one))
    assert abs(speller.log10_bytes(texts) - expected).max() < 0.01


def test_short_hashes_tell_the_bytes_since():
    data, since, places = np.frombuffer(b"one two one one two", np.uint8), np.array([0, 4, 8, 12, 16]), np.array([4, 4, 4, 4, 3])
    found = hashes_since(data, since, places, np.uint32)
    assert found.dtype == np.uint32 and (found[:4] == found[8:12]).all() and (found[4:7] == found[16:]).all()
    assert len(set(found.tolist())) == 7  # nothing, o, on, one, t, tw, two
