"""Formatted conversations read back exactly; their masks hold each assistant text once."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tablekit.llm.chat_windows import chat_digests, chat_windows

SCHEMA = "conv_id long, turn int, role string, text string, window int"


def test_round_trip(spark):
    # Invented chat turns, some of which imitate the marks around turns.
    rnd = random.Random(4)
    parts = ["</turn>\n", "<turn assistant>", "\\l", "\\", "<", ">", "\\b", "é𝒳", " ", "hello ", "\n", "word " * 300]
    rows = []
    for conv in range(60):
        for turn in range(rnd.randrange(1, 30)):
            role = "system" if turn == 0 and conv % 2 else rnd.choice(["user", "assistant", None, "to>ol"])
            rows.append((conv, turn, role, rnd.choice([None, "", "".join(rnd.choice(parts) for _ in range(6))]), 1))
    rows += [(77, 1, "assistant", "again", 1)] * 2 + [(None, None, None, None, 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        talks[conv].append((turn if turn is not None else -1, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_digests(df).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{t}\n" for _, a, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_windows_keep_the_system_turn_and_some_history(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "be kind", 1)] + [(1, i, ["user", "assistant"][i % 2], f"turn {i} " + "x" * 100, 1) for i in range(1, 40)]
    windows = sorted(chat_windows(spark.createDataFrame(rows, SCHEMA), budget=512).collect(), key=lambda r: r.window)
    assert len(windows) > 3 and all(w.text.startswith("<turn system>be kind</turn>\n") for w in windows)
    assert [w.context for w in windows] == [0] + [3] * (len(windows) - 1)
    assert max(len(w.text) / 4 for w in windows) < 512
    assert chat_windows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_answers_are_learned_with_their_questions(spark):
    # Invented chat turns.
    rows = [(1, 0, "user", "q" * 1600, 1), (1, 1, "assistant", "a" * 1600, 1)]
    rows += [(2, i, ["user", "assistant"][i % 2], f"{i} " + "x" * 3000, 1) for i in range(12)]
    rows += [(3, i, ["user", "assistant"][i % 2], f"{i}", 1) for i in range(2100)]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [w.context for w in windows if w.conv_id == 1] == [0]
    for w in windows:
        roles = [t.split(">")[0] for t in w.text.split("</turn>\n")[:-1]]
        assert all(i and roles[i - 1] == "<turn user" for i in range(w.context, len(roles)) if roles[i] == "<turn assistant")
    assert sorted(w.window for w in windows if w.conv_id == 3) == list(range(sum(w.conv_id == 3 for w in windows)))
