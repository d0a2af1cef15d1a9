"""Byte-pair encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import tiktoken

from tablekit.llm.byte_pairs import BytePairs, decoded, encoded
from tablekit.llm.words import KnownWords

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library_and_back(spark):
    rnd = random.Random(5)
    texts = ["It's  they'll 's \n 's", "a \n b  c   d", "   x", "x   ", "\t\x1c\x85   a b", "l'été ÉTÉ ½ ² ٣ 12,5", "日本語のテキスト。🙂👍🏽",
             "<|endoftext|>", "a" * 3000, "ab" * 2000, "͸\U000323b0Ᲊ x", "", None]
    texts += ["".join(rnd.choices("ab'st \n1é.,漢", k=rnd.randrange(60))) for _ in range(3000)]
    texts += ["".join(chr(rnd.choice([rnd.randrange(0xD800), rnd.randrange(0xE000, 0x110000)])) for _ in range(50)) for _ in range(500)]
    df = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, data binary").repartition(3)
    plain = library(FILE)
    rows = decoded(encoded(df, FILE), FILE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text) and bytes(r.data) == text.encode(), text
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert bytes(decoded(nothing, FILE).first().data) == b"" and encoded(df.where("false"), FILE).count() == 0


def test_ranks_in_any_order(tmp_path):
    """A merged pair may be of a lower rank than the pairs it came from."""
    rnd = random.Random(6)
    tokens = [bytes([b]) for b in range(256)]
    longer = sorted({bytes(rnd.choices(b"abc", k=rnd.randrange(2, 6))) for _ in range(150)})
    rnd.shuffle(longer)
    path = tmp_path / "made.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens + longer)))
    words = list({bytes(rnd.choices(b"abc", k=rnd.randrange(1, 40))) for _ in range(3000)})
    plain = library(str(path))
    chunks = [w.decode() for w in words]
    assert [np.frombuffer(i, "<i4").tolist() for i in BytePairs(str(path)).encoded(chunks)] == [plain.encode_ordinary(c) for c in chunks]


def test_forgotten_words_are_made_again():
    known = KnownWords(lambda words: [w.encode() for w in words], room=1000)
    for n in range(50):
        assert known.joined([[str(n), "a", str(n // 3)], []]) == [f"{n}a{n // 3}".encode(), b""]
        assert len(known) + len(known.older) < 20


def test_a_lookup_does_not_walk_through_all_known_words():
    class Word(bytes):
        hashed = 0

        def __hash__(self):
            Word.hashed += 1
            return super().__hash__()

    known = KnownWords(lambda words: [bytes(w) for w in words])
    known.joined([[Word(b"%d" % n) for n in range(1000)]])
    Word.hashed = 0
    assert known.joined([[Word(b"7"), Word(b"new")]]) == [b"7new"] and Word.hashed < 100


def test_plain_words_are_not_split(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate([*(bytes([b]) for b in range(256)), b"ab", b" ab"])))
    pairs = BytePairs(str(path))
    pairs.split = None
    assert [np.frombuffer(i, "<i4").tolist() for i in pairs.encoded([" ab", "abc"])] == [[257], [256, 99]]
