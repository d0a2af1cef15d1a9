"""Packing: the tokenizer's own ids, gapless places, and hardly more sequences than tokens need."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from tablekit.llm import packing
from tablekit.llm.packing import packed, token_pieces
from tablekit.llm.words import KnownWords

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_places_and_room(spark):
    rnd = random.Random(2)
    odd = ["It's THE end, isn't it?", "É́cole ÉCOLE écolé ß Σας", "a,b.c ...,, 12,5.", "x y z\u0085w\x1cv", "<|endoftext|> <|startoftext|>",
           "İstanbul ﬁ", "日本語 テスト 🙂", "", " \n", None, "don't'll 's"]
    texts = odd + [" ".join(rnd.choice(["the", "of", "Tion,", "and.", "ère"]) for _ in range(rnd.randrange(400))) for _ in range(500)]
    texts.append("word " * 1000)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5000, "twice", 1)] * 2,
                               "doc_id long, text string, length int")
    rows = packed(token_pieces(df.repartition(4), FILE, 256), 256).collect()
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == r.piece * 256 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        got = sum((ids[i][p] for p in sorted(ids[i])), [])
        assert got == tokenizer.encode(t or "", add_special_tokens=False).ids + [1], t
    assert sum(r.doc_id == 5000 for r in rows) == 2
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.02 + 2
    assert packed(token_pieces(df.where("false"), FILE)).count() == 0


def test_pipeline_packs_the_tokens_themselves(spark):
    df = spark.createDataFrame([(1, "the end of it"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pack_sequences(spark, df, "").collect()}
    assert rows == {1: Tokenizer.from_file(FILE).encode("the end of it", add_special_tokens=False).ids + [1], 2: [1]}


def test_pipeline_leaves_no_words_in_workers(spark):
    df = spark.createDataFrame([(i, "zyxwvu the end") for i in range(16)], "doc_id long, text string").repartition(4)
    assert pack_sequences(spark, df, "").count() == 16

    def remembered(batches):
        for batch in batches:
            held = any(b"zyxwvu" in known.newer for known in packing._known.values())
            yield pa.RecordBatch.from_arrays([pa.array([held])], ["held"])

    assert not any(r.held for r in df.mapInArrow(remembered, "held boolean").collect())


def test_marks_behind_a_word_leave_its_letters_known():
    words, made = packing.WordTokenizer(FILE), []
    known = KnownWords(lambda new: made.extend(new) or words.encoded(new), parts=words.parts)
    texts = [[b"zyxwvu", b"zyxwvu.", b"zyxwvu***"], [b"zyxwvu***,", "\u00e9col\u00e9,".encode(), b"don't.", b"..."], [b"zyxwvu!", b"."]]
    for text in texts:
        expected = Tokenizer.from_file(FILE).encode(b" ".join(text).decode(), add_special_tokens=False).ids
        assert np.frombuffer(known.joined([text])[0], "<u4").tolist() == expected
    assert made.count(b"zyxwvu") == 1 and b"zyxwvu." not in made and len(made) == len(set(made))
