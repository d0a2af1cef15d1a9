"""Tokenised documents packed into sequences of a fixed length with little room left over.

Sum-of-squares packing: a document goes where it keeps the numbers of open sequences per
remaining room most even, that is, where the sum of their squares becomes smallest. Such a
mix of rooms has a place for nearly every later document.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.graph import saved
from tablekit.llm.words import KnownWords, text_slices

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces packed by one task at a time.
GROUP_PIECES = 100_000
# What may follow a word's letters without changing their ids.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> str:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else one from 256 up."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in prints else next(others)) for b in range(256))


class WordTokenizer:
    """Token ids of byte strings without white space.

    For tokenizers that never join text across white space. Plain lower-case words skip
    the steps before the vocabulary's merges, which do not change them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def ids(self, word: bytes) -> list[int]:
        text = word.decode()
        if text.isalpha() and text == text.lower() and (text.isascii() or unicodedata.is_normalized("NFC", text)):
            return [t.id for t in self.merge(word.decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def parts(word: bytes) -> tuple:
        """The letters of a word and the marks behind them, which have ids of their own; nothing for other words."""
        letters = word.rstrip(MARKS)
        return (letters, word[len(letters):]) if len(letters) < len(word) and letters.decode().isalpha() else ()

    def encoded(self, words: list[bytes]) -> list[bytes]:
        """The ids (32-bit, little-endian) of each word."""
        ids = [self.ids(word) for word in words]
        every = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, ids), initial=0)]
        return [every[a:b] for a, b in pairwise(ends)]


_known: dict[tuple[str, int], KnownWords] = {}


def token_pieces(documents: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 cache_bytes: int = 128 << 20, keep_words: bool = True) -> DataFrame:
    """The token ids of ``documents`` (doc_id, text), cut into pieces of at most ``longest`` tokens.

    Columns: doc_id; piece, from 0; start, the document's tokens before it; length; ids, 32-bit
    little-endian. ``tokenizer`` is a file of the tokenizers library, on every executor, that
    lower-cases and never joins text across white space. Every document ends with
    ``end_id``; a missing or empty text is that id alone. Other columns are ignored. Each
    Python worker remembers words in up to twice ``cache_bytes``; without ``keep_words`` only until its
    task ends, which leaves the memory to the jobs that follow in the same session.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known.get((tokenizer, cache_bytes)) if keep_words else None
        if known is None:
            words = WordTokenizer(tokenizer)
            known = KnownWords(words.encoded, cache_bytes, words.parts)
            if keep_words:
                _known[tokenizer, cache_bytes] = known
        end = np.array([end_id], "<u4").tobytes()
        for texts in text_slices(batches):
            data, ends, rows = texts.data.tobytes().lower(), texts.offsets.tolist(), []
            every = known.joined([data[a:b].split() for a, b in zip(ends, ends[1:])])
            for doc, ids in zip(texts.batch.column("doc_id").to_pylist(), every):
                ids += end
                rows += [(doc, i, i * longest, len(part) // 4, part) for i, at in enumerate(range(0, len(ids), 4 * longest))
                         for part in [ids[at: at + 4 * longest]]]
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids"])
        if not keep_words:
            del known
            pa.default_memory_pool().release_unused()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, placed in the given order."""
    open_, by_room = np.zeros(room + 1, np.int64), [[] for _ in range(room + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i, size in enumerate(lengths.tolist()):
        # Moving a sequence from room g to g - size changes the sum by 2 * (open[g - size] - open[g] + 1).
        change = open_[: room - size + 1] - open_[size:]
        change[0] -= 1  # a full sequence is open no more
        change[open_[size:] == 0] = len(lengths)
        left = int(change.argmin())
        if open_[left + size] and change[left] < open_[room - size]:
            at = by_room[left + size].pop()
            open_[left + size] -= 1
        else:
            left, at = room - size, made
            made += 1
        sequence[i], offset[i] = at, room - left - size
        if left:
            by_room[left].append(at)
            open_[left] += 1
    return sequence, offset


def packed(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies in sequences of at most ``room`` tokens.

    ``length`` is from 1 to ``room``. Pieces are dealt at random into groups of about
    ``GROUP_PIECES``, each packed by one task, longest first; only the last sequences of a group
    stay partly empty. Rows that repeat are placed as rows of their own.
    """
    rows = saved(pieces.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")), "pieces")
    groups = rows.count() // GROUP_PIECES + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("length", ascending=False, kind="stable")
        sequence, offset = sum_of_squares(group["length"].to_numpy(), room)
        return pd.DataFrame({"row": group["row"], "sequence_id": sequence * groups + group["dealt"], "offset": offset})

    # Only lengths are packed; the pieces meet their places afterwards.
    dealt = rows.select("row", F.col("piece.length").cast("long").alias("length"),
                        F.pmod(F.xxhash64("row"), F.lit(groups)).alias("dealt"))
    places = dealt.groupBy("dealt").applyInPandas(pack, "row long, sequence_id long, offset long")
    return rows.join(places, "row").select("piece.*", "sequence_id", "offset")
