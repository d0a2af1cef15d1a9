"""Texts as token ids of a byte-level vocabulary, and back again, for texts without any white space too.

A text is split into stretches (a word with the space before it, a number, punctuation, white space), and
each is merged from single bytes, always the pair of the lowest rank, the leftmost first. Pairs wait in
one bucket per rank. A two-level bitmap tells the lowest rank with a waiting pair, so a merge
costs the same in a short word as in one of a million letters.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.words import KnownWords, text_slices

# White space as Unicode defines it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token reaches from one of these stretches into the next.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
ENCODED_BYTES = 1 << 22  # of text at once
DECODED_ROWS = 500


def _letters_and_numbers() -> list[str]:
    """Two sets of characters, written for a pattern: letters and numbers, as the tiktoken library knows them.

    The tables of Python and of other libraries are of other Unicode versions and would split some texts otherwise.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = []
    for kind in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        codes = np.frombuffer(library.decode_bytes(library.encode_ordinary(every)).decode().encode("utf-32-le"), "<u4")
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
        found.append("".join(f"{chr(r[0])}-{chr(r[-1])}" for r in runs))
    return found


def _splitter() -> re.Pattern[str]:
    letter, number = _letters_and_numbers()
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
                      f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class RankQueue:
    """Places by rank; the lowest rank is found by the first bit set in two levels of bitmaps."""

    def __init__(self, ranks: np.ndarray, places: np.ndarray):
        self.places, self.groups, self.ranks = {}, 0, {}
        order = np.argsort(ranks, kind="stable")
        found, first = np.unique(ranks[order], return_index=True)
        for rank, group in zip(found.tolist(), np.split(places[order], first[1:])):
            self._open(rank, group.tolist())

    def _open(self, rank: int, places: list[int]) -> None:
        self.places[rank] = places
        group = rank >> 8
        self.groups |= 1 << group
        self.ranks[group] = self.ranks.get(group, 0) | 1 << (rank & 255)

    def put(self, ranks: np.ndarray, places: np.ndarray) -> None:
        waiting = self.places
        for rank, place in zip(ranks.tolist(), places.tolist()):
            if rank in waiting:
                waiting[rank].append(place)
            else:
                self._open(rank, [place])

    def take(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all its places, from left to right."""
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.ranks[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        self.ranks[group] = bits = bits & bits - 1
        if not bits:
            self.groups &= self.groups - 1
        return rank, np.array(sorted(set(self.places.pop(rank))))


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """A vocabulary of byte strings by rank, which are also their ids."""

    def __init__(self, path: str):
        self.ranks = ranks = read_ranks(path)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # All pairs of tokens that make up a third, as one number, with the third's rank.
        pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.keys = np.array([*sorted(pairs), 1 << 62])
        self.values = np.array([*map(pairs.get, self.keys[:-1].tolist()), -1])
        # Tokens that may have to merge again before others of their rank do.
        self.hasty = {part for key, rank in pairs.items() for part in (key >> 32, key & 0xFFFFFFFF) if rank < part}
        self.split = _splitter()

    def joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of tokens, or -1."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.values[at], -1)

    def encoded(self, chunks: list[str]) -> list[bytes]:
        """The ids (32-bit, little-endian) of each of some ``CHUNKS``."""
        # A word of plain letters with or without a space before it is one stretch.
        split = {c: self.split.findall(c) for c in chunks if not (c.isascii() and c.removeprefix(" ").isalpha())}
        words = {w: w.encode() for w in {c for c in chunks if c not in split}.union(*split.values())}
        ids = {w: np.array([self.ranks[b]], "<i4").tobytes() for w, b in words.items() if b in self.ranks}
        rest = [w for w in words if w not in ids]
        ids.update(zip(rest, self.merged([words[w] for w in rest])))
        return [b"".join(map(ids.__getitem__, split[c])) if c in split else ids[c] for c in chunks]

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, merged from single bytes; all words share one queue."""
        raw = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        if not words:
            return []
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        # A part is known by its first byte. Behind each word lies a stop that joins with nothing.
        token = self.bytes[raw]
        token[ends] = -1
        after, before = np.minimum(np.arange(1, len(raw) + 1), len(raw) - 1), np.arange(-1, len(raw) - 1)
        waiting, left = self.joint(token, token[after]), np.ones(len(raw), bool)
        left[ends] = False
        queue = RankQueue(waiting[waiting >= 0], np.flatnonzero(waiting >= 0))
        while queue.groups:
            rank, places = queue.take()
            places = places[waiting[places] == rank]  # of the others, a part has been merged since
            at = places
            if len(at) > 1 and (after[at[:-1]] == at[1:]).any():  # as in "aaa": every second one of a row
                order = np.arange(len(at))
                row = np.maximum.accumulate(np.where(np.append(True, after[at[:-1]] != at[1:]), order, 0))
                at = at[(order - row) % 2 == 0]
            if rank in self.hasty and len(at) > 1:
                near = np.stack([self.joint(token[before[at]], rank), self.joint(rank, token[after[after[at]]]),
                                 np.full(len(at), self.joint(rank, rank))])
                first = np.append(np.flatnonzero(((near >= 0) & (near < rank)).any(0)), len(at))[0]
                if first < len(at) - 1:  # what becomes of this one comes before the places behind it
                    at = at[: first + 1]
                    rest = places[places > at[-1]]
                    queue.put(np.full(len(rest), rank), rest)
            gone = after[at]
            behind = after[gone]
            token[at], after[at], before[behind] = rank, behind, at
            waiting[gone], left[gone] = -1, False
            changed = np.concatenate([before[at], at])
            waiting[changed] = new = self.joint(token[changed], token[after[changed]])
            queue.put(new[new >= 0], changed[new >= 0])
        ids = token[left].astype("<i4").tobytes()
        bounds = [0, *(4 * np.cumsum(left)[ends]).tolist()]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


_known: dict[str, KnownWords] = {}


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids array<int>): the token ids of every text of ``documents`` (doc_id, text), without special tokens.

    ``vocabulary`` is a file of the tiktoken library, on every executor: a token in base 64 and its rank on
    each line, single bytes among them. A missing or empty text has no ids. Repeated rows are encoded each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _known:
            _known[vocabulary] = KnownWords(BytePairs(vocabulary).encoded)
        for texts in text_slices(batches, size=ENCODED_BYTES):
            data, ends = texts.data.tobytes(), texts.offsets.tolist()
            ids = _known[vocabulary].joined([CHUNKS.findall(data[a:b].decode()) for a, b in zip(ends, ends[1:])])
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.RecordBatch.from_arrays([texts.batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``data``: the bytes that the ids stand for. Missing ids stand for none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_id = {i: token for token, i in read_ranks(vocabulary).items()}
        by_id = pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                ids = part.column("ids")
                offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), by_id.take(ids.flatten())), b"")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")
