"""Words and word shingles of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of bytes other than space and the ASCII controls tab to carriage return.
Texts are handled in slices of about a quarter of a megabyte, so memory does not follow the batch size;
only a single text longer than that makes a slice longer.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

BREAKS = np.zeros(256, bool)
BREAKS[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[tuple, np.ndarray] = {}


def _power_table(base: np.uint64, n: int, kind: type = np.uint64) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, or what ``kind`` holds; at least n of them, kept between calls."""
    table = _powers.get((int(base), kind))
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES * 2), base).astype(kind)
        table[0] = 1
        table = _powers[int(base), kind] = np.multiply.accumulate(table, dtype=kind)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def hashes_since(data: np.ndarray, since: np.ndarray, places: np.ndarray | None = None, kind: type = np.uint64) -> np.ndarray:
    """For each place in ``data``, a 64-bit hash of the bytes from ``since`` up to before it; per row of ``since``, if it has rows.

    ``places`` tells for how many places in turn each value of ``since`` holds, if not for one. With ``kind`` uint32, hashes
    have 32 bits, of which the upper ones are the better spread.
    """
    sums = np.zeros(len(data) + 1, kind)
    np.cumsum((data.astype(kind) + kind(1)) * _power_table(_BASE, len(data), kind)[: len(data)], dtype=kind, out=sums[1:])
    before, back = sums[since], _power_table(_INVERSE, len(data), kind)[since]
    if places is not None:
        before, back = np.repeat(before, places, -1), np.repeat(back, places, -1)
    found = (sums[:-1] - before) * back
    return mix(found) if kind is np.uint64 else found ^ found >> kind(15)


@dataclass
class Texts:
    """A slice of texts: their bytes, and where texts and words begin and end in them."""

    batch: pa.RecordBatch
    data: np.ndarray       # all bytes of the slice
    offsets: np.ndarray    # where text i starts; one more at the end
    starts: np.ndarray     # of words
    ends: np.ndarray       # of words, exclusive
    first_word: np.ndarray  # index of the first word of text i; one more at the end

    def word_hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z lower-cased if asked."""
        data = LOWER[self.data] if lower else self.data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[: len(data)],
                  out=sums[1:])
        back = _power_table(_INVERSE, len(data))
        return mix((sums[self.ends] - sums[self.starts]) * back[self.starts])


def _slice(batch: pa.RecordBatch, column: str) -> Texts:
    text = batch.column(batch.schema.get_field_index(column))
    if text.null_count:
        text = text.fill_null("")
    width = np.int64 if pa.types.is_large_string(text.type) else np.int32
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, width)[text.offset: text.offset + len(text) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~BREAKS[raw]
    first = np.zeros(len(raw) + 2, bool)  # a text begins here, so no word runs across
    first[at + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[2:])) + 1
    return Texts(batch, raw, at, starts, ends, np.searchsorted(starts, at))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of Arrow batches in slices of about ``size`` bytes of text, in order."""
    for batch in batches:
        text = batch.column(batch.schema.get_field_index(column))
        if not len(text):
            continue
        width = np.int64 if pa.types.is_large_string(text.type) else np.int32
        at = np.frombuffer(text.buffers()[1], width)[text.offset: text.offset + len(text) + 1].astype(np.int64)
        row = 0
        while row < len(text):
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield _slice(batch.slice(row, min(end, len(text)) - row), column)
            row = end


def shingle_sets(texts: Texts, size: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word n-grams.

    A text with fewer words than ``size`` has one n-gram, all its words; a text
    without words has none.
    """
    words = texts.word_hashes()
    salts = np.multiply.accumulate(np.full(size, _BASE, np.uint64))
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(size):
        grams += padded[k: k + len(words)] * salts[k]
    grams = mix(grams)
    for a, b in zip(texts.first_word[:-1].tolist(), texts.first_word[1:].tolist()):
        if b - a >= size:
            yield np.unique(grams[a: b - size + 1])
        elif b > a:
            short = int(np.sum(words[a:b] * salts[: b - a], dtype=np.uint64)) + (b - a)
            yield mix(np.array([short % (1 << 64)], np.uint64))
        else:
            yield grams[:0]


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Arrow's signed ones."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


class KnownWords:
    """What ``make`` turns words into, kept for words seen lately, in at most twice ``room`` bytes or so.

    ``parts`` may split a word into words whose values, one after the other, are its own; others have no parts.
    """

    ENTRY_BYTES = 200  # of a word and its value besides their contents

    def __init__(self, make: Callable[[list], list[bytes]], room: int = 128 << 20,
                 parts: Callable[[bytes], tuple] | None = None):
        # Plain dicts: a set's difference with one costs what the set holds, with a subclass what the dict does.
        self.make, self.parts, self.room, self.size, self.newer, self.older = make, parts, room, 0, {}, {}

    def __len__(self) -> int:
        return len(self.newer)

    def joined(self, texts: list[Collection]) -> list[bytes]:
        """The values of each text's words, one after the other."""
        words = set().union(*texts)
        if self.size > self.room:
            self.newer, self.older, self.size = {}, self.newer, 0
        missing = words.difference(self.newer)
        again = missing & self.older.keys()
        new, found = list(missing - again), {w: self.older[w] for w in again}
        if self.parts:
            split = {w: parts for w in new if (parts := self.parts(w))}
            if split:
                found.update(zip(split, self.joined(list(split.values()))))
                new = [w for w in new if w not in split and w not in self.newer]
        found.update(zip(new, self.make(new)))
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + self.ENTRY_BYTES * len(found)
        self.newer.update(found)
        return [b"".join(map(self.newer.__getitem__, text)) for text in texts]
