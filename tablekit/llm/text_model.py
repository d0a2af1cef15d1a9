"""How probable a language model finds each text, with the bits per byte.

Running text is predicted bit by bit. Several predictors each know the counts of zeros and ones
after another stretch of what came before: the last bytes, the word so far, and the word so far
with the whole word before it. Stretches are hashed into tables of fixed size. The predictors'
log-odds are added with weights, chosen by the bit and by how many predictors have seen the like
before. The weights are learned online, text after text, and a last table corrects
probabilities that turn out too high or too low (an adaptive probability map).

Each word's probability is the mean of that and of what its own counts say, per group of texts
(such as a language); what the counts are discounted by goes from the group to the whole corpus.
A text belongs to one group, and its probability is the sum over groups. All counts cover
the whole training corpus, every text as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.graph import saved
from tablekit.llm.words import as_long, hashes_since, text_slices

ORDERS, ROW_BITS, BLOCKS = (1, 2, 3, 5), 16, 512
PREDICTORS = len(ORDERS) + 2
STOP = 32  # the byte after each word, and once more after each text
BLOCK_BYTES = 1 << 14  # predicted at once
STEP_BYTES = 1 << 15  # learned from before weights move
PART_BYTES = 1 << 16  # of texts handled together: what is worked out for them stays small enough to reuse its memory
LEVELS = 1 << 13  # of the weighted log-odds
# Tables are handed on after so many bytes: single precision counts no further one by one.
TABLE_BYTES = 1 << 24
# Words whose counts every task holds; those of rarer ones are joined.
FREQUENT_WORDS = 1 << 18
GROUPS = 7
DISCOUNT = 0.75
BITS = np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1  # of each half of a byte


def _unit(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class BitPredictors:
    """Bit predictors over hashed contexts of running text, and how to combine them.

    A context has a row of 16 counts, one per value of the next half of a byte. What these say of the value's
    four bits, each after those before it, is kept side by side, so that one lookup serves all four.
    """

    counts: np.ndarray = field(default_factory=lambda: np.zeros((PREDICTORS << ROW_BITS, 16), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((8, PREDICTORS + 1, PREDICTORS), 0.3, np.float32))
    seen: np.ndarray = field(default_factory=lambda: np.zeros((8, 33, 2)))
    weighted: tuple[list[np.ndarray], np.ndarray] | None = None  # see _weighted_odds; made when first needed
    other_odds: np.ndarray | None = None  # the log-odds of all counts, the bits in question themselves left out

    @staticmethod
    def contexts(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each predictor knows before each byte, hashed; ``lengths`` are those of the texts, stops included."""
        begin = np.cumsum(lengths) - lengths
        found, context, codes = np.empty((PREDICTORS, len(data)), np.uint32), np.zeros(len(data), np.uint32), data + np.uint32(1)
        for back in range(1, max(ORDERS) + 1):
            before = np.empty_like(codes)
            before[back:] = codes[:-back]
            for k in range(back):  # nothing is known of the text before
                before[begin[lengths > k] + k] = STOP + 1
            context += before
            context *= np.uint32(0x2C1B3C6D)
            if back in ORDERS:
                found[ORDERS.index(back)] = context ^ context >> np.uint32(15)
        word = np.append(0, np.flatnonzero(data[:-1] == STOP) + 1)
        before, first = np.append(0, word[:-1]), np.searchsorted(word, begin)
        before[first] = begin
        found[len(ORDERS):] = hashes_since(data, np.stack([word, before]), np.diff(word, append=len(data)), np.uint32)
        return found

    @classmethod
    def halves(cls, texts: list[bytes]) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
        """(bytes, place of the first bit, counts per predictor, values) for both halves of all bytes of the texts and their stops."""
        data = np.frombuffer(bytes([STOP]).join([*texts, b""]), np.uint8)
        contexts = cls.contexts(data, np.fromiter(map(len, texts), np.int64, len(texts)) + 1) if texts else None
        tables = np.arange(PREDICTORS, dtype=np.uint32)[:, None] << np.uint32(ROW_BITS + 4)
        for at in range(0, len(data), BLOCK_BYTES):
            own = slice(at, min(at + BLOCK_BYTES, len(data)))
            known = contexts[:, own] * np.uint32(0x85EBCA6B)
            high, low = (data[own] >> 4).astype(np.uint32), (data[own] & 15).astype(np.uint32)
            # The second half's context is the first one's and the first half.
            after = known + (high + np.uint32(1)) * np.uint32(0x9E3779B1 * 0x85EBCA6B & 0xFFFFFFFF)
            for place, half, row in ((0, high, known), (4, low, after)):
                row >>= np.uint32(28 - ROW_BITS)
                row &= np.uint32((1 << ROW_BITS) - 1 << 4)
                row += half
                row += tables
                yield own, place, row.astype(np.intp), half

    def count(self, texts: list[bytes]) -> None:
        self.weighted = self.other_odds = None
        for _, _, at, _ in self.halves(texts):
            np.add.at(self.counts.reshape(-1), at.ravel(), np.float32(1))

    def _bit_odds(self, others: bool = False, rows: slice | np.ndarray = slice(None), units=(1024,) * 4) -> np.ndarray:
        """Per count of the given rows, the log-odds of its four bits in 1024ths or other units, as one number; 0 where nothing was seen."""
        every = self.counts[rows]
        odds = np.empty((len(every), 16, 4), np.int16)
        for at in range(0, len(every), 1 << 11):
            counts = every[at: at + (1 << 11)]
            for place in (3, 2, 1, 0):
                zeros, ones = counts[:, ::2], counts[:, 1::2]
                by_bit = odds[at: at + len(counts)].reshape(len(counts), 1 << place, 2, -1, 4)[..., place]
                for bit in (0, 1):
                    if others or not bit:
                        no, yes = (np.maximum(n - np.float32(others and bit == k), 0) for k, n in enumerate((zeros, ones)))
                        found = np.log((yes + np.float32(0.3)) / (no + np.float32(0.3)))
                        found = np.rint(found * np.float32(units[place])).astype(np.int16)
                        found[(found == 0) & (yes + no > 0)] = 1
                    by_bit[:, :, bit] = found[:, :, None]
                counts = zeros + ones
        return odds.view(np.uint64).ravel()

    def _weighted_odds(self) -> tuple[list[np.ndarray], np.ndarray]:
        """For each half of a byte, the log-odds times the weights for when all predictors have seen the like; and their unit.

        Kept like the log-odds themselves, in such units that the predictors' sum fits into 16 bits.
        """
        weights = self.weights[:, -1].reshape(2, 4, PREDICTORS)
        largest = np.log(self.counts.sum(1).reshape(PREDICTORS, -1).max(1) / 0.3 + 1)
        units = 32000 / np.maximum((np.abs(weights) * largest).sum(2).max(1), 12)
        tables = [np.empty(self.counts.size, np.uint64) for _ in units]
        for table, weight, unit in zip(tables, weights, units):
            for k, part in enumerate(table.reshape(PREDICTORS, -1)):
                part[:] = self._bit_odds(rows=slice(k << ROW_BITS, k + 1 << ROW_BITS), units=weight[:, k] * unit)
        return tables, units

    @staticmethod
    def _partly(odds: np.ndarray) -> np.ndarray:
        """The columns of fourfold log-odds in which some predictor has not seen the like of some bit."""
        return np.flatnonzero((odds.view(np.int16) == 0).any(0).view(np.uint32) != 0)

    def _mixed(self, place: int, odds: np.ndarray, even: np.ndarray, bits: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The weighted log-odds; which of them some predictor says nothing on; and how many do say something on these.

        ``odds``, in 1024ths, has a row per predictor and in turn ``bits`` bits from ``place``; ``even`` is the sum with the weights for
        when all predictors have seen the like, as most often.
        """
        partly = np.unique(np.flatnonzero(odds == 0) % odds.shape[1])
        some = odds[:, partly]
        seen = (some != 0).sum(0)
        even[partly] = (some.T * self.weights[place + partly % bits, seen]).sum(1) / 1024
        return np.clip(even, -12, 12, out=even), partly, seen

    def _mixed_fourfold(self, first: int, odds: np.ndarray) -> np.ndarray:
        """The weighted log-odds of the four bits from place ``first``, a row each, by those of the predictors."""
        even = np.einsum("pnk,kp->nk", odds.reshape(PREDICTORS, -1, 4), self.weights[first: first + 4, -1] / 1024)
        return self._mixed(first, odds, even.ravel(), 4)[0].reshape(-1, 4).T

    def learn(self, texts: list[bytes], step: float = 0.3) -> None:
        """Adapt weights and the last table to texts that have been counted."""
        if self.other_odds is None:
            # The counts hold the very bits to predict, which are not known beforehand.
            self.other_odds = self._bit_odds(others=True)
        slopes, curves = np.zeros((2, *self.weights.shape))
        size = sum(map(len, texts)) + len(texts)
        for own, first, at, half in self.halves(texts):
            found, places = self.other_odds[at], slice(first, first + 4)
            partly = self._partly(found)
            some = found.take(partly, 1).view(np.int16).astype(np.float32)
            mixed = self._mixed_fourfold(first, some)
            four = np.ascontiguousarray(found.view(np.int16).reshape(*at.shape, 4).transpose(2, 0, 1))
            for k, odds in enumerate(four):
                place, bit, odds, few = first + k, half >> np.uint32(3 - k) & np.uint32(1), odds.astype(np.float32), some[:, k::4]
                total = self.weights[place, -1] / 1024 @ odds
                total[partly] = mixed[k]
                np.clip(total, -12, 12, out=total)
                one, gate = _unit(total), ((few != 0).sum(0) == np.arange(PREDICTORS + 1)[:, None]).astype(np.float32)

                def summed(values: np.ndarray, by: np.ndarray, few: np.ndarray) -> np.ndarray:
                    """The sums of ``values`` times ``by`` for each number of predictors that have seen the like."""
                    sums = gate * values[partly] @ few.T
                    values[partly] = 0
                    sums[-1] += by @ values
                    return sums

                slopes[place] += summed(bit.astype(np.float32) - one, odds, few)
                odds *= odds
                curves[place] += summed(one * (1 - one), odds, few * few)
                total *= np.float32(4 / 3)
                total += np.float32(16.5)
                level = total.astype(np.uint32)
                level += level
                level += bit
                self.seen[place] += np.bincount(level, minlength=66).reshape(33, 2)
            if own.stop % STEP_BYTES == 0 or own.stop == size:
                # Newton's step for one weight, shared among all that move at once.
                self.weights[places] += step / PREDICTORS * slopes[places] * 1024 / (curves[places] + 20 * 1024 ** 2)
                slopes[places] = curves[places] = 0

    def _chances(self, units: np.ndarray) -> np.ndarray:
        """Per place, bit and level of the weighted log-odds in 16 bits, the log10 of the bit's probability."""
        total = np.clip((np.arange(LEVELS) + 0.5 - LEVELS / 2) * (65536 / LEVELS) / np.repeat(units, 4)[:, None], -12, 12)
        refined = (self.seen[:, :, 1] + 20 * _unit((np.arange(33) - 16) * 3 / 4)) / (self.seen.sum(2) + 20)
        one = np.stack([_unit(t) + np.interp(t * 4 / 3 + 16, np.arange(33), r) for t, r in zip(total, refined)]) / 2
        return np.log10(np.stack([1 - one, one], 1)).astype(np.float32)

    def log10_bytes(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each byte of the texts and their stops."""
        if self.weighted is None:
            tables, units = self._weighted_odds()
            self.weighted = tables, units, self._chances(units).reshape(2, -1)
        tables, units, chances = self.weighted
        found = np.zeros(sum(map(len, texts)) + len(texts))
        level_of = (np.arange(4) * 2 + BITS) * LEVELS + LEVELS // 2  # where the levels of each value's bits are
        for own, first, at, half in self.halves(texts):
            odds = tables[first // 4][at]
            total = np.add.reduce(odds.view(np.int16), 0, np.int16).reshape(-1, 4)
            partly = self._partly(odds)
            if len(partly):
                rows, back = np.unique(at[:, partly] >> 4, return_inverse=True)
                own_odds = self._bit_odds(rows=rows).reshape(-1, 16)[back.reshape(-1, len(partly)), at[:, partly] & 15]
                own_odds = own_odds.view(np.int16).astype(np.float32)
                total[partly] = np.rint(self._mixed_fourfold(first, own_odds).T * units[first // 4])
            level = level_of.take(half, 0)
            level += total >> (65536 // LEVELS).bit_length() - 1
            found[own] += chances[first // 4].take(level) @ np.ones(4, np.float32)
        return found

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text with its stop."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        total = self.log10_bytes(texts)
        return np.add.reduceat(total, np.cumsum(lengths) - lengths) if texts else total


def _running(texts) -> list[bytes]:
    """The lower-cased words of each text of a slice, each with its stop."""
    data = texts.data.tobytes().lower()
    return [b" ".join([*data[a:b].split(), b""]) for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]


def _vocabulary(rows: DataFrame, groups: int) -> DataFrame:
    """(hash, n, g0, g1, ...) of all words: counts in training texts, in all and per group."""
    names = [f"g{k}" for k in range(groups)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [], []
            for texts in text_slices([batch]):
                own = texts.batch.column("grp").to_numpy(zero_copy_only=False)  # -1: not for training
                group = np.repeat(own, np.diff(texts.first_word))
                found, back = np.unique(texts.word_hashes(), return_inverse=True)
                table = np.bincount(back * (groups + 1) + group + 1, minlength=len(found) * (groups + 1))
                keys.append(found)
                counts.append(table.reshape(-1, groups + 1)[:, 1:])
            if keys:
                found, back = np.unique(np.concatenate(keys), return_inverse=True)
                counts = np.concatenate(counts)
                sums = [np.bincount(back, counts[:, k], len(found)).astype(np.int64) for k in range(groups)]
                yield pa.RecordBatch.from_arrays([as_long(found), *map(pa.array, sums)], ["hash", *names])

    found = rows.mapInArrow(run, "hash long, " + ", ".join(f"{g} long" for g in names))
    summed = found.groupBy("hash").agg(*[F.sum(g).alias(g) for g in names])
    return summed.withColumn("n", sum((F.col(g) for g in names), F.lit(0)))


def _fit_predictors(rows: DataFrame) -> BitPredictors:
    """Counts, then weights, over all texts of ``rows``; every task learns on its own part."""
    size = (PREDICTORS << ROW_BITS + 4) // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(
                [b.tobytes() for b in own.counts.reshape(BLOCKS, size)])], ["block", "counts"])

        own, n = BitPredictors(), 0
        for texts in text_slices(batches, size=PART_BYTES):
            if n and n + len(texts.data) > TABLE_BYTES:
                yield table()
                own, n = BitPredictors(), 0
            own.count(_running(texts))
            n += len(texts.data)
        if n:
            yield table()

    def add(block: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.float32).astype(np.float64) for c in block["counts"])
        return pd.DataFrame({"block": block["block"].iloc[:1], "counts": [total.astype(np.float32).tobytes()]})

    schema = "block int, counts binary"
    blocks = rows.mapInArrow(count, schema).groupBy("block").applyInPandas(add, schema).toArrow()  # a table of fixed size
    model = BitPredictors()
    for block, counts in zip(blocks["block"].to_pylist(), blocks["counts"]):
        model.counts.reshape(BLOCKS, size)[block] = np.frombuffer(counts.as_buffer(), np.float32)
    del blocks

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = BitPredictors(model.counts), 0
        for texts in text_slices(batches, size=PART_BYTES):
            own.learn(_running(texts))
            n += len(texts.data)
        values = np.concatenate([own.weights.ravel() * float(n), own.seen.ravel(), [n]])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["place", "value"])

    sums = rows.mapInArrow(learn, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    values = np.zeros(model.weights.size + model.seen.size + 1)
    for r in sums:
        values[r.place] = r.value
    if values[-1]:
        model.weights = (values[: model.weights.size].reshape(model.weights.shape) / values[-1]).astype(np.float32)
        model.seen = values[model.weights.size: -1].reshape(model.seen.shape)
    return model


def text_scores(documents: DataFrame, held_out: str, group: str | None = None, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, ...), how probable its text is.

    The SQL condition ``held_out`` tells the rows that the model does not learn from; ``group`` names a
    column with a kind of text, such as a language, of which the most frequent seven count.
    Columns: doc_id; held_out; n_tokens, lower-cased (A-Z) words and one end; n_known, those seen in
    training texts; train_tokens, of all these texts; base_score, the sum of log10 of (count + 1) /
    (train_tokens + different tokens + 1); score, the model's log10 probability; bits_per_byte.

    A missing or empty text is an end only. With nothing to learn from, all bits have
    even odds. Repeated rows are scored and counted each. ``documents`` must be the same rows
    each time it is read. ``frequent_words`` bounds the memory of a task and leaves the scores as they are.
    """
    apart = F.coalesce(F.expr(held_out), F.lit(False))
    kinds = [r[0] for r in documents.where(~apart).groupBy(F.col(group) if group else F.lit("")).count()
             .orderBy(F.desc("count"), F.col(group) if group else F.lit("")).limit(GROUPS).collect()]
    kind = F.lit(len(kinds))
    for k, name in enumerate(kinds):
        kind = F.when((F.col(group) if group else F.lit("")).eqNullSafe(F.lit(name)), F.lit(k)).otherwise(kind)
    groups = len(kinds) + 1
    rows = documents.select("doc_id", "text", apart.alias("held_out"), F.when(apart, -1).otherwise(kind).cast("int").alias("grp"))

    vocabulary = saved(_vocabulary(rows, groups), "vocabulary")
    names = [f"g{k}" for k in range(groups)]
    sums = vocabulary.agg(F.count("*"), F.sum((F.col("n") > 0).cast("long")), F.sum("n"), *[F.sum(g) for g in names],
                          *[F.sum((F.col(g) > 0).cast("long")) for g in names]).first()
    ends = {r[0]: r[1] for r in rows.where("grp >= 0").groupBy("grp").count().collect()}
    texts = sum(ends.values())
    tokens, types = (sums[2] or 0) + texts, (sums[1] or 0) + (texts > 0)
    group_tokens = np.array([(sums[3 + k] or 0) + ends.get(k, 0) for k in range(groups)], float)
    group_types = np.array([(sums[3 + groups + k] or 0) + (k in ends) for k in range(groups)], float)
    model = _fit_predictors(rows.where("grp >= 0").select("text"))

    def base(n):
        return F.log10((n + F.lit(1.0)) / float(tokens + types + 1))

    def counted(n, own, k: int):
        """What counts alone say of a word in group ``k``."""
        plain = F.greatest(n - F.lit(DISCOUNT), F.lit(0.0)) / float(max(tokens, 1))
        share = float(DISCOUNT * group_types[k] / group_tokens[k]) if group_tokens[k] else 1.0
        return F.greatest(own - F.lit(DISCOUNT), F.lit(0.0)) / float(max(group_tokens[k], 1)) + plain * share

    valued = saved(vocabulary.select("hash", "n", base(F.col("n")).alias("base"), *[
        counted(F.col("n"), F.col(g), k).alias(g) for k, g in enumerate(names)]), "word-scores")
    # The count that about frequent_words words exceed; those that reach it only are left to the join.
    reach = valued.agg(F.percentile_approx("n", max(0.0, 1 - frequent_words / max(1, sums[0])), 100_000)).first()[0] or 0
    frequent = valued.where(F.col("n") > max(1, reach)).toArrow()
    frequent = {c: frequent[c].to_numpy() for c in frequent.column_names}
    order = np.argsort(frequent["hash"].view(np.uint64))
    end = rows.sparkSession.range(1).select(base(F.lit(texts)), *[
        counted(F.lit(texts), F.lit(ends.get(k, 0)), k) for k in range(groups)]).first()
    hashes = frequent["hash"].view(np.uint64)[order]
    bases, chances = frequent["base"][order], [frequent[g][order] for g in names]
    half = 0.5 if tokens else 1.0  # without counts, all is left to the bits

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts_ in text_slices(batches, size=PART_BYTES):
            found = texts_.word_hashes()
            at = np.minimum(np.searchsorted(hashes, found), max(0, len(hashes) - 1))
            hit = hashes[at] == found if len(hashes) else np.zeros(len(found), bool)
            # Every word and, after the last of each text, its end.
            first = texts_.first_word + np.arange(len(texts_.first_word))
            inner = np.ones(first[-1], bool)
            inner[first[1:] - 1] = False
            running = _running(texts_)
            stops = np.flatnonzero(np.frombuffer(b" ".join([*running, b""]), np.uint8) == STOP)
            bits = np.add.reduceat(model.log10_bytes(running), np.append(0, stops[:-1] + 1)) + np.log10(half)

            odds = 10 ** np.maximum(bits, -300)

            def per_text(values: np.ndarray, last: float) -> np.ndarray:
                column = np.full(len(inner), last)
                column[inner] = np.where(hit, values[at], 0) if len(values) else 0
                return column

            totals = [np.add.reduceat(per_text(np.ones(len(hashes)), float(texts > 0)), first[:-1]),
                      np.add.reduceat(per_text(bases, end[0]), first[:-1])]
            for k in range(groups):
                chance = half * per_text(chances[k], end[k + 1])
                totals.append(np.add.reduceat(np.where(chance > 0, np.log10(chance + odds), bits), first[:-1]))
            rare = np.append(0, np.cumsum(~hit))[texts_.first_word]
            yield pa.RecordBatch.from_arrays([
                texts_.batch.column("row"), texts_.batch.column("doc_id"), texts_.batch.column("held_out"),
                pa.array(np.diff(texts_.first_word) + 1), pa.array(np.diff(texts_.offsets)),
                pa.array(np.stack(totals, 1).tolist(), pa.list_(pa.float64())),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.StructArray.from_arrays(
                    [as_long(found[~hit]), pa.array(bits[inner][~hit])], ["hash", "bits"]))],
                ["row", "doc_id", "held_out", "n_tokens", "n_bytes", "sums", "rare"])

    scored = saved(rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
                   .mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_bytes long, sums array<double>, "
                                      "rare array<struct<hash:long,bits:double>>"), "scores")
    # So far, rare words have only the probability of their bits: add what their counts make of it.
    bits = F.pow(F.lit(10.0), F.greatest("bits", F.lit(-300.0)))
    gains = [F.when(F.col(g) > 0, F.log10(F.col(g) * half + bits) - F.col("bits")) for g in names]
    rare = (scored.select("row", F.inline("rare")).join(valued, "hash").groupBy("row")
            .agg(*[F.sum(x).alias(f"s{k}") for k, x in enumerate([(F.col("n") > 0).cast("double"), F.col("base"), *gains])]))
    total = [F.col("sums")[k] + F.coalesce(f"s{k}", F.lit(0.0)) for k in range(groups + 2)]
    weight = (group_tokens + 1) / (group_tokens + 1).sum()
    each = [t + F.lit(float(np.log10(w))) for t, w in zip(total[2:], weight)]
    best = F.greatest(*each) if groups > 1 else each[0]
    joined = scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", F.round(total[0]).cast("long").alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        total[1].alias("base_score"), (best + F.log10(sum((F.pow(F.lit(10.0), e - best) for e in each), F.lit(0.0)))).alias("score"), "n_bytes")
    return joined.withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).drop("n_bytes")
