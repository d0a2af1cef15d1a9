"""Quality verdicts from statistics of whole texts: two fixed rules, then boosted trees.

The trees are fitted to labelled documents with numpy and stored level by level in flat arrays,
so that all trees score all rows of a batch in a few array steps. Some statistics may only ever
count against a document: more repetition or more symbols never makes it pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.graph import saved
from tablekit.llm.words import _BASE, BREAKS, Texts, mix, text_slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the trees see, and whether more of it may only lower (-1) the score.
FEATURES = {"word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "upper_share": 0, "mark_share": 0,
            "digit_share": 0, "distinct_share": 0, "line_words": 0}
WINDOW = 8
# At most so many labelled documents are fitted, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _MARKS, _DIGITS = _is("#*$%&|<>"), _is("!?#*$%&|<>=_~^\\{}[]@"), _is("0123456789")
_UPPER, _CONTINUED = _is("".join(map(chr, range(65, 91)))), np.arange(256) & 0xC0 == 0x80


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different values each owner has."""
    _, first = np.unique(mix(values + owner.astype(np.uint64) * _BASE), return_index=True)
    return np.bincount(owner[first], minlength=n)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The columns ``COUNTS`` and the statistics ``FEATURES`` of a slice of texts."""
    n, data, at = len(texts.batch), texts.data, texts.offsets

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[at])

    words = np.diff(texts.first_word)
    owner = np.repeat(np.arange(n), words)
    hashes = texts.word_hashes(lower=False)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([at[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)],
                      at[np.searchsorted(at, starts, "right").clip(max=n)])
    filled = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[filled], ends[filled]
    whole = Texts(texts.batch, data, at, starts, ends, at).word_hashes(lower=False)
    line_of = np.searchsorted(at, starts, "right") - 1
    lines = np.bincount(line_of, minlength=n)

    windows = np.zeros(max(0, len(hashes) - WINDOW + 1), np.uint64)
    for k in range(WINDOW):
        windows = windows * _BASE + hashes[k: k + len(windows)]
    inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1:][: len(windows)])
    keys = mix(windows[inside] + owner[inside].astype(np.uint64) * _BASE)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = inside[order[np.append(False, same) | np.append(same, False)]]
    cover = np.bincount(again, minlength=len(hashes) + 1)[: len(hashes) + 1] - np.bincount(
        again + WINDOW, minlength=len(hashes) + 1)[: len(hashes) + 1]
    repeated = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=n)

    out = dict(zip(COUNTS, (words, total(~BREAKS[data] & ~_CONTINUED[data]), total(_SYMBOLS[data]),
                            lines - _distinct(whole, line_of, n), repeated)))
    some = np.maximum(words, 1)
    out |= {"word_length": out["word_chars"] / some, "symbol_share": out["n_symbols"] / some,
            "dup_line_share": out["n_dup_lines"] / np.maximum(lines, 1), "repeat_share": repeated / some,
            "upper_share": total(_UPPER[data]) / some, "mark_share": total(_MARKS[data]) / some,
            "digit_share": total(_DIGITS[data]) / some, "distinct_share": _distinct(hashes, owner, n) / some,
            "line_words": words / np.maximum(lines, 1)}
    return out


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the columns ``COUNTS`` and ``FEATURES`` for every row of (doc_id, text)."""
    names = [*COUNTS, *FEATURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            found = text_counts(texts)
            yield pa.RecordBatch.from_arrays([texts.batch.column("doc_id"), *[
                pa.array(found[c], pa.int64() if c in COUNTS else pa.float64()) for c in names]], ["doc_id", *names])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} {'long' if c in COUNTS else 'double'}" for c in names))


@dataclass
class Trees:
    """Complete binary trees, one per row; node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray  # of the leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        node, tree = np.zeros((len(x), len(self.feature)), np.int64), np.arange(len(self.feature))
        for _ in range(int(np.log2(self.value.shape[1]))):
            right = x[np.arange(len(x))[:, None], self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.value[tree, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 64, ridge: float = 5.0) -> Trees:
    """Gradient boosting for 0/1 labels. ``signs``: -1 where a feature may only lower the score, 1 raise, 0 either."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, total = np.zeros((trees, inner + 1)), np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, bend = y - p, p * (1 - p)
        rows, low, high = {0: np.arange(len(x))}, {0: -np.inf}, {0: np.inf}
        for node in range(inner):
            own, best = rows[node], (1e-6, None)
            for f, sign in enumerate(signs):
                g, h = (np.bincount(binned[own, f], w[own], minlength=bins + 1).cumsum() for w in (pull, bend))
                left, right = g / (h + ridge), (g[-1] - g) / (h[-1] - h + ridge)
                gain = g * left + (g[-1] - g) * right - g[-1] ** 2 / (h[-1] + ridge)
                gain[(right - left) * sign < 0] = 0
                gain[len(edges[f]):] = 0
                if gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = (gain[cut], f, cut, np.clip((left[cut] + right[cut]) / 2, low[node], high[node]))
            children = 2 * node + 1, 2 * node + 2
            for c in children:
                low[c], high[c] = low[node], high[node]
            if best[1] is None:
                rows[children[0]], rows[children[1]] = own, own[:0]
                continue
            _, f, cut, middle = best
            feature[t, node], threshold[t, node] = f, edges[f][cut]
            right = binned[own, f] > cut
            rows[children[0]], rows[children[1]] = own[~right], own[right]
            if signs[f]:  # nothing below may cross the middle between both sides
                upper, lower = (0, 1) if signs[f] < 0 else (1, 0)
                low[children[upper]], high[children[lower]] = middle, middle
        for leaf in range(inner + 1):
            own, node = rows[leaf + inner], leaf + inner
            value[t, leaf] = rate * np.clip(pull[own].sum() / (bend[own].sum() + ridge), low[node], high[node])
            total[own] += value[t, leaf]
    return Trees(feature, threshold, value, start)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees | None:
    """Trees for ``labels`` (doc_id, quality), from at most ``sample_rows`` labelled documents.

    None if these do not hold both qualities, 0 and 1; other values are ignored.
    """
    chosen = saved(labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
                   .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "labels")
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id")
    known = text_statistics(texts).where(~_failed(F)).dropDuplicates(["doc_id"]).join(F.broadcast(chosen), "doc_id")
    known = known.select("doc_id", "quality", *FEATURES).toPandas().sort_values("doc_id")
    if known["quality"].nunique() < 2:
        return None
    return fit_trees(known[list(FEATURES)].to_numpy(float), known["quality"].to_numpy(float), list(FEATURES.values()))


def quality_verdicts(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, the columns ``COUNTS``, base_failed, score and kept.

    A document fails the fixed rules with fewer than 20 words, or if over 30 % of its words lie in
    runs of eight words that it has twice or more. Others are kept if the trees' ``score`` is
    ``least`` or more. ``labels`` has doc_id and quality (0 or 1). With labels of one kind only,
    or none, every document that passes the rules is kept. Missing texts count as empty;
    repeated rows get the same verdict. Other columns are ignored.
    """
    trees = fit_quality(documents, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield part[["doc_id", *COUNTS]].assign(
                base_failed=_failed(part), score=trees.score(part[list(FEATURES)].to_numpy(float)) if trees else 1.0)

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double"
    scored = text_statistics(documents).mapInPandas(run, schema)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))


def passing(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that :func:`quality_verdicts` keeps, unchanged."""
    trees = fit_quality(documents, labels)

    def run(column: pa.Array) -> pa.Array:
        kept = []
        for texts in text_slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
            found = text_counts(texts)
            score = trees.score(np.stack([found[f] for f in FEATURES], 1)) if trees else np.ones(len(texts.batch))
            kept += (~_failed(found) & (score >= least)).tolist()
        return pa.array(kept, pa.bool_())

    return documents.where(F.arrow_udf(run, "boolean")("text"))


def _failed(counts):
    """The fixed rules, on numpy or pandas columns, or on Spark's if given its functions."""
    words, repeated = (counts.col(c) if counts is F else counts[c] for c in ("n_words", "n_repeat_words"))
    return (words < 20) | (100 * repeated > 30 * words)
