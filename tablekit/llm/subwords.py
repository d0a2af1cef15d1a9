"""Text classifiers on learned vectors of words, word pairs and character n-grams.

Every n-gram is hashed to one of a fixed number of vectors. A document is the mean of its
vectors, a linear layer with softmax gives the classes; both are learned together by
stochastic gradient descent. As all of it is linear up to the softmax, a fitted classifier is one
table with a number per n-gram and class, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.words import Texts, text_slices

BUCKET_BITS = 17
BYTE_GRAMS = (3, 5)
# At most so many labelled documents per class are fitted, chosen by a hash of their ids.
CLASS_ROWS = 1500


def _spans(at: np.ndarray, size: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams inside each text begin and end, among ``most`` that may run across texts."""
    start = np.minimum(at[:-1], most)
    return start, np.maximum(start, at[1:] - size + 1)


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets, start, end) per kind of n-gram: text i has the buckets from start[i] to end[i]."""
    words, at = texts.word_hashes(lower=False), texts.first_word
    shift = np.uint64(64 - BUCKET_BITS)
    yield (words >> shift).astype(np.int64), at[:-1], at[1:]
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xD6E8FEB86659FD93)
    yield (pairs >> shift).astype(np.int64), *_spans(at, 2, len(pairs))
    data, at = texts.data.astype(np.uint32), texts.offsets
    for size in BYTE_GRAMS:
        gram = np.zeros(max(0, len(data) - size + 1), np.uint32)
        for k in range(size):
            gram = gram * np.uint32(0x01000193 * 31) + data[k: k + len(gram)]
        gram = (gram ^ np.uint32(size << 20)) * np.uint32(0x9E3779B1)
        yield (gram >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), *_spans(at, size, len(gram))


@dataclass
class Classifier:
    classes: list
    table: np.ndarray  # a number per bucket and class
    bias: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        total, count = np.zeros((len(texts.batch), len(self.classes))), np.zeros(len(texts.batch))
        for grams, start, end in _grams(texts):
            for c in range(len(self.classes)):
                sums = np.append(0.0, np.cumsum(self.table[grams, c], dtype=np.float64))
                total[:, c] += sums[end] - sums[start]
            count += end - start
        logit = total / np.maximum(count, 1)[:, None] + self.bias
        odds = np.exp(logit - logit.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        kinds, bags = list(_grams(texts)), []
        for i in range(len(texts.batch)):
            ids, counts = np.unique(np.concatenate([g[a[i]: b[i]] for g, a, b in kinds]), return_counts=True)
            bags.append((ids.astype(np.int32).tobytes(), counts.astype(np.float32).tobytes()))
        ids, counts = zip(*bags)
        yield pa.RecordBatch.from_arrays([texts.batch.column("label"), pa.array(ids, pa.binary()),
                                          pa.array(counts, pa.binary())], ["label", "ids", "counts"])


def fit_classifier(documents: DataFrame, labels: DataFrame, classes: list, class_rows: int = CLASS_ROWS, size: int = 12,
                   epochs: int = 6, rate: float = 0.1) -> Classifier | None:
    """A classifier of texts, fitted to up to ``class_rows`` labelled documents of each class.

    ``documents`` has doc_id and text, ``labels`` doc_id and label; labels outside ``classes``
    are ignored. The classes weigh equally whatever their share. None if fewer than two classes have
    a document.
    """
    known = labels.where("doc_id IS NOT NULL").select("doc_id", "label").dropDuplicates(["doc_id"])
    sample = None
    for c in classes:
        part = known.where(F.col("label") == F.lit(c)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(class_rows)
        sample = part if sample is None else sample.union(part)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("label").cast("string"), "text")
    rows = texts.mapInArrow(_bags, "label string, ids binary, counts binary").toArrow().to_pylist()
    names = [str(c) for c in classes]
    bags = sorted(((names.index(r["label"]), r["ids"], r["counts"]) for r in rows), key=lambda b: b[1])
    seen = np.bincount([b[0] for b in bags], minlength=len(classes)) if bags else np.zeros(len(classes))
    if (seen > 0).sum() < 2:
        return None
    weight = len(bags) / (seen > 0).sum() / np.maximum(seen, 1)
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (size, len(classes))), np.zeros(len(classes))
    moved, moved_layer = np.full(1 << BUCKET_BITS, 1e-8, np.float32), np.full(layer.shape, 1e-4)
    bias[seen == 0] = -30
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            label, ids, counts = bags[i]
            ids, part = np.frombuffer(ids, np.int32), np.frombuffer(counts, np.float32)
            if not len(ids):
                continue
            part = part / part.sum()
            own = vectors[ids]
            mean = part @ own
            logit = mean @ layer + bias
            miss = np.exp(logit - logit.max())
            miss /= miss.sum()
            miss[label] -= 1
            miss *= weight[label]
            back, pull = layer @ miss, np.outer(mean, miss)
            # Steps shrink with how far a vector has been pulled before, so rare n-grams learn too.
            force = part * np.float32(np.sqrt((back ** 2).mean()))
            moved[ids] += force ** 2
            vectors[ids] = own - np.outer(part * step / np.sqrt(moved[ids]), back).astype(np.float32)
            moved_layer += pull ** 2
            layer -= step * pull / np.sqrt(moved_layer)
            bias -= 0.01 * step * miss
    return Classifier(classes, (vectors @ layer).astype(np.float32), bias)


def class_probabilities(text: Column, model: Classifier) -> Column:
    """The probability of each of the model's classes for a text column; a missing text counts as empty."""
    def run(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        found = [p for t in text_slices(iter([batch])) for p in model.probabilities(t).tolist()]
        return pa.array(found, pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def quality_scores(documents: DataFrame, labels: DataFrame, class_rows: int = CLASS_ROWS) -> DataFrame:
    """(doc_id, score) per row of ``documents`` (doc_id, text): the probability that its label is 1.

    ``labels`` has doc_id and quality, 0 or 1. Without labels of both kinds every score is 0.5.
    Repeated rows get the same score. Other columns are ignored.
    """
    model = fit_classifier(documents, labels.select("doc_id", F.col("quality").alias("label")), [0, 1], class_rows)
    score = class_probabilities(F.col("text"), model)[1] if model else F.lit(0.5)
    return documents.select("doc_id", score.alias("score"))
