"""Words that differ in one letter, and the more frequent spelling that each may stand for.

All words together form two tries, one read from their beginnings and one from their ends. A place
in a word is then a pair of nodes: the path up to it in the one, the path after it in the
other. Two words differ in one replaced letter exactly if they share a pair with that letter
skipped, and one has a letter more exactly if its pair with the letter skipped is a pair of the
other with nothing skipped. So an equi-join on pairs finds all neighbours, whatever the alphabet.

A node is numbered by a 64-bit hash of its path, so every task numbers nodes alike without a shared trie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.graph import saved
from tablekit.llm.words import as_long, hashes_since, text_slices

LETTERS = re.compile("[a-zÀ-ÿ]+")  # after A-Z are lower-cased
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000

WHOLE, SKIPPED, SKIPPED_FIRST = 0, 1, 2


def word_counts(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): the runs of Latin letters in the texts of ``documents``, A-Z lower-cased.

    Only words of at least ``shortest`` letters that occur ``least`` times or more are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for texts in text_slices(batches):
            ends = texts.offsets.tolist()
            lower = texts.data.tobytes().lower()  # of bytes, only A-Z change
            for a, b in zip(ends, ends[1:]):
                counts.update(LETTERS.findall(lower[a:b].decode()))
            if len(counts) > COUNTED_WORDS:
                yield table()
                counts.clear()
        yield table()

    found = documents.select("text").mapInArrow(run, "word string, n long").where(F.char_length("word") >= shortest)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """(word, node before, node after, kind) of every place in every word, with nothing and with one letter skipped.

    Skipping any letter of a run of equal ones gives the same word; only the first is ``SKIPPED_FIRST``.
    """
    letters = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), "<u4")  # a stop on both sides of each word
    n = len(letters)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
    # Places are numbered from 1; a word's last is the stop behind it.
    before = hashes_since(letters, np.append(0, (ends - sizes + 1)[word]))[1:]
    after = hashes_since(letters[::-1], np.append(0, (n - ends[word])[::-1]))[1:][::-1]
    at = np.flatnonzero(letters[1:])
    kind = np.where(letters[at + 1] != letters[at], SKIPPED_FIRST, SKIPPED)
    return (np.append(word, word[at]), np.append(before, before[at]), np.append(after, after[at + 1]),
            np.append(np.full(n - 1, WHOLE), kind))


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for the ``words`` (id, word) with others one inserted, deleted or replaced letter away.

    ``best`` is the smallest id of these if it is smaller than the word's own. Words are distinct.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, before, after, kind = node_pairs(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([as_long(before), as_long(after), pa.array(kind, pa.int32()),
                                              pa.array(batch.column("id").to_numpy()[word])], ["before", "after", "kind", "id"])

    places = words.select("id", "word").mapInArrow(run, "before long, after long, kind int, id long")
    # One pair has at most one whole word and one skipped letter per letter of the alphabet.
    alike = Window.partitionBy("before", "after")
    skipped, first, whole = F.col("kind") != WHOLE, F.col("kind") == SKIPPED_FIRST, F.col("kind") == WHOLE

    def seen(condition):
        return F.count(F.when(condition, 1)).over(alike), F.min(F.when(condition, F.col("id"))).over(alike)

    (n_skipped, skipped_id), (n_first, first_id), (n_whole, whole_id) = map(seen, (skipped, first, whole))
    found = places.select("id", F.when(whole, n_first).when(first, n_skipped - 1 + n_whole).otherwise(n_skipped - 1).alias("near"),
                          F.when(whole, first_id).when(first, F.least(skipped_id, whole_id)).otherwise(skipped_id).alias("other"))
    return found.where("near > 0").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min(F.when(F.col("other") < F.col("id"), F.col("other"))).alias("best"))


def spelling_groups(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Every word of ``documents`` (text) with the more frequent word that it may be a variant of.

    Words are those of :func:`word_counts`. Columns: word; form, the most frequent word one inserted,
    deleted or replaced letter away (of equals the first in code-point order) if it is at least twice as frequent,
    else null; root, the word reached by following forms to the last; n; n_near, the number of words one letter
    away; form_n, how often the form occurs. Missing and empty texts have no words.
    """
    counted = saved(word_counts(documents, shortest, least), "words")
    # Ids follow the order of preference: by falling count, then by the word.
    words = saved(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "ordered-words")
    near = neighbours(words)
    better = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    joined = words.join(near, "id", "left").join(better, "best", "left")
    holds = F.col("form_n") >= 2 * F.col("n")
    formed = saved(joined.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 *[F.when(holds, F.col(c)).alias(c) for c in ("best", "form", "form_n")]), "forms")

    # Each step doubles how far the pointers reach; counts at least double along them, so few steps do.
    links = formed.where("best IS NOT NULL").select("id", F.col("best").alias("root_id"))
    while True:
        ahead = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        step = saved(links.join(ahead, "root_id", "left").select("id", F.coalesce("further", "root_id").alias("root_id"),
                                                                 F.col("further").isNotNull().alias("moved")), "roots")
        links = step.select("id", "root_id")
        if step.where("moved").isEmpty():
            break
    roots = links.join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return formed.join(roots, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
