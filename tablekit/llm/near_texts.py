"""Documents whose sets of word shingles overlap: a similarity join on parity sketches.

A sketch has a number of 64-bit words. Every shingle of a document XORs its hash into the
one word that the hash selects, so a shingle in only one of two documents changes one word
at most: the words in which two sketches differ (their Hamming distance) never outnumber the
shingles in only one document. Documents as similar as asked differ in few shingles for
their size; with more sketch words than that, some words must be equal. Equality of single
words is an ordinary hash join, done per band of document sizes, and no link is lost.

Of the words that must be equal, all but one may be left out, if every document leaves out
by the same order. The sketches first leave out the words made of the fewest shingles, then
those found in the most documents: the ones that unrelated documents share.

Documents that share a sketch word without being similar still occur, as variants of one text
that have drifted apart. These few are joined once more on their rarest shingles: two
similar sets cannot differ in as many shingles as are compared then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.graph import components, saved
from tablekit.llm.words import as_long, mix, shingle_sets, text_slices
from tablekit.operators.joins import broadcast_if_bounded

# Sketch words of a band that may be left out for being frequent.
SPARE = 24
# Beyond so many documents a sketch word counts as equally frequent.
FREQUENT = 1 << 16
_EDGES: dict[int, np.ndarray] = {}


def _node(shingles: np.ndarray) -> int:
    """One id for all documents with the same set."""
    return int(mix(np.array([np.sum(mix(shingles ^ np.uint64(len(shingles))), dtype=np.uint64)]))[0].view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        sets = list(shingle_sets(texts))
        yield pa.RecordBatch.from_arrays([
            texts.batch.column("row"), texts.batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_node(s) if len(s) else None for s in sets], pa.int64())], ["row", "doc_id", "n_shingles", "node"])


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The hashes of the sketch words by which a document meets all documents similar to it.

    Bands of sizes double. Two documents meet in the band of the larger one, so a document
    takes part in its own band and in those that larger partners may be in. Sets that
    share percent of their union differ in at most (100 - percent) / (100 + percent) of the
    sum of their sizes. The lowest six bits of a key are its band.
    """
    n = len(shingles)
    largest = n * 100 // percent
    parity = np.zeros(n + 1, np.uint64)
    np.bitwise_xor.accumulate(mix(shingles), out=parity[1:])
    found = []
    for band in range(n.bit_length(), largest.bit_length() + 1):
        top = (1 << band) - 1
        differ = (100 - percent) * (n + min(top, largest)) // (100 + percent)
        words = (100 - percent) * 9 * top // ((100 + percent) * 4) + SPARE + 1
        edges = _EDGES.get(words)
        if edges is None:
            edges = _EDGES[words] = (np.arange(words + 1, dtype=object) * (1 << 64) // words)[:-1].astype(np.uint64)
        at = np.append(np.searchsorted(shingles, edges), n)
        keys = mix((parity[at[1:]] ^ parity[at[:-1]]) + mix(np.arange(words, dtype=np.uint64) + np.uint64(band << 40)))
        keys = keys & ~np.uint64(63) | np.uint64(band)
        keep = differ + 1 + SPARE
        if keep < words:
            weight = np.minimum(np.diff(at), 0xFFFF).astype(np.uint64) << np.uint64(48) | keys >> np.uint64(16)
            keys = keys[np.argpartition(weight, words - keep)[words - keep:]]
        found.append(keys)
    return np.concatenate(found)


def _keys(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            sets = [s for s in shingle_sets(texts) if len(s)]
            if sets:
                keys = [sketch_keys(s, percent) for s in sets]
                nodes = np.repeat(np.array([_node(s) for s in sets], np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([as_long(np.concatenate(keys)), pa.array(nodes)], ["key", "node"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node, the distinct ones of keys with several nodes, with how many."""
    held_k, held_n = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the last key's nodes so far
    frequent = None  # a key whose first FREQUENT nodes are out already

    def out(k, n, size):
        return pa.RecordBatch.from_arrays([pa.array(k), pa.array(n), pa.array(size.astype(np.int32))],
                                          ["key", "node", "size"])

    last = None
    for batch in batches:
        k, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(k):
            continue
        new = np.ones(len(k), bool)
        new[1:] = (k[1:] != k[:-1]) | (n[1:] != n[:-1])
        new[0] = last != (k[0], n[0])
        last = (k[-1], n[-1])
        k, n = np.concatenate([held_k, k[new]]), np.concatenate([held_n, n[new]])
        if not len(k):
            continue
        at = np.flatnonzero(np.append(True, k[1:] != k[:-1]))
        size = np.diff(np.append(at, len(k)))
        size[0] = FREQUENT if k[0] == frequent else size[0]
        if size[-1] >= FREQUENT:
            frequent, held_from = k[-1], len(k)
        else:
            held_from = at[-1]
        size = np.minimum(np.repeat(size, np.diff(np.append(at, len(k)))), FREQUENT)
        go = size > 1
        go[held_from:] = False
        held_k, held_n = k[held_from:], n[held_from:]
        yield out(k[go], n[go], size[go])
    if len(held_k) > 1 or len(held_k) == 1 and held_k[0] == frequent:
        yield out(held_k, held_n, np.full(len(held_k), FREQUENT if held_k[0] == frequent else len(held_k)))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        sets = list(shingle_sets(texts))
        nodes = np.repeat(texts.batch.column("node").to_numpy(), [len(s) for s in sets])
        yield pa.RecordBatch.from_arrays([as_long(np.concatenate(sets)), pa.array(nodes)], ["key", "node"])


def _counted(keys: DataFrame) -> DataFrame:
    """The distinct (key, node) of keys that several nodes have, with how many as ``size``."""
    return (keys.repartition("key").sortWithinPartitions("key", "node")
            .mapInArrow(_shared, "key long, node long, size int"))


def _rare_shingles(nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(key, node, root, class, partner): keys of which similar ``nodes`` (node, root, n) share at least one,
    where the class of each is the partner of the other.

    Sets of n and m shingles that are similar have percent * (n + m) / (100 + percent) in
    common, so they meet in the rarest ones that are left when all but one of these are taken
    away. Fewer are needed the larger the partner, hence a key per class of partner sizes.
    A class holds the sizes with the same five leading bits and is named by the smallest.
    """
    def class_of(size: str) -> str:
        return f"shiftleft(shiftright({size}, greatest(length(bin({size})) - 5, 0)), greatest(length(bin({size})) - 5, 0))"

    shared = saved(_counted(texts.join(nodes.select("node"), "node").mapInArrow(_shingles, "key long, node long")),
                   "shingles")
    own = Window.partitionBy("node")
    # Shingles of one node only come first, but meet nobody.
    ranked = shared.withColumn("place", F.row_number().over(own.orderBy("size", "key")) - F.count("*").over(own))
    sized = nodes.withColumns({"class": F.expr(class_of("n")), "partner": F.expr(
        f"array_distinct(transform(sequence(n * {percent} div 100, n * 100 div {percent} + 1), m -> {class_of('m')}))")})
    least = F.greatest("partner", F.expr(f"n * {percent} div 100"))
    common = F.ceil(percent * (F.col("n") + least) / (100 + percent) - 1e-6)
    return (ranked.join(sized, "node").where(F.expr(f"n + place <= n - n * {percent} div 100 + 1"))
            .withColumn("partner", F.explode("partner")).where(F.col("place") <= 1 - common)
            .select(F.xxhash64("key", F.least("class", "partner"), F.greatest("class", "partner")).alias("key"),
                    "node", "root", "class", "partner"))


def _divided(placed: DataFrame) -> DataFrame:
    """The rows (key, node, root, ...) of keys with several roots, with the root that most of them have as ``main``."""
    roots = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    main = roots.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("parts"))
    return placed.join(main.where("parts > 1").drop("parts"), "key")


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[s for t in text_slices([batch], side) for s in shingle_sets(t)] for side in ("text_a", "text_b")]
            common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)]
            link = [100 * c >= percent * (len(a) + len(b) - c) for c, a, b in zip(common, *sides)]
            yield batch.select(["a", "b"]).filter(pa.array(link, pa.bool_()))
    return run


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar indeed, by their whole sets."""
    rows = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return rows.mapInArrow(_linked(percent), "a long, b long")


def near_text_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when the words that 5-word shingles have in common are at least
    ``percent`` of all (lower-cased A-Z, white space of any length between words). The
    component is the smallest doc_id that links lead to, the document's own included. Texts
    that are missing or hold no word have no shingles and link with nothing. Repeated doc_ids
    stay rows of their own; a row without doc_id keeps a missing id and the group's component.
    Other columns are ignored.

    Groups of near copies are never paired out. Every sketch word's documents are compared
    with the one among them that shares most, which links nearly all of a group; then only
    documents that share a word, are not yet connected and have a rare shingle in common are compared.
    """
    return _grouped(documents, percent).select("doc_id", "n_shingles", "component_id")


def _row(documents: DataFrame) -> Column:
    """A hash that only rows with the same doc_id and text share."""
    return F.xxhash64(documents["doc_id"].cast("long"), documents["text"])


def _grouped(documents: DataFrame, percent: int) -> DataFrame:
    """The columns of :func:`near_text_groups`, the row's hash and ``root``, an id of its group (missing without words)."""
    rows = documents.select(_row(documents).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(rows.mapInArrow(_sets, "row long, doc_id long, n_shingles long, node long"), "shingle-sets")
    shared = saved(_counted(rows.select("text").mapInArrow(_keys(percent), "key long, node long")), "sketch-words")
    # A document's words by how many documents have them; the sum tells how typical it is.
    own = Window.partitionBy("node", F.col("key").bitwiseAND(63))  # the band, see sketch_keys
    ranked = shared.withColumns({
        "place": F.row_number().over(own.orderBy(F.desc("size"), "key")), "weight": F.sum("size").over(own)})
    kept = saved(ranked.where(F.col("place") > SPARE).select("key", "node", "weight"), "rare-words")

    members = kept.select("node").distinct()
    first = sets.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.min("row").alias("row"))
    chosen = saved(members.join(first, "node").select("node", "n", "row"), "members")
    texts = saved(rows.join(broadcast_if_bounded(chosen), "row").select("node", "text")
                  .dropDuplicates(["node"]), "member-texts")

    hubs = kept.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    stars = kept.join(hubs, "key").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    near = saved(_verified(stars.distinct(), texts, percent), "near")
    found = components(near)
    placed = saved(kept.join(found, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")),
                   "placed")
    divided = _divided(placed).select("node", "root").distinct().join(chosen.select("node", "n"), "node")
    rare = saved(_rare_shingles(saved(divided, "divided"), texts, percent), "rare-shingles")
    # The root with most documents of a key is paired with the others, never with itself.
    mixed = _divided(rare)
    others = mixed.where("root != main").select(
        "key", F.col("partner").alias("class"), F.col("node").alias("a"), F.col("root").alias("root_a"))
    partners = mixed.select("key", "class", F.col("node").alias("b"), F.col("root").alias("root_b"))
    rest = (others.join(partners, ["key", "class"])
            .where("root_a != root_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = saved(_verified(rest, texts, percent), "near")
    found = components(near.union(more)) if not more.isEmpty() else found

    smallest = first.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "doc_id")
    heads = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    ids = smallest.join(heads, "root").select("node", "root", "component_id")
    names = ["row", "doc_id", "n_shingles", "component_id", "root"]
    alone = sets.where("node IS NULL").withColumns({"component_id": F.col("doc_id"), "root": F.col("node")})
    return sets.where("node IS NOT NULL").join(ids, "node", "left").select(*names).union(alone.select(*names))


def one_per_group(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near copies, the one with the smallest doc_id.

    Of rows with the same doc_id and text one stays. Different texts under one doc_id are
    documents of their own. Rows without doc_id all stay.
    """
    groups = saved(_grouped(documents, percent), "groups")
    heads = groups.where("doc_id = component_id AND root IS NOT NULL")
    several = heads.groupBy("root").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first != last")
    copies = broadcast_if_bounded(saved(groups.where("doc_id != component_id").select("row").union(
        heads.join(several, "root").where("row != first").select("row")).distinct(), "copies"))
    kept = documents.join(copies, _row(documents) == copies["row"], "left_anti")
    repeated = saved(groups.where("doc_id IS NOT NULL").groupBy("row").count().where("count > 1").select("row"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_bounded(repeated)
    return kept.join(repeated, _row(kept) == repeated["row"], "left_anti").union(
        kept.join(repeated, _row(kept) == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"]))
