"""Vectors of one label that point almost the same way: a neighbour graph refined step by step.

NN-descent: the neighbours of a vector's neighbours are likely its own. Lists of the nearest
vectors begin with those that fall on the same side of a few random planes. Each step then brings
together, for every vector, all that it lists and all that list it, and whoever finds someone
nearer takes it into its list. Links are the neighbours beyond a threshold.

A list that is full of links may lack some. Groups of linked vectors are therefore compared in full
at the end, block by block, which enlarges every list as far as its group reaches. An audit
compares a sample of vectors with all others; while it finds vectors that the lists have kept from
others they link with, steps go on. Labels that still lack some after the last step are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.graph import components, saved
from tablekit.operators.joins import broadcast_if_bounded

NEIGHBOURS = 10
TABLES = 3           # of random planes, for the first lists
BLOCK_ROWS = 256     # vectors compared with one another at once
MEETING = 32         # of those around one vector, so many are compared at once
GROUP_ROWS = 20_000  # rows handed to one Python call
AUDIT_ROWS = 2000
COMPARED_ROWS = 1000  # of a label compared in full, so many are compared with as many others at once


def _matrix(column, kind=np.float32) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in double precision; none for a vector without direction or label."""
    for batch in batches:
        units = []
        for vector, label in zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist()):
            v = np.array([np.nan if x is None else x for x in vector or []], float)
            top = np.abs(v).max(initial=0)
            v = v / top if np.isfinite(top) and top > 0 else v[:0]
            units.append((v / np.linalg.norm(v) + 0.0).tobytes() if len(v) and label is not None else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), batch.column("label").cast(pa.string()),
                                          pa.array(units, pa.binary())], ["vec_id", "label", "unit"])


def _nearest(ids: np.ndarray, x: np.ndarray, most: int) -> Iterator[tuple]:
    """(id, other, cosine) of the nearest ``most`` others, for each of the vectors of each stack in ``x``."""
    sims = x @ x.transpose(0, 2, 1)
    sims[ids[:, :, None] == ids[:, None, :]] = -2  # itself, and places left empty
    near = np.argpartition(-sims, min(most, sims.shape[2] - 1), 2)[:, :, :most]
    value = np.take_along_axis(sims, near, 2)
    other = np.take_along_axis(np.broadcast_to(ids[:, None, :], sims.shape), near, 2)
    keep = (value > -1.5) & (ids[:, :, None] >= 0) & (other >= 0)
    own = np.broadcast_to(ids[:, :, None], value.shape)
    return own[keep], other[keep], value[keep]


def _met(rows: pd.DataFrame, size: int, most: int) -> pd.DataFrame:
    """Compare the vectors of each ``meet`` with one another, ``size`` at a time."""
    rows = rows.sort_values(["meet", "turn"])
    meet = rows["meet"].to_numpy()
    first = np.flatnonzero(np.append(True, meet[1:] != meet[:-1]))
    place = np.arange(len(meet)) - np.repeat(first, np.diff(np.append(first, len(meet))))
    stack = np.cumsum((place % size == 0)) - 1
    x = _matrix(rows["unit"])
    out = []
    at = np.flatnonzero(place % size == 0)
    for a in range(0, len(at), 512):
        low, high = at[a], at[a + 512] if a + 512 < len(at) else len(meet)
        ids = np.full((stack[high - 1] - a + 1, size), -1, np.int64)
        vectors = np.zeros((*ids.shape, x.shape[1]), np.float32)
        where = stack[low:high] - a, place[low:high] % size
        ids[where], vectors[where] = rows["node"].to_numpy()[low:high], x[low:high]
        out.append(_nearest(ids, vectors, most))
    node, other, cosine = (np.concatenate(c) for c in zip(*out))
    found = pd.DataFrame({"node": node, "other": other, "cosine": cosine.astype(np.float32)})
    found = found.merge(rows[["node", "floor"]].drop_duplicates("node"), on="node")
    return found[found["cosine"] > found["floor"]].drop_duplicates(["node", "other"])[["node", "other", "cosine"]]


_LISTED = "node long, other long, cosine float"


def _listed(found: DataFrame, most: int) -> DataFrame:
    best = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return saved(found.dropDuplicates(["node", "other"]).withColumn("place", F.row_number().over(best))
                 .where(F.col("place") <= most), "neighbours")


def _first_lists(vectors: DataFrame, total: int, width: int, seed: int) -> DataFrame:
    """Neighbours among vectors of the same label on the same side of random planes, more of them for larger labels."""
    large = saved(vectors.groupBy("label").count().where(F.col("count") >= BLOCK_ROWS).select(
        "label", F.floor(F.log2(F.col("count") * 2 / BLOCK_ROWS)).cast("int").alias("planes")), "labels")
    bits = large.agg(F.max("planes")).first()[0] or 0
    planes = np.random.default_rng(seed).normal(size=(TABLES, bits, width)).astype(np.float32)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = _matrix(batch.column("unit").to_pylist()), batch.column("planes").to_numpy().astype(np.int64)
            for t, plane in enumerate(planes):
                side = ((x @ plane.T > 0) @ (1 << np.arange(bits))).astype(np.int64) % (1 << own) * TABLES + t
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "label", "unit")), pa.array(side)],
                                                 ["node", "label", "unit", "side"])

    sized = vectors.join(broadcast_if_bounded(large), "label", "left")
    dealt = sized.select("node", "label", "unit", F.coalesce("planes", F.lit(0)).alias("planes")).mapInArrow(sides, "node long, label string, unit binary, side long")
    sizes = dealt.groupBy("label", "side").count()
    # A crowded side is dealt at random into blocks.
    part = F.pmod(F.xxhash64("node", "side"), F.ceil(F.col("count") / BLOCK_ROWS))
    blocks = dealt.join(sizes, ["label", "side"]).select(
        F.xxhash64("label", "side", part).alias("meet"), "node", "unit", F.lit(-1.0).alias("floor"), F.col("node").alias("turn"))
    return _meetings(blocks, total * TABLES, 2 * BLOCK_ROWS, NEIGHBOURS)


def _meetings(rows: DataFrame, count: int, size: int, most: int) -> DataFrame:
    dealt = rows.withColumn("hand", F.pmod(F.xxhash64("meet", F.floor(F.col("turn") % 16)) if size == MEETING else F.xxhash64("meet"),
                                           F.lit(count // GROUP_ROWS + 1)))
    return dealt.groupBy("hand").applyInPandas(lambda g: _met(g, size, most), _LISTED)


def _step(lists: DataFrame, vectors: DataFrame, total: int, seed: int) -> DataFrame:
    """Let all around each vector meet: those it lists, those that list it, and itself."""
    around = lists.select(F.col("node").alias("meet"), F.col("other").alias("node")).union(
        lists.select(F.col("other").alias("meet"), "node")).union(vectors.select(F.col("node").alias("meet"), "node")).distinct()
    floors = lists.where(F.col("place") == NEIGHBOURS).select("node", F.col("cosine").alias("floor"))
    own = vectors.select("node", "unit").join(floors, "node", "left").withColumn("floor", F.coalesce("floor", F.lit(-1.0)))
    rows = around.join(own, "node").withColumn("turn", F.abs(F.xxhash64("node", "meet", F.lit(seed))))
    met = _meetings(rows, total * 2 * NEIGHBOURS, MEETING, 3)
    return _listed(lists.select("node", "other", "cosine").union(met), NEIGHBOURS)


def _links(lists: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of the lists that link; those too close to call are computed again in double precision."""
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([float(np.frombuffer(x) @ np.frombuffer(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    pairs = lists.select(F.col("node").alias("a"), F.col("other").alias("b"), "cosine")
    close = pairs.where(F.abs(F.col("cosine") - least) <= 1e-5)
    exact = (close.join(vectors.select(F.col("node").alias("a"), F.col("exact").alias("x")), "a")
             .join(vectors.select(F.col("node").alias("b"), F.col("exact").alias("y")), "b")
             .where(F.arrow_udf(cosine, "double")("x", "y") >= least))
    return pairs.where(F.col("cosine") > least + 1e-5).select("a", "b").union(exact.select("a", "b"))


def _lacking(vectors: DataFrame, roots: DataFrame, least: float, missed: float) -> list[str]:
    """The labels in which too many vectors of a sample link with one outside their group.

    Every vector counts once, however many links it has. That is too many if it is more than the
    share ``missed`` of all, or more of one label than chance makes of that share.
    """
    sample = vectors.orderBy(F.xxhash64("node", F.lit("audit"))).limit(AUDIT_ROWS).select("node", "label", "unit").toPandas()
    if not len(sample):
        return []
    asked, labels, ids = _matrix(sample["unit"]), sample["label"].to_numpy(), sample["node"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                own = part.column("node").to_numpy()
                hit = (_matrix(part.column("unit").to_pylist()) @ asked.T >= least) & (
                    np.array(part.column("label").to_pylist(), object)[:, None] == labels) & (own[:, None] != ids)
                a, b = np.nonzero(hit)
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(ids[b])], ["a", "b"])

    links = vectors.select("node", "label", "unit").mapInArrow(compare, "a long, b long")
    whole = F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False))
    found = (links.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
             .groupBy("b").agg(F.min(whole).alias("whole")).toPandas())  # a row per sampled vector at most
    lost = (~found["whole"].astype(bool)).groupby(found["b"].map(dict(zip(ids, labels)))).agg(["sum", "count"])
    most = missed * lost["count"]
    if lost["sum"].sum() <= most.sum():
        lost = lost[lost["sum"] > most + 2 * np.sqrt(most) + 1]
    return lost.index[lost["sum"] > 0].tolist()


def _compared(vectors: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that connect whatever links connect, from comparing all vectors of each label."""
    sizes = vectors.groupBy("label").agg(F.ceil(F.count("*") / COMPARED_ROWS).cast("int").alias("blocks"))
    dealt = vectors.select("node", "label", "exact").join(broadcast_if_bounded(sizes), "label")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        x, node = _matrix(rows["exact"], float), rows["node"].to_numpy()
        linked = x @ x.T >= least
        np.fill_diagonal(linked, True)
        root = np.arange(len(x))
        while True:
            new = np.where(linked, root, len(x)).min(1)
            new = new[new]
            if (new == root).all():
                break
            root = new
        return pd.DataFrame({"a": node, "b": node[root]})[root != np.arange(len(x))]

    return dealt.groupBy("label", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")).applyInPandas(
        connect, "a long, b long")


def _counted(groups: DataFrame, least: float) -> DataFrame:
    """(node, n): for each vector of ``groups`` (node, root, unit, copies), the rows linked with it in its group."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    total = groups.count()
    dealt = groups.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Small groups share a call; each pair of blocks of a large one has its own.
    hand = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(total // GROUP_ROWS + 1))).otherwise(F.xxhash64("root"))
    dealt = dealt.withColumns({"hand": hand, "i": F.least("own", "with"), "j": F.greatest("own", "with")})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("root"):
            x, copies, own = _matrix(group["exact"], float), group["copies"].to_numpy(), group["own"].to_numpy()
            linked = x @ x.T >= least
            if group["i"].iloc[0] != group["j"].iloc[0]:
                linked &= own[:, None] != own  # the rest is counted by another call
            np.fill_diagonal(linked, False)
            out.append(pd.DataFrame({"node": group["node"], "n": linked @ copies}))
        return pd.concat(out)

    return dealt.groupBy("hand", "i", "j").applyInPandas(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def near_vector_groups(embeddings: DataFrame, least: float = 0.93, steps: int = 2, most_steps: int = 8,
                       missed: float = 0.005) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Vectors of equal label link if their cosine is ``least`` or more. n_links counts the other rows
    linked with one; component_id is the smallest vec_id that links lead to; kept tells that
    it is the row's own. Rows without label, and vectors that are missing, zero, or hold a
    missing or infinite number, link with nothing. Equal vectors are one to the graph and
    all counted. Vectors are of one length. Other columns are ignored.

    After ``steps`` steps, further ones follow while an audit of ``AUDIT_ROWS`` random vectors finds more
    than the share ``missed`` of those with links apart from one they link with, ``most_steps`` in
    all. Labels for which that is not enough are then compared in full.
    """
    rows = saved(embeddings.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
                 .mapInArrow(_units, "vec_id long, label string, unit binary"), "units")
    usable = rows.where("unit IS NOT NULL")
    # A row without vec_id has no number to give, so it can only be counted.
    same = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    short = F.udf(lambda u: np.frombuffer(u).astype(np.float32).tobytes(), "binary", useArrow=True)
    vectors = saved(same.select(F.monotonically_increasing_id().alias("node"), "label", F.col("unit").alias("exact"),
                                short("unit").alias("unit"), "first", "copies"), "vectors")
    facts = vectors.agg(F.count("*"), F.max(F.octet_length("unit"))).first()
    total, width = facts[0], (facts[1] or 4) // 4
    if total:
        lists = _listed(_first_lists(vectors, total, width, 0), NEIGHBOURS)
        for step in range(most_steps):
            lists = _step(lists, vectors, total, step)
            if step + 1 >= steps:
                links = _links(lists, vectors, least)
                found = components(links)
                lacking = _lacking(vectors, found, least, missed)
                if not lacking:
                    break
        if lacking:
            found = components(links.union(_compared(vectors.where(F.col("label").isin(lacking)), least)))
        groups = saved(vectors.join(found, "node").select("node", "root", "exact", "copies"), "groups")
        counts = _counted(groups, least)
        placed = vectors.join(found, "node", "left").join(counts, "node", "left").select(
            "label", F.col("exact").alias("unit"), F.coalesce("root", "node").alias("root"), "first",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        placed = saved(placed, "placed")
        heads = placed.groupBy("root").agg(F.min("first").alias("component_id"))
        known = placed.join(heads, "root").select("label", "unit", "n_links", "component_id")
        linked = usable.join(known, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    else:
        linked = usable.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    alone = rows.where("unit IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
