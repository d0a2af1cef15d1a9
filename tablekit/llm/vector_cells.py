"""Exact k-means over whole numbers, with most vectors assigned from one byte per component.

Every vector is kept twice: in full, and as a row of cells (a VA-file), one of 256 ranges
for each component. For each centroid and cell a table holds the least and the greatest
part that a component in that cell can add to the distance; summed over the components they
give an interval per centroid. Where one interval lies below all others, the vector's
centroid is known. Only the other vectors are read in full, and those that change clusters, for
they alone change the clusters' sums.

The full vectors are stored by how clearly they belong to their centroid, so that a round opens
only the folders in which a vector is still in doubt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.graph import saved

SCALE = 1024
# Components of this size or more are left out with their vectors: squared distances stay within 64 bits.
LIMIT = 1 << 16
CELLS = 256
BANDS = 8


def _whole(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """(vec_id, full) of the vectors with ``size`` finite components, as whole numbers."""
    usable = (F.size(column) == size) & F.forall(column, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform(
        column, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("full"))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("full").flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _totals(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], length: int, kind: str = "long") -> np.ndarray:
    """The arrays of ``length`` numbers that ``measure`` makes of batches of ``rows``, added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(measure, batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(total)], ["place", "value"])

    total = np.zeros(length, np.int64 if kind == "long" else float)
    for place, value in rows.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distances) of each vector; of equally near centroids the first."""
    away = np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)
    return away.argmin(1), away


def _sums(vectors: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """Per cluster the sum of its vectors and their number, in one row of numbers."""
    member = (cluster == np.arange(k)[:, None]).astype(np.int64)
    return np.column_stack([member @ vectors, member.sum(1)]).ravel()


class Intervals:
    """Which centroid is nearest, told from cells alone."""

    def __init__(self, low: np.ndarray, width: np.ndarray, centroids: np.ndarray):
        """Cell j of component i holds the values from low[i] + j * width[i] on; the outer cells have no end."""
        ends = low[:, None] + width[:, None] * np.arange(CELLS + 1)
        first, last = ends[:, :-1].copy(), ends[:, 1:] - 1
        first[:, 0], last[:, -1] = -LIMIT * SCALE, LIMIT * SCALE
        # Distances less that to the middle of all centroids: a common part that would only widen the intervals.
        middle = np.rint(centroids.mean(0)).astype(np.int64)
        ones = np.sort(np.unique(centroids, axis=0, return_index=True)[1])  # of equal centroids the first wins
        step = [(middle - c)[:, None] for c in centroids[ones]]
        at = [[s * (2 * x - (middle + c)[:, None]) for s, c in zip(step, centroids[ones])] for x in (first, last)]
        self.ones = ones
        self.table = np.stack([*np.minimum(*at), *np.maximum(*at)], 2)  # component, cell, least and greatest parts

    def cluster(self, cells: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row of cells, or -1 where intervals overlap."""
        total = sum(part.take(cells[:, i], 0) for i, part in enumerate(self.table))
        least, greatest = total[:, : len(self.ones)], total[:, len(self.ones):]
        best = greatest.argmin(1)
        clear = (least <= greatest.min(1)[:, None]).sum(1) == 1
        return np.where(clear, self.ones[best], -1)


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, column: str = "embedding",
              size: int = 64) -> tuple[DataFrame, DataFrame]:
    """(members, clusters) of the rows of ``vectors`` (vec_id, ``column``) after ``rounds`` rounds of k-means.

    Components are taken as floor(1024 * x), and all arithmetic is exact, so the result does not depend
    on how rows are dealt to tasks. The first centroids are the ``k`` vectors with the smallest
    SHA-256 of "seed:vec_id"; each round moves every centroid to the rounded-down mean of its vectors,
    and an empty cluster keeps its centroid. Of equally near centroids the first counts.

    ``members``: vec_id, cluster, distance (squared). ``clusters``: cluster, centroid, inertia (its
    members' distances summed), total_inertia (of all), one row for each cluster with members. Vectors that are missing, have another number of
    components, or hold a missing, non-finite or very large one (65,536 or more) are left out. Repeated rows count each.
    """
    spark = vectors.sparkSession
    whole = saved(_whole(vectors, column, size), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = [r.full for r in whole.orderBy(order, "full").limit(k).collect()]
    members_schema = "vec_id long, cluster int, distance long"
    clusters_schema = "cluster int, centroid array<long>, inertia long, total_inertia long"
    if not starts:
        return spark.createDataFrame([], members_schema), spark.createDataFrame([], clusters_schema)
    centroids = np.array(starts, np.int64)
    k = len(centroids)

    def moved(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
        table = sums.reshape(k, size + 1)
        return np.where(table[:, -1:] > 0, table[:, :-1] // np.maximum(table[:, -1:], 1), before)

    def first_sums(batch: pa.RecordBatch, centroids=centroids) -> np.ndarray:
        full = _matrix(batch, size)
        return _sums(full, nearest(full, centroids)[0], k)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        full = _matrix(batch, size).astype(float)
        return np.concatenate([full.sum(0), (full ** 2).sum(0), [len(full)]])

    sums = _totals(whole, first_sums, k * (size + 1))
    before, centroids = centroids, moved(sums, centroids)
    spread = _totals(whole, moments, 2 * size + 1, "double")
    mean = spread[:size] / spread[-1]
    deviation = np.sqrt(np.maximum(spread[size:-1] / spread[-1] - mean ** 2, 0))
    width = np.maximum(1, np.ceil(8 * deviation / CELLS)).astype(np.int64)
    low = np.floor(mean).astype(np.int64) - width * (CELLS // 2)
    # About how wide the intervals are: the unit in which vectors are told to be clear of other centroids.
    unit = 1 + 2 * int((np.abs(centroids - centroids.mean(0)).mean(0) * width).sum())

    def with_cells(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = _matrix(batch, size)
            away = np.sort(nearest(full, centroids)[1], 1)
            clear = (away[:, 1] - away[:, 0]) // unit if k > 1 else np.zeros(len(full))
            cells = np.clip((full - low) // width, 0, CELLS - 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("full"), pa.array([c.tobytes() for c in cells], pa.binary()),
                 pa.array(np.minimum(clear, BANDS - 1), pa.int32())], ["vec_id", "full", "cells", "band"])

    stored = saved(whole.mapInArrow(with_cells, "vec_id long, full array<int>, cells binary, band int"), "vector-cells", "band")

    for _ in range(rounds - 1):
        if (before == centroids).all():
            break
        old, new = Intervals(low, width, before), Intervals(low, width, centroids)

        def in_doubt(batch: pa.RecordBatch, old=old, new=new) -> np.ndarray:
            """Whether a vector may have changed clusters."""
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, size)
            now = new.cluster(cells)
            return (now < 0) | (now != old.cluster(cells))

        def bands(batch: pa.RecordBatch) -> np.ndarray:
            return np.bincount(batch.column("band").to_numpy()[in_doubt(batch)], minlength=BANDS)

        def changes(batch: pa.RecordBatch, before=before, centroids=centroids) -> np.ndarray:
            full = _matrix(batch.filter(pa.array(in_doubt(batch))), size)
            return _sums(full, nearest(full, centroids)[0], k) - _sums(full, nearest(full, before)[0], k)

        opened = np.flatnonzero(_totals(stored.select("cells", "band"), bands, BANDS)).tolist()
        sums = sums + _totals(stored.where(F.col("band").isin(opened)).select("cells", "full"), changes, k * (size + 1))
        before, centroids = centroids, moved(sums, centroids)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, away = nearest(_matrix(batch, size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(away.min(1))],
                                             ["vec_id", "cluster", "distance"])

    members = saved(whole.mapInArrow(last, members_schema), "clustered")
    inertia = members.groupBy("cluster").agg(F.sum("distance")).collect()
    total = sum(n for _, n in inertia)
    return members, spark.createDataFrame([(c, centroids[c].tolist(), n, total) for c, n in inertia], clusters_schema)
