"""Merging change batches into a keyed table, as snapshot-in, snapshot-out transforms.

A Parquet table has no transactional MERGE, so every operation here computes the
next snapshot in one plan; the caller writes it to a new folder and switches
readers to it. Matches are found by key joins (never by a NULL-able payload), and
a change batch is first reduced to one winning change per key, so target rows
can never be multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest under ``order`` (compared left to right, NULL lowest).

    Computed as ``max(struct(order..., cols...))``: an ordinary aggregation that is
    combined map-side, so a key with millions of changes costs no more than a count.
    Remaining ties are broken by ``cols`` in the order given.
    """
    packed = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                            *[F.col(c).alias(c) for c in cols])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type 1 upsert: source rows replace matched target rows (NULLs included) and add new keys.

    ``source`` must hold one row per key and the target's columns.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def delete_matched(target: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not deleted; deletes of unknown keys do nothing."""
    return target.join(deletes.select(*keys), list(keys), "left_anti")


def insert_unmatched(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target plus the source rows (one per key) whose key the target lacks."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_matched(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   assignments: dict[str, Column], condition: Column | None = None) -> DataFrame:
    """Assign columns on target rows matched by ``source`` (one row per key) where ``condition`` holds.

    Source columns are visible as ``src.<name>`` and target columns by their own
    names in ``assignments`` and ``condition``. Unmatched rows pass unchanged;
    nothing is inserted or deleted.
    """
    src = source.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                        F.struct(*[F.col(c) for c in source.columns]).alias("src"),
                        F.lit(True).alias("_matched"))
    cond = None
    for i, k in enumerate(keys):
        part = target[k] == src[f"_k{i}"]
        cond = part if cond is None else cond & part
    joined = target.join(src, cond, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    out = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
           for c in target.columns]
    return joined.select(*out)


def apply_changes(target: DataFrame, latest: DataFrame, keys: Sequence[str], op_col: str = "operation",
                  delete_op: str = "D") -> DataFrame:
    """Next snapshot after a batch already reduced to one change per key.

    A key whose change is ``delete_op`` disappears; any other change replaces or
    inserts the key's row. Untouched keys stay. Applying the same batch again
    changes nothing.
    """
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    upserts = latest.where(F.col(op_col) != delete_op).select(*target.columns)
    return kept.unionByName(upserts)


def change_counts(target: DataFrame, latest: DataFrame, keys: Sequence[str], op_col: str = "operation",
                  delete_op: str = "D") -> DataFrame:
    """Keys inserted, updated and deleted by a batch (one row, one aggregation)."""
    present = target.select(*keys).distinct().withColumn("_present", F.lit(True))
    flagged = latest.join(present, list(keys), "left")
    is_present = F.coalesce(F.col("_present"), F.lit(False))
    is_delete = F.col(op_col) == delete_op
    return flagged.agg(
        F.count_if(~is_delete & ~is_present).alias("inserted"),
        F.count_if(~is_delete & is_present).alias("updated"),
        F.count_if(is_delete & is_present).alias("deleted"),
    )
