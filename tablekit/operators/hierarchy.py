"""Totals along a hierarchy of any depth, such as everyone below a manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import join_keyed
from tablekit.sources.tables import written


def rollup(df: DataFrame, id_col: str, parent_col: str, value_col: str) -> DataFrame:
    """(id, level, top_id, below, value_below) for every row of ``df``, whose ids are unique.

    A row whose parent is NULL or unknown is at the top, at level 0. ``below`` counts the rows
    at any depth under a row and ``value_below`` adds up their values (0.0 without any). Rows in
    or under a circle of parents have NULLs.

    Every row points at an ancestor, at first its parent, and each step doubles the distance: a chain of
    10,000 levels takes 14 steps. A row's totals reach the ancestor it points at, which then covers
    twice the depth. Pointers that never come to an end belong to circles.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                     F.coalesce(F.col(value_col).cast("double"), F.lit(0.0)).alias("value"))
    known = rows.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    rows = join_keyed(rows, known, "parent", "left", materialize=False)
    state = written(rows.select("id", "value", F.when(F.col("known"), F.col("parent")).alias("ahead"),
                        F.when(F.col("known"), 1).otherwise(0).alias("level"),
                        F.when(F.col("known"), F.col("parent")).otherwise(F.col("id")).alias("top_id"),
                        F.lit(0).cast("long").alias("below"), F.lit(0.0).alias("value_below")), "hierarchy")
    pointing, before = state.where("ahead IS NOT NULL").count(), None
    while pointing and pointing != before:
        movers = state.where("ahead IS NOT NULL")
        ancestors = state.select(F.col("id").alias("ahead"), F.col("ahead").alias("next"), F.col("level").alias("more"),
                                 F.col("top_id").alias("top"))
        moved = join_keyed(movers.select("id", "ahead"), ancestors, "ahead", materialize=False).drop("ahead")
        gained = movers.groupBy(F.col("ahead").alias("id")).agg(
            F.sum(F.col("below") + 1).alias("n"), F.sum(F.col("value_below") + F.col("value")).alias("v"))
        state = written(state.join(moved, "id", "left").join(gained, "id", "left").select(
            "id", "value", F.col("next").alias("ahead"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"),
            F.coalesce("top", "top_id").alias("top_id"), (F.col("below") + F.coalesce("n", F.lit(0))).alias("below"),
            (F.col("value_below") + F.coalesce("v", F.lit(0.0))).alias("value_below")), "hierarchy")
        pointing, before = state.where("ahead IS NOT NULL").count(), pointing
    return state.select(F.col("id").alias(id_col), *[
        F.when(F.col("ahead").isNull(), F.col(c)).alias(c) for c in ("level", "top_id", "below", "value_below")])
