"""Ranking within groups, built to tolerate groups that hold a large share of the rows.

A plain ``Window.partitionBy(group)`` puts every row of a group into one task;
a department or shopper holding a third of the table would then be sorted by one
core. Ranks and running totals here are derived from a pre-aggregated table of
distinct values per group instead, and rows that tie are numbered in bounded
id ranges (:func:`position_in_group`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.joins import join_keyed


# Width of the id ranges a tie group is cut into: no task orders more rows of one
# group than this many distinct ids.
TIE_BUCKET_WIDTH = 1 << 16
# Largest group one task may number with a plain window.
WINDOW_GROUP_ROWS = 1_000_000

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _order(value: str, descending: bool) -> Column:
    return F.col(value).desc() if descending else F.col(value).asc()


def position_in_group(rows: DataFrame, keys: Sequence[str], tiebreak: str, name: str = "_pos",
                      bucket_width: int = TIE_BUCKET_WIDTH, largest_group: int | None = None) -> DataFrame:
    """1-based position of each row within ``keys`` in ascending ``tiebreak`` order.

    When ``largest_group`` (the row count of the biggest group, if the caller
    knows it) is at most ``WINDOW_GROUP_ROWS``, one window per group numbers the
    rows. Otherwise, for an integral ``tiebreak``, the groups are cut into id
    ranges of ``bucket_width``: rows are numbered inside their range, and each
    range adds the row count of the ranges before it (a prefix sum over a small
    table of range sizes). A group holding a third of the table is thus ordered by
    many tasks, each holding at most ``bucket_width`` distinct ids. Other tiebreak
    types are numbered by one window per group.
    """
    keys = list(keys)
    small = largest_group is not None and largest_group <= WINDOW_GROUP_ROWS
    if small or not isinstance(rows.schema[tiebreak].dataType, _INTEGRAL):
        w = Window.partitionBy(*keys).orderBy(F.col(tiebreak).asc())
        return rows.withColumn(name, F.row_number().over(w))
    bucketed = rows.withColumn("_bucket", F.floor(F.col(tiebreak) / F.lit(bucket_width)))
    sizes = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(F.col(tiebreak).asc())
    numbered = bucketed.withColumn("_inner", F.row_number().over(inner))
    return (join_keyed(numbered, offsets, [*keys, "_bucket"], count_col="_n")
            .withColumn(name, (F.col("_offset") + F.col("_inner")).cast("int"))
            .drop("_bucket", "_n", "_offset", "_inner"))


def rank_within(df: DataFrame, by: Sequence[str], value: str, tiebreak: str,
                descending: bool = True, names=("row_num", "rnk", "dense_rnk")) -> DataFrame:
    """Row number, rank and dense rank of ``value`` within ``by`` (rows with NULLs excluded).

    ``row_number`` breaks ties by ``tiebreak`` ascending; ``rank`` leaves gaps after
    ties; ``dense_rank`` does not. The ranks come from the distinct values of each
    group (one small row per value), and the row number adds the position inside
    a tie group, so no task ever holds a whole group.
    """
    by = list(by)
    rows = df
    for c in [*by, value]:
        rows = rows.where(F.col(c).isNotNull())
    per_value = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_ties"))
    w = Window.partitionBy(*by).orderBy(_order(value, descending))
    ranked_values = per_value.select(
        *by, value,
        (F.sum("_ties").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.dense_rank().over(w).alias(names[2]), "_ties",
    ).select(*by, value, (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("int").alias(names[1]),
             F.col(names[2]).cast("int").alias(names[2]), "_ties")
    largest = per_value.agg(F.max("_ties")).first()[0] or 0
    positioned = position_in_group(rows, [*by, value], tiebreak, largest_group=largest)
    return (join_keyed(positioned, ranked_values, [*by, value], count_col="_ties")
            .withColumn(names[0], (F.col(names[1]) + F.col("_pos") - 1).cast("int"))
            .drop("_pos", "_ties"))


def running_total_within(df: DataFrame, by: Sequence[str], value: str, tiebreak: str,
                         descending: bool = True, name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` within ``by`` in (value, tiebreak) order, row by row.

    Equal values get different totals, as in a ROWS frame. The total before each
    distinct value comes from the per-value sums; inside a tie group the value
    simply repeats, so the position in the group finishes the sum.
    """
    by = list(by)
    rows = df
    for c in [*by, value]:
        rows = rows.where(F.col(c).isNotNull())
    per_value = rows.groupBy(*by, value).agg(F.sum(F.col(value).cast("double")).alias("_sum"),
                                             F.count(F.lit(1)).alias("_ties"))
    w = Window.partitionBy(*by).orderBy(_order(value, descending)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = per_value.select(*by, value, F.coalesce(F.sum("_sum").over(w), F.lit(0.0)).alias("_before"),
                              "_ties")
    largest = per_value.agg(F.max("_ties")).first()[0] or 0
    positioned = position_in_group(rows, [*by, value], tiebreak, largest_group=largest)
    return (join_keyed(positioned, before, [*by, value], count_col="_ties")
            .withColumn(name, F.col("_before") + F.col(value).cast("double") * F.col("_pos"))
            .drop("_pos", "_before", "_ties"))


def nth_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 1,
                  method: str = "row_number") -> DataFrame:
    """Rows at position ``n`` of each group under ``order``.

    ``row_number`` gives exactly one row (the nth, even when tied with earlier
    ones); ``rank`` keeps all rows tied at rank n; ``dense_rank`` keeps all rows
    holding the nth distinct value. The filter on a literal lets Spark cut every
    group to its first ``n`` rows before the shuffle (a partial window group limit).
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_nth", fn().over(w)).where(F.col("_nth") == n).drop("_nth")


def best_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                   cols: Sequence[str]) -> DataFrame:
    """Exactly one row per group: the smallest under ``order`` (columns ``cols``).

    A plain aggregation of ``min(struct(order..., cols...))``: partial aggregation
    reduces every group to one row per task before the shuffle.
    """
    packed = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                            *[F.col(c).alias(c) for c in cols])).alias("_best")
    return df.groupBy(*by).agg(packed).select(*by, *[F.col(f"_best.{c}").alias(c) for c in cols])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a per-task top-k, then one merge)."""
    return df.orderBy(*order).limit(k)


def first_position(df: DataFrame, by: str, order: Sequence[str], cond: Column,
                   name: str = "first_pos") -> DataFrame:
    """Zero-based position of the first row meeting ``cond`` in each group's ``order``, else -1.

    The first matching row's sort key is found by aggregation; the position is
    then the number of the group's rows ordered before it, counted by a second
    aggregation after a (hot-key salted) join on the group key. No task holds a
    whole group, and nothing is sorted.
    """
    key = F.struct(*[F.col(c) for c in order])
    first = df.groupBy(by).agg(F.min(F.when(cond, key)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    counted = (join_keyed(df.select(by, key.alias("_key")), first, by, count_col="_rows")
               .groupBy(by, "_first")
               .agg(F.count_if(F.col("_key") < F.col("_first")).alias("_before")))
    return counted.select(
        by, F.when(F.col("_first").isNull(), F.lit(-1)).otherwise(F.col("_before")).cast("int").alias(name))
