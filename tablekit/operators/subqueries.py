"""Subquery forms as joins and scalar subqueries: IN, NOT IN, EXISTS, comparisons to aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import broadcast_if_bounded, join_keyed
from tablekit.sources.tables import written

_OPS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
}


def _key_list(other: DataFrame, other_col: str, max_broadcast_rows: int | None) -> DataFrame:
    """Distinct non-NULL keys of ``other``: each map task sends a hot key once, not once per row."""
    keys = other.select(F.col(other_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return broadcast_if_bounded(keys, max_broadcast_rows) if max_broadcast_rows else keys


def where_in(df: DataFrame, col: str, other: DataFrame, other_col: str,
             max_broadcast_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` appears in ``other.other_col`` (each row once; NULL never matches).

    With ``max_broadcast_rows`` the distinct key list is broadcast when it provably
    fits, so ``df`` is not shuffled at all.
    """
    keys = _key_list(other, other_col, max_broadcast_rows)
    return df.join(keys, df[col] == keys["_k"], "left_semi")


def where_not_exists(df: DataFrame, col: str, other: DataFrame, other_col: str,
                     max_broadcast_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` with no row in ``other`` having the same key (NULL keys are kept)."""
    keys = _key_list(other, other_col, max_broadcast_rows)
    return df.join(keys, df[col] == keys["_k"], "left_anti")


def where_not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """SQL ``col NOT IN (SELECT other_col FROM other)`` under three-valued logic.

    True only when the list is empty, or it holds no NULL and ``col`` is non-NULL
    and absent from it. Written as a hash anti join plus two scalar facts about the
    list, so it never degrades into a nested-loop join on large inputs.
    """
    listed = other.select(F.col(other_col).alias("_k"))
    facts = listed.agg(F.count_if(F.col("_k").isNull()).alias("nulls"), F.count(F.lit(1)).alias("size"))
    nulls = facts.select("nulls").scalar()
    size = facts.select("size").scalar()
    keys = _key_list(other, other_col, None)
    kept = df.join(keys, df[col] == keys["_k"], "left_anti")
    return kept.where((size == 0) | ((nulls == 0) & F.col(col).isNotNull()))


def with_group_aggregate(df: DataFrame, by: Sequence[str], value: Column, name: str,
                         agg=F.avg) -> DataFrame:
    """Rows with a non-NULL group key, each beside its group's aggregate of ``value``.

    The decorrelated form of a correlated subquery: aggregate once per group, then
    join back on the group key.
    """
    by = list(by)
    keyed = df
    for c in by:
        keyed = keyed.where(F.col(c).isNotNull())
    stats = keyed.groupBy(*by).agg(agg(value).alias(name), F.count(F.lit(1)).alias("_rows"))
    return join_keyed(keyed, stats, by, count_col="_rows").drop("_rows")


def compare_to_aggregate(df: DataFrame, value: str, op: str = ">", by: Sequence[str] = (),
                         agg=F.avg, name: str = "agg_value") -> DataFrame:
    """Rows whose ``value`` compares by ``op`` with an aggregate of it.

    Without ``by`` the aggregate is over the whole table (a scalar subquery);
    with ``by`` it is per group, and rows with a NULL group key drop out.
    """
    v = F.col(value)
    if not by:
        scalar = df.select(agg(v)).scalar()
        return df.where(_OPS[op](v, scalar)).withColumn(name, scalar.cast("double"))
    joined = with_group_aggregate(df, by, v, name, agg)
    return joined.where(_OPS[op](v, F.col(name)))


def best_groups(df: DataFrame, by: Sequence[str], measure: Column, name: str = "measure") -> DataFrame:
    """Every group whose aggregate ``measure`` equals the maximum over groups (ties all kept)."""
    # Written down, as sums of fractions may come out otherwise when they are computed again.
    per_group = written(df.groupBy(*by).agg(measure.alias(name)).where(F.col(name).isNotNull()), "groups")
    top = per_group.select(F.max(name)).scalar()
    return per_group.where(F.col(name) == top)
