"""Aggregations: shares of keys, conditional pivots, token counts, observed totals, nth largest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Runs of white space as Python's str.split() sees them: Unicode White_Space plus
# the ASCII information separators.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def key_share(df: DataFrame, keys: str | Sequence[str], count_name: str = "rows",
              share_name: str = "share", total: Column | None = None) -> DataFrame:
    """Rows per key value (NULL is one group) and each value's share of all rows.

    The per-key counts come from a partial (map-side) aggregation, so hot keys are
    combined before the shuffle; the total is a scalar subquery over the same input
    unless ``total`` supplies a cheaper one (say, a count of the stored table that
    ``df`` was derived from row for row).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if total is None:
        total = df.select(F.count(F.lit(1))).scalar()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .withColumn(share_name, F.col(count_name) / total))


def conditional_sums(df: DataFrame, by: Sequence[str], pivot_col: str, values: dict[str, object],
                     measure: str, fill=0) -> DataFrame:
    """One column per listed pivot value: the sum of ``measure`` where ``pivot_col`` equals it.

    ``values`` maps output column names to pivot values. ``fill`` replaces an empty
    cell (``None`` keeps NULL, as a plain pivot does). Comparison is exact.
    """
    cells = []
    for out_name, value in values.items():
        cell = F.sum(F.when(F.col(pivot_col) == F.lit(value), F.col(measure)))
        cells.append((F.coalesce(cell, F.lit(fill)) if fill is not None else cell).alias(out_name))
    return df.groupBy(*by).agg(*cells)


def pivot_table(df: DataFrame, index: Sequence[str], column: str, measure: str, agg: str = "sum",
                values: Sequence | None = None) -> DataFrame:
    """One output column per value of ``column`` holding ``agg(measure)``; empty cells are NULL.

    Pass ``values`` whenever they are known: otherwise Spark runs an extra job to
    find the distinct values (and refuses more than its configured maximum).
    An absent listed value gives an all-NULL column.
    """
    grouped = df.groupBy(*index)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(getattr(F, agg)(measure))


def token_counts(df: DataFrame, text_col: str, by: Sequence[str] = (),
                 token_name: str = "token", count_name: str = "occurrences") -> DataFrame:
    """Occurrences of lower-cased, white-space-separated tokens (empty tokens dropped)."""
    tokens = F.explode(F.split(F.lower(F.col(text_col)), WHITESPACE_RUN))
    exploded = df.select(*by, tokens.alias(token_name)).where(F.col(token_name) != "")
    return exploded.groupBy(*by, token_name).agg(F.count(F.lit(1)).alias(count_name))


def write_observed(df: DataFrame, path: str, metrics: dict[str, Column], fmt: str = "parquet",
                   mode: str = "errorifexists") -> dict:
    """Write ``df`` and return ``metrics`` gathered during that same pass (no second read)."""
    obs = Observation("write_totals")
    df.observe(obs, *[m.alias(name) for name, m in metrics.items()]).write.format(fmt).mode(mode).save(path)
    return obs.get


def nth_largest(df: DataFrame, col: str, n: int) -> DataFrame:
    """The nth-largest distinct non-NULL value of ``col``; no row when there are fewer."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return distinct.orderBy(F.col(col).desc()).limit(n).offset(n - 1)


def find_duplicates(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Key values that occur on more than one row, with how often."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
