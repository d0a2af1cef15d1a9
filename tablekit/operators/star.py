"""Star-schema reports: facts aggregated by dimension attributes, and a derived calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.columns import month_name, weekday_name

# How each additive measure is combined when partial results are merged.
_REAGG = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def star_report(fact: DataFrame, dim: DataFrame | None, on: str | None, by: Sequence[str],
                measures: dict[str, tuple[str, str | None]], how: str = "inner") -> DataFrame:
    """Aggregate ``fact`` by attributes ``by`` of the dimension joined on ``on``.

    ``measures`` maps output names to (function, column), with functions sum,
    count (rows when the column is None), min or max. The fact is first reduced
    to one row per join key, so a hot key (one product on a tenth of the lines)
    costs one row before the join, and the join only sees distinct keys. Without a
    dimension the fact is grouped directly.
    """
    def measure(fn: str, col: str | None):
        if fn == "count":
            return F.count(F.lit(1)) if col is None else F.count(col)
        return getattr(F, fn)(col)

    if dim is None:
        return fact.groupBy(*by).agg(*[measure(fn, c).alias(n) for n, (fn, c) in measures.items()])
    partial = fact.where(F.col(on).isNotNull()).groupBy(on).agg(
        *[measure(fn, c).alias(n) for n, (fn, c) in measures.items()])
    joined = partial.join(dim.select(on, *by), on, how)
    return joined.groupBy(*by).agg(*[_REAGG[fn](n).alias(n) for n, (fn, _) in measures.items()])


def date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """One calendar row per distinct date: yyyyMMdd key, year, quarter, month, names and ISO week."""
    days = df.select(F.col(date_col).alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    d = F.col("full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"), "full_date",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), F.weekofyear(d).alias("week"),
        weekday_name(d).alias("day_of_week"),
    )
