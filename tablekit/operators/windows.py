"""Period-over-period analysis: neighbouring periods, changes and trend labels.

These operate on one row per (entity, period), normally the output of an
aggregation, so each window partition holds at most one row per period of an
entity rather than that entity's raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(by: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*by).orderBy(*[F.col(c) for c in order])


def with_neighbours(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                    lags: dict[str, tuple[int, object]] | None = None,
                    leads: dict[str, tuple[int, object]] | None = None) -> DataFrame:
    """Add values ``n`` rows back (``lags``) or ahead (``leads``) within ``by``.

    Both map an output name to (n, default); the default fills positions that do
    not exist. All columns share one window specification, hence one sort.
    """
    w = _window(by, order)
    cols = []
    for name, (n, default) in (lags or {}).items():
        cols.append(F.lag(value, n, default).over(w).alias(name))
    for name, (n, default) in (leads or {}).items():
        cols.append(F.lead(value, n, default).over(w).alias(name))
    return df.select("*", *cols)


def period_change(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                  change: str = "change", pct: str = "pct_change", places: int = 2) -> DataFrame:
    """Difference from the previous row and the percentage change, rounded half up.

    Both are NULL on the first row of a group; the percentage is also NULL when
    the previous value is 0. Calendar gaps are not filled.
    """
    prev = F.lag(value, 1).over(_window(by, order))
    diff = F.col(value) - prev
    percent = F.round(F.try_divide(diff * 100, F.when(prev != 0, prev)), places)
    return df.select("*", diff.alias(change), percent.alias(pct))


def trend_labels(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                 back: str = "trend", ahead: str = "next_trend") -> DataFrame:
    """Label each row against the previous and the next row of its group.

    ``back``: FIRST MONTH, UP, DOWN or SAME. ``ahead``: LAST MONTH, WILL INCREASE,
    WILL DECREASE or NO CHANGE. First and last are decided by position; a NULL
    compared value gives a NULL label.
    """
    w = _window(by, order)
    v = F.col(value)
    prev, nxt = F.lag(value, 1).over(w), F.lead(value, 1).over(w)
    first = F.row_number().over(w) == 1
    last = F.lead(F.lit(1), 1).over(w).isNull()
    back_label = (F.when(first, "FIRST MONTH").when(v > prev, "UP").when(v < prev, "DOWN")
                  .when(v == prev, "SAME"))
    ahead_label = (F.when(last, "LAST MONTH").when(nxt > v, "WILL INCREASE")
                   .when(nxt < v, "WILL DECREASE").when(nxt == v, "NO CHANGE"))
    return df.select("*", back_label.alias(back), ahead_label.alias(ahead))


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` over a ROWS frame (each row adds itself)."""
    w = _window(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", F.sum(value).over(w).alias(name))
