"""User activity analytics over event or login rows.

Every report first reduces raw rows to one row per (user, day) by aggregation,
which is combined map-side; windows and self-joins then work on that small table,
so a heavy automated account costs one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _events(df: DataFrame, user: str, day: str) -> DataFrame:
    return df.where(F.col(user).isNotNull() & F.col(day).isNotNull())


def _count(distinct_col: str | None):
    return F.count_distinct(distinct_col) if distinct_col else F.count(F.lit(1))


def daily_activity(df: DataFrame, user: str, day: str, distinct_col: str | None = None,
                   name: str = "events") -> DataFrame:
    """Events per user per day (distinct ``distinct_col`` values when given)."""
    return _events(df, user, day).groupBy(user, day).agg(_count(distinct_col).alias(name))


def consecutive_days(df: DataFrame, user: str, day: str, next_name: str = "next_date") -> DataFrame:
    """One row per user and active day whose next calendar day is also active.

    A self-join of the distinct active days on (user, day + 1); the join key holds
    the day, so one user's days spread over many tasks.
    """
    days = _events(df, user, day).select(user, day).distinct()
    following = days.select(F.col(user).alias("_u"), F.col(day).alias(next_name))
    return days.join(following, (days[user] == following["_u"])
                     & (F.date_add(days[day], 1) == following[next_name]), "inner").drop("_u")


def activity_span(df: DataFrame, user: str, day: str) -> DataFrame:
    """First day, last day and the days between them per user (a span, not a count)."""
    return _events(df, user, day).groupBy(user).agg(
        F.min(day).alias("first_login"), F.max(day).alias("last_login"),
    ).withColumn("span_days", F.datediff("last_login", "first_login"))


def busiest_days(df: DataFrame, user: str, day: str, distinct_col: str | None = None) -> DataFrame:
    """Distinct active users and events for every day, busiest first."""
    return (_events(df, user, day).groupBy(day)
            .agg(F.count_distinct(user).alias("active_users"), _count(distinct_col).alias("logins"))
            .orderBy(F.col("active_users").desc()))


def cumulative_activity(df: DataFrame, user: str, day: str, distinct_col: str | None = None,
                        daily: str = "daily_logins", total: str = "running_total") -> DataFrame:
    """Each user's daily count and its running total over their active days, in date order."""
    per_day = daily_activity(df, user, day, distinct_col, daily)
    w = Window.partitionBy(user).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn(total, F.sum(daily).over(w))


def activity_bursts(df: DataFrame, user: str, day: str, min_events: int = 3,
                    distinct_col: str | None = None, name: str = "logins") -> DataFrame:
    """User-days with at least ``min_events`` events."""
    return daily_activity(df, user, day, distinct_col, name).where(F.col(name) >= min_events)


def visits(df: DataFrame, user: str, time: str, gap_minutes: int = 30, **measures) -> DataFrame:
    """Runs of a user's events with less than ``gap_minutes`` from one to the next: one row per visit.

    Columns: user, visit_start, visit_end and a sum over the visit's events for each of ``measures``, named
    numeric columns. Events without a user or time are left out.

    Events are first joined into pieces of visits within slots of twice the gap, which different tasks hold; a slot
    leaves two pieces at most. Only these meet in one window per user, so the heaviest user costs a task as
    many rows as there are slots in the time covered, however many events there are.
    """
    gap = gap_minutes * 60_000_000
    rows = _events(df, user, time).select(user, F.unix_micros(time).alias("_start"), *[m.alias(n) for n, m in measures.items()])
    rows = rows.groupBy(user, "_start").agg(*[F.sum(n).alias(n) for n in measures]).withColumn("_end", F.col("_start"))
    for slot in ([F.floor(F.col("_start") / (2 * gap)).alias("_slot")], []):
        sliced = rows.select("*", *slot)
        by = [user, *["_slot" for _ in slot]]
        order = Window.partitionBy(*by).orderBy("_start")
        apart = F.coalesce(F.col("_start") - F.lag("_end").over(order) >= gap, F.lit(True))
        numbered = sliced.withColumn("_apart", apart.cast("int")).withColumn("_visit", F.sum("_apart").over(order))
        rows = numbered.groupBy(*by, "_visit").agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"),
                                                  *[F.sum(n).alias(n) for n in measures]).drop("_slot", "_visit")
    return rows.select(user, F.timestamp_micros("_start").alias("visit_start"), F.timestamp_micros("_end").alias("visit_end"), *measures)
