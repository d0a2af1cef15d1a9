"""Login activity reports: daily counts, streaks, spans, busiest days and heavy accounts.

A login is a distinct ``login_id`` (reloaded copies count once); user names
compare exactly as stored and rows without a user name are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.activity import (
    activity_bursts,
    activity_span,
    busiest_days,
    consecutive_days,
    cumulative_activity,
    daily_activity,
)
from tablekit.sources.tables import read_table


def _logins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "logins")


LOGIN_DAILY_COUNTS_SQL = """
SELECT user_name, login_date, count(DISTINCT login_id) AS logins FROM logins
WHERE user_name IS NOT NULL GROUP BY 1, 2
"""


def login_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Logins per user per day."""
    return daily_activity(_logins(spark, base), "user_name", "login_date", "login_id", "logins")


LOGIN_CONSECUTIVE_DAYS_SQL = """
WITH d AS (SELECT DISTINCT user_name, login_date FROM logins WHERE user_name IS NOT NULL)
SELECT a.user_name, a.login_date, b.login_date AS next_date FROM d a JOIN d b
  ON a.user_name = b.user_name AND b.login_date = a.login_date + INTERVAL 1 DAY
"""


def login_consecutive_days(spark: SparkSession, base: str) -> DataFrame:
    """Active days whose next calendar day is also active, per user."""
    return consecutive_days(_logins(spark, base), "user_name", "login_date")


LOGIN_ACTIVITY_SPAN_SQL = """
SELECT user_name, min(login_date) AS first_login, max(login_date) AS last_login,
       CAST(max(login_date) - min(login_date) AS INTEGER) AS span_days
FROM logins WHERE user_name IS NOT NULL GROUP BY user_name
"""


def login_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last login day and the days between them, per user."""
    return activity_span(_logins(spark, base), "user_name", "login_date")


LOGIN_BUSIEST_DAYS_SQL = """
SELECT login_date, count(DISTINCT user_name) AS active_users, count(DISTINCT login_id) AS logins
FROM logins WHERE user_name IS NOT NULL GROUP BY login_date ORDER BY active_users DESC
"""


def login_busiest_days(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active users and logins per day, busiest first."""
    return busiest_days(_logins(spark, base), "user_name", "login_date", "login_id")


LOGIN_CUMULATIVE_SQL = """
WITH d AS (SELECT user_name, login_date, count(DISTINCT login_id) AS daily_logins FROM logins
           WHERE user_name IS NOT NULL GROUP BY 1, 2)
SELECT user_name, login_date, daily_logins,
       CAST(sum(daily_logins) OVER (PARTITION BY user_name ORDER BY login_date) AS BIGINT) AS running_total
FROM d
"""


def login_cumulative(spark: SparkSession, base: str) -> DataFrame:
    """Each user's daily logins and their running total over the user's active days."""
    return cumulative_activity(_logins(spark, base), "user_name", "login_date", "login_id")


LOGIN_BURSTS_SQL = """
SELECT user_name, login_date, count(DISTINCT login_id) AS logins FROM logins
WHERE user_name IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT login_id) >= 3
"""


def login_bursts(spark: SparkSession, base: str) -> DataFrame:
    """User-days with at least three logins."""
    return activity_bursts(_logins(spark, base), "user_name", "login_date", 3, "login_id")


LOGINS_PER_USER_SQL = """
SELECT user_name, count(DISTINCT login_id) AS logins FROM logins WHERE user_name IS NOT NULL GROUP BY 1
"""


def logins_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Logins per user, to spot heavy and automated accounts.

    Counted per (user, day) first, which is exact because a login id belongs to
    one day, so the distinct count never holds a heavy account's ids in one task.
    """
    per_day = daily_activity(_logins(spark, base), "user_name", "login_date", "login_id", "logins")
    return per_day.groupBy("user_name").agg(F.sum("logins").alias("logins"))


LOGIN_DEDUP_BY_ID_SQL = "SELECT DISTINCT ON (login_id) login_id, user_name, login_date FROM logins"


def login_dedup_by_id(spark: SparkSession, base: str) -> DataFrame:
    """One row per login id (copies are identical, so which one is kept does not matter)."""
    return _logins(spark, base).dropDuplicates(["login_id"])


LOGIN_WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_name, CAST(date_trunc('week', login_date) AS DATE) AS week FROM logins
           WHERE user_name IS NOT NULL),
f AS (SELECT user_name, min(week) AS cohort_week FROM w GROUP BY user_name),
a AS (SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset,
             count(*) AS active_users
      FROM w JOIN f ON w.user_name = f.user_name GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, a.active_users, c.active_users AS cohort_users,
       a.active_users / c.active_users AS retention
FROM a JOIN a c ON c.cohort_week = a.cohort_week AND c.week_offset = 0
"""


def login_weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly login retention: of the users first seen in a week (Monday start), how many
    log in again 0, 1, 2, ... weeks later.

    Logins are first reduced to distinct (user, week) pairs, so a heavy account adds
    at most one row per week; cohorts are then a join of those pairs to each
    user's first week and two small aggregations.
    """
    logins = _logins(spark, base).where(F.col("user_name").isNotNull())
    weeks = logins.select("user_name", F.date_trunc("week", "login_date").cast("date").alias("week")).distinct()
    first = weeks.groupBy("user_name").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(first, "user_name")
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = active.where(F.col("week_offset") == 0).select("cohort_week", F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


LOGIN_SESSION_GAPS_SQL = """
SELECT user_name, CAST(max(coalesce(login_date - previous - 1, 0)) AS INT) AS longest_gap_days FROM (
  SELECT user_name, login_date, lag(login_date) OVER (PARTITION BY user_name ORDER BY login_date) AS previous
  FROM (SELECT DISTINCT user_name, login_date FROM logins WHERE user_name IS NOT NULL AND login_date IS NOT NULL))
GROUP BY 1
"""


def login_session_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the most successive days without a login between the first and the last login."""
    days = _logins(spark, base).where("user_name IS NOT NULL AND login_date IS NOT NULL").select("user_name", "login_date")
    # Days are made distinct before the shuffle, so a heavy account is no longer than the calendar.
    previous = F.lag("login_date").over(Window.partitionBy("user_name").orderBy("login_date"))
    gaps = days.distinct().withColumn("gap", F.datediff("login_date", previous) - 1)
    return gaps.groupBy("user_name").agg(F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"))
