"""Shopper master maintenance: change batches (CDC), type 1 and type 2 dimensions, audit, quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import utc_text_timestamp
from tablekit.operators.cdc import audit_log, audit_summary, audit_trail
from tablekit.operators.joins import join_keyed
from tablekit.operators.merge import (
    apply_changes,
    change_counts,
    delete_matched,
    insert_unmatched,
    latest_per_key,
    update_matched,
    upsert,
)
from tablekit.operators.quality import profile
from tablekit.operators.scd import current_rows, expired_rows, history_of, integrity_breaks, replay, scd2
from tablekit.session import fresh_dir
from tablekit.sources.loads import latest, publish
from tablekit.sources.tables import read_saved, read_table, write_table

KEY = ["customer_id"]
# Payload columns carried by a change, in the order that breaks ties between
# upserts of the same key at the same time (greatest wins, NULL lowest).
TIE_ORDER = ["email", "customer_name", "city", "country", "segment"]
PAYLOAD = ["customer_name", "email", "city", "country", "segment"]
SHOPPER_COLUMNS = ["customer_id", *PAYLOAD, "last_updated"]
# Columns whose changes open a new version of a shopper in the type 2 history.
TRACKED = ["customer_name", "email", "city"]
# The day the batch is applied to the type 2 history.
SCD2_AS_OF = date(2024, 4, 8)


def _shoppers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shoppers")


def _changes(spark: SparkSession, base: str) -> DataFrame:
    """Change rows with a parsed UTC change time; rows whose time does not parse are dropped."""
    cdc = read_table(spark, base, "shopper_cdc")
    return cdc.withColumn("change_time", utc_text_timestamp("last_updated")) \
        .where(F.col("change_time").isNotNull())


def latest_changes(changes: DataFrame, upserts_only: bool = False) -> DataFrame:
    """The winning change per shopper: latest time, then upsert over delete, then greatest payload."""
    if upserts_only:
        changes = changes.where(F.col("operation").isin("I", "U"))
    order = [F.col("change_time"), (F.col("operation") != "D").alias("_upsert"),
             *[F.col(c) for c in TIE_ORDER]]
    return latest_per_key(changes, KEY, order, ["operation", "change_time", *PAYLOAD])


def _as_rows(latest: DataFrame) -> DataFrame:
    return latest.select("customer_id", *PAYLOAD, F.col("change_time").alias("last_updated"), "operation")


_LATEST_SQL = """
WITH c AS (SELECT *, try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') AS change_time FROM shopper_cdc),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_time DESC,
        (operation <> 'D') DESC, email DESC NULLS LAST, customer_name DESC NULLS LAST, city DESC NULLS LAST,
        country DESC NULLS LAST, segment DESC NULLS LAST) AS rn
      FROM c WHERE change_time IS NOT NULL {filter}) WHERE rn = 1)
"""

CDC_LATEST_PER_KEY_SQL = _LATEST_SQL.format(filter="") + """
SELECT customer_id, operation, change_time, customer_name, email, city, country, segment FROM l
"""


def cdc_latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The single winning change for each shopper key."""
    return latest_changes(_changes(spark, base)).select(
        "customer_id", "operation", "change_time", *PAYLOAD)


SHOPPER_CDC_APPLY_SQL = _LATEST_SQL.format(filter="") + """
SELECT customer_id, customer_name, email, city, country, segment, last_updated FROM shoppers
WHERE customer_id NOT IN (SELECT customer_id FROM l)
UNION ALL
SELECT customer_id, customer_name, email, city, country, segment, change_time FROM l WHERE operation <> 'D'
"""


SHOPPER_CDC_CHANGE_COUNTS_SQL = _LATEST_SQL.format(filter="") + """
SELECT count(*) FILTER (WHERE l.operation <> 'D' AND s.customer_id IS NULL) AS inserted,
       count(*) FILTER (WHERE l.operation <> 'D' AND s.customer_id IS NOT NULL) AS updated,
       count(*) FILTER (WHERE l.operation = 'D' AND s.customer_id IS NOT NULL) AS deleted
FROM l LEFT JOIN shoppers s ON l.customer_id = s.customer_id
"""


def shopper_cdc_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Keys the change batch inserts, updates and deletes when applied to the shopper master (one row)."""
    latest = _as_rows(latest_changes(_changes(spark, base)))
    return change_counts(_shoppers(spark, base), latest, KEY)


def shopper_cdc_apply(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Next shopper snapshot after the batch: latest change per key wins; deletes remove the key.

    The snapshot takes the place of the last one in ``work``, a new folder if not given; the table ``changes``
    beside it tells how many keys were inserted, updated and deleted.
    """
    work = work or fresh_dir(spark, "shoppers-snapshot")
    changes = _as_rows(latest_changes(_changes(spark, base)))
    publish(spark, work, {"shoppers": apply_changes(_shoppers(spark, base), changes, KEY),
                          "changes": change_counts(_shoppers(spark, base), changes, KEY)})
    return latest(spark, work, "shoppers").select(*SHOPPER_COLUMNS)


SHOPPER_SCD1_UPSERT_SQL = _LATEST_SQL.format(filter="AND operation IN ('I', 'U')") + """
SELECT customer_id, customer_name, email, city, country, segment, last_updated FROM shoppers
WHERE customer_id NOT IN (SELECT customer_id FROM l)
UNION ALL
SELECT customer_id, customer_name, email, city, country, segment, change_time FROM l
"""


def shopper_scd1_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Type 1 upsert of the latest inserted or updated values; deletes are not applied."""
    latest = _as_rows(latest_changes(_changes(spark, base), upserts_only=True))
    return upsert(_shoppers(spark, base), latest.select(*SHOPPER_COLUMNS), KEY)


SHOPPER_DELETE_MATCHED_SQL = """
SELECT * FROM shoppers WHERE customer_id NOT IN (
  SELECT customer_id FROM shopper_cdc WHERE operation = 'D' AND customer_id IS NOT NULL)
"""


def shopper_delete_matched(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers left after removing every key the batch deletes (at any time)."""
    deletes = read_table(spark, base, "shopper_cdc").where(F.col("operation") == "D")
    return delete_matched(_shoppers(spark, base), deletes, KEY)


SHOPPER_UPDATE_IF_CHANGED_SQL = _LATEST_SQL.format(filter="AND operation IN ('I', 'U')") + """
SELECT s.customer_id, s.customer_name, s.email,
       CASE WHEN l.customer_id IS NOT NULL AND s.city IS DISTINCT FROM l.city THEN l.city ELSE s.city END AS city,
       s.country, s.segment,
       CASE WHEN l.customer_id IS NOT NULL AND s.city IS DISTINCT FROM l.city THEN l.change_time
            ELSE s.last_updated END AS last_updated
FROM shoppers s LEFT JOIN l ON s.customer_id = l.customer_id
"""


def shopper_update_if_changed(spark: SparkSession, base: str) -> DataFrame:
    """Move shoppers to the winning change's city only where it really differs (NULL-safe)."""
    latest = _as_rows(latest_changes(_changes(spark, base), upserts_only=True))
    return update_matched(
        _shoppers(spark, base), latest, KEY,
        {"city": F.col("src.city"), "last_updated": F.col("src.last_updated")},
        condition=~F.col("city").eqNullSafe(F.col("src.city")))


SHOPPER_INSERT_NEW_SQL = _LATEST_SQL.format(filter="AND operation IN ('I', 'U')") + """
SELECT customer_id, customer_name, email, city, country, segment, last_updated FROM shoppers
UNION ALL
SELECT customer_id, customer_name, email, city, country, segment, change_time FROM l
WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)
"""


def shopper_insert_new(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers plus the batch's new keys (latest inserted or updated values); others untouched."""
    latest = _as_rows(latest_changes(_changes(spark, base), upserts_only=True))
    return insert_unmatched(_shoppers(spark, base), latest.select(*SHOPPER_COLUMNS), KEY)


SHOPPER_SCD2_APPLY_SQL = _LATEST_SQL.format(filter="AND operation IN ('I', 'U')") + """,
k AS (SELECT customer_id, max(version) AS max_version, count(*) FILTER (WHERE is_current) AS n_current,
             max(customer_name) FILTER (WHERE is_current) AS c_name, max(email) FILTER (WHERE is_current) AS c_email,
             max(city) FILTER (WHERE is_current) AS c_city
      FROM shopper_dim GROUP BY customer_id),
o AS (SELECT l.customer_id, l.customer_name, l.email, l.city, k.max_version, coalesce(k.n_current, 0) AS n_current
      FROM l LEFT JOIN k ON l.customer_id = k.customer_id
      WHERE coalesce(k.n_current, 0) = 0 OR k.c_name IS DISTINCT FROM l.customer_name
         OR k.c_email IS DISTINCT FROM l.email OR k.c_city IS DISTINCT FROM l.city)
SELECT d.customer_id, d.customer_name, d.email, d.city, d.start_date,
       CASE WHEN d.is_current AND o.n_current > 0 THEN DATE '2024-04-08' ELSE d.end_date END AS end_date,
       CASE WHEN d.is_current AND o.n_current > 0 THEN false ELSE d.is_current END AS is_current, d.version
FROM shopper_dim d LEFT JOIN o ON d.customer_id = o.customer_id
UNION ALL
SELECT customer_id, customer_name, email, city, DATE '2024-04-08', NULL, true,
       CAST(coalesce(max_version, 0) + 1 AS INTEGER) FROM o
"""


def shopper_scd2_apply(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 history after the batch as of 2024-04-08, written once to a new folder."""
    dim = read_table(spark, base, "shopper_dim")
    latest = latest_changes(_changes(spark, base), upserts_only=True)
    history = scd2(dim, latest, KEY, TRACKED, SCD2_AS_OF)
    path = fresh_dir(spark, "shopper-dim")
    write_table(history, path)
    return read_saved(spark, path).select(*dim.columns)


SHOPPER_DIM_CURRENT_SQL = "SELECT * FROM shopper_dim WHERE is_current"


def shopper_dim_current(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every shopper in the type 2 history."""
    return current_rows(read_table(spark, base, "shopper_dim"))


SHOPPER_DIM_EXPIRED_SQL = "SELECT * FROM shopper_dim WHERE NOT is_current"


def shopper_dim_expired(spark: SparkSession, base: str) -> DataFrame:
    """Expired, superseded versions in the type 2 history."""
    return expired_rows(read_table(spark, base, "shopper_dim"))


SHOPPER_HISTORY_OF_KEY_SQL = "SELECT * FROM shopper_dim WHERE customer_id = 3 ORDER BY start_date"


def shopper_history_of_key(spark: SparkSession, base: str, customer_id: int = 3) -> DataFrame:
    """All versions of one shopper, oldest first."""
    return history_of(read_table(spark, base, "shopper_dim"), {"customer_id": customer_id})


SHOPPER_DIM_INTEGRITY_SQL = """
WITH o AS (SELECT customer_id, is_current, end_date,
             lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, version) AS nxt,
             row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, version DESC) = 1 AS last
           FROM shopper_dim)
SELECT customer_id, count(*) FILTER (WHERE is_current) AS current_rows,
       count(*) FILTER (WHERE (end_date IS NULL AND NOT last)
                        OR (NOT last AND end_date IS NOT NULL AND end_date <> nxt)) AS breaks
FROM o GROUP BY customer_id
HAVING count(*) FILTER (WHERE is_current) <> 1 OR count(*) FILTER (WHERE (end_date IS NULL AND NOT last)
                        OR (NOT last AND end_date IS NOT NULL AND end_date <> nxt)) > 0
"""


def shopper_dim_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Shopper keys whose history has not exactly one current row, or gaps or overlaps."""
    return integrity_breaks(read_table(spark, base, "shopper_dim"), KEY)


def shopper_audit_entries(spark: SparkSession, base: str) -> DataFrame:
    """Audit log of the change batch against the shopper master."""
    latest = latest_changes(_changes(spark, base))
    return audit_log(_shoppers(spark, base), latest, KEY, PAYLOAD, "operation", "change_time", "shoppers")


SHOPPER_AUDIT_LOG_SQL = _LATEST_SQL.format(filter="") + """,
j AS (SELECT l.*, s.customer_id IS NOT NULL AS present, s.customer_name AS o_name, s.email AS o_email,
        s.city AS o_city, s.country AS o_country, s.segment AS o_segment
      FROM l LEFT JOIN shoppers s ON l.customer_id = s.customer_id),
f AS (
  SELECT customer_id, 'DELETE' AS operation, NULL AS field_name, NULL AS old_value, NULL AS new_value,
         change_time FROM j WHERE operation = 'D' AND present
  UNION ALL
  SELECT customer_id, 'INSERT', NULL, NULL, NULL, change_time FROM j WHERE operation <> 'D' AND NOT present
  UNION ALL SELECT customer_id, 'UPDATE', 'customer_name', o_name, customer_name, change_time FROM j
    WHERE operation <> 'D' AND present AND o_name IS DISTINCT FROM customer_name
  UNION ALL SELECT customer_id, 'UPDATE', 'email', o_email, email, change_time FROM j
    WHERE operation <> 'D' AND present AND o_email IS DISTINCT FROM email
  UNION ALL SELECT customer_id, 'UPDATE', 'city', o_city, city, change_time FROM j
    WHERE operation <> 'D' AND present AND o_city IS DISTINCT FROM city
  UNION ALL SELECT customer_id, 'UPDATE', 'country', o_country, country, change_time FROM j
    WHERE operation <> 'D' AND present AND o_country IS DISTINCT FROM country
  UNION ALL SELECT customer_id, 'UPDATE', 'segment', o_segment, segment, change_time FROM j
    WHERE operation <> 'D' AND present AND o_segment IS DISTINCT FROM segment)
SELECT 'shoppers' AS table_name, customer_id AS record_id, operation, field_name, old_value, new_value,
       CASE operation WHEN 'DELETE' THEN 'record deleted' WHEN 'INSERT' THEN 'record inserted'
            ELSE field_name || ' changed' END AS change_description, change_time AS change_timestamp
FROM f
"""


def shopper_audit_log(spark: SparkSession, base: str) -> DataFrame:
    """One audit entry per changed field of an update, one per insert and one per delete."""
    return shopper_audit_entries(spark, base)


SHOPPER_AUDIT_SUMMARY_SQL = f"""
SELECT operation, count(*) AS entries FROM ({SHOPPER_AUDIT_LOG_SQL}) GROUP BY operation
"""


def shopper_audit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Audit entries per operation."""
    return audit_summary(shopper_audit_entries(spark, base))


SHOPPER_AUDIT_TRAIL_SQL = f"""
WITH a AS ({SHOPPER_AUDIT_LOG_SQL})
SELECT record_id, operation, field_name, old_value, new_value, change_timestamp FROM a
WHERE record_id = (SELECT min(record_id) FROM a WHERE operation = 'UPDATE')
"""


def shopper_audit_trail(spark: SparkSession, base: str, record_id: int | None = None) -> DataFrame:
    """All audit entries of one shopper; by default the smallest one with an UPDATE entry."""
    trail = audit_trail(shopper_audit_entries(spark, base), record_id)
    return trail.select("record_id", "operation", "field_name", "old_value", "new_value", "change_timestamp")


SEGMENTS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS shoppers, count(DISTINCT segment) AS segments FROM shoppers GROUP BY country
"""


def segments_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers and distinct non-NULL market segments per country."""
    return _shoppers(spark, base).groupBy("country").agg(
        F.count(F.lit(1)).alias("shoppers"), F.count_distinct("segment").alias("segments"))


SHOPPER_QUALITY_PROFILE_SQL = """
WITH p AS (
SELECT 'customer_id' AS column_name, count(*) AS total_rows, count(customer_id) AS non_null,
       count(*) - count(customer_id) AS nulls, CAST(NULL AS BIGINT) AS empty_or_null,
       CAST(min(customer_id) AS DOUBLE) AS min_value, CAST(max(customer_id) AS DOUBLE) AS max_value FROM shoppers
UNION ALL
SELECT 'customer_name' AS column_name, count(*) AS total_rows, count(customer_name) AS non_null,
       count(*) - count(customer_name) AS nulls, count(*) FILTER (WHERE customer_name IS NULL OR customer_name = '') AS empty_or_null,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM shoppers
UNION ALL
SELECT 'email' AS column_name, count(*) AS total_rows, count(email) AS non_null,
       count(*) - count(email) AS nulls, count(*) FILTER (WHERE email IS NULL OR email = '') AS empty_or_null,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM shoppers
UNION ALL
SELECT 'city' AS column_name, count(*) AS total_rows, count(city) AS non_null,
       count(*) - count(city) AS nulls, count(*) FILTER (WHERE city IS NULL OR city = '') AS empty_or_null,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM shoppers
UNION ALL
SELECT 'country' AS column_name, count(*) AS total_rows, count(country) AS non_null,
       count(*) - count(country) AS nulls, count(*) FILTER (WHERE country IS NULL OR country = '') AS empty_or_null,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM shoppers
UNION ALL
SELECT 'segment' AS column_name, count(*) AS total_rows, count(segment) AS non_null,
       count(*) - count(segment) AS nulls, count(*) FILTER (WHERE segment IS NULL OR segment = '') AS empty_or_null,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM shoppers
UNION ALL
SELECT 'last_updated' AS column_name, count(*) AS total_rows, count(last_updated) AS non_null,
       count(*) - count(last_updated) AS nulls, CAST(NULL AS BIGINT) AS empty_or_null,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM shoppers)
SELECT column_name, total_rows, non_null, nulls,
       CASE WHEN total_rows = 0 THEN 0.0
            ELSE CAST(round(CAST(nulls AS DECIMAL(38,10)) * 100 / total_rows, 2) AS DOUBLE) END AS null_pct,
       CASE WHEN total_rows = 0 THEN 0.0
            ELSE CAST(100 - round(CAST(nulls AS DECIMAL(38,10)) * 100 / total_rows, 2) AS DOUBLE) END AS non_null_pct,
       empty_or_null, min_value, max_value
FROM p
"""


def shopper_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-column completeness profile of the shopper master, from one pass over the table."""
    return profile(_shoppers(spark, base), SHOPPER_COLUMNS)


SHOPPER_SEGMENT_MIGRATION_SQL = _LATEST_SQL.format(filter="") + """
SELECT s.segment AS old_segment, l.segment AS new_segment, count(*) AS shoppers
FROM l JOIN shoppers s ON l.customer_id = s.customer_id
WHERE l.operation <> 'D' AND s.segment IS DISTINCT FROM l.segment
GROUP BY 1, 2
"""


def shopper_segment_migration(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers moving between market segments when the change batch is applied.

    One row per (old, new) segment pair with the number of existing shoppers whose
    winning change is an upsert carrying a different segment (NULL counts as a
    segment of its own). Both sides hold one row per shopper, so the join is even.
    """
    latest = latest_changes(_changes(spark, base)).where(F.col("operation") != "D")
    current = _shoppers(spark, base).select("customer_id", F.col("segment").alias("old_segment"))
    moved = latest.join(current, KEY).where(~F.col("old_segment").eqNullSafe(F.col("segment")))
    return moved.groupBy("old_segment", F.col("segment").alias("new_segment")) \
        .agg(F.count(F.lit(1)).alias("shoppers"))


SHOPPER_EMAIL_DUPLICATES_SQL = """
SELECT lower(trim(email)) AS normalized_email, count(*) AS shoppers, count(DISTINCT email) AS spellings,
       min(customer_id) AS first_customer_id
FROM shoppers WHERE email IS NOT NULL AND trim(email) <> ''
GROUP BY 1 HAVING count(*) > 1
"""


def shopper_email_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Emails shared by several shoppers once trimmed and lower-cased: a duplicate-account check.

    One row per normalized email held by more than one shopper, with how many
    shoppers and raw spellings share it and the smallest customer id among them.
    """
    email = F.lower(F.trim(F.col("email")))
    shoppers = _shoppers(spark, base).where(F.col("email").isNotNull() & (F.trim(F.col("email")) != ""))
    return shoppers.groupBy(email.alias("normalized_email")).agg(
        F.count(F.lit(1)).alias("shoppers"), F.count_distinct("email").alias("spellings"),
        F.min("customer_id").alias("first_customer_id"),
    ).where(F.col("shoppers") > 1)


SHOPPER_HISTORY_REPLAY_SQL = """
WITH c AS (SELECT customer_id, try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS since, operation = 'D' AS gone,
                  customer_name, email, city, country, segment FROM shopper_cdc),
w AS (SELECT c.* FROM c LEFT JOIN shoppers s ON c.customer_id = s.customer_id
      WHERE c.since IS NOT NULL AND (s.customer_id IS NULL OR c.since > s.last_updated)
      QUALIFY row_number() OVER (PARTITION BY c.customer_id, c.since ORDER BY c.gone, c.email DESC NULLS LAST, c.customer_name DESC NULLS LAST,
                                 c.city DESC NULLS LAST, c.country DESC NULLS LAST, c.segment DESC NULLS LAST) = 1),
a AS (SELECT * FROM w UNION ALL SELECT customer_id, last_updated, false, customer_name, email, city, country, segment FROM shoppers),
r AS (SELECT *, CASE WHEN NOT gone THEN CAST(row(customer_name, email, city, country, segment) AS VARCHAR) END AS told FROM a),
p AS (SELECT *, lag(told) OVER (PARTITION BY customer_id ORDER BY since) AS told_before FROM r),
e AS (SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since) AS valid_to FROM p WHERE told IS DISTINCT FROM told_before)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY since) AS version, customer_name, email, city, country, segment,
       since AS valid_from, valid_to FROM e WHERE NOT gone
"""


def shopper_history_replay(spark: SparkSession, base: str) -> DataFrame:
    """All versions of every shopper, from the master and each later change, deletes included."""
    start = _shoppers(spark, base).select("customer_id", *PAYLOAD, F.col("last_updated").alias("change_time"), F.lit(False).alias("gone"))
    since = start.select("customer_id", F.col("change_time").alias("since"))
    later = join_keyed(_changes(spark, base), since, "customer_id", "left", materialize=False).where(
        F.col("since").isNull() | (F.col("change_time") > F.col("since")))
    gone = F.col("operation") == "D"
    changes = latest_per_key(later.withColumn("gone", gone), ["customer_id", "change_time"], [~F.col("gone"), *map(F.col, TIE_ORDER)],
                             ["gone", *PAYLOAD])
    return replay(start.unionByName(changes), "customer_id", "change_time", PAYLOAD, "gone")
