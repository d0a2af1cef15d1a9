"""Reports over the captured application event feed: decoding, counts, streams, skew.

Message values are UTF-8 JSON. Fields are taken only when their JSON type is the
declared one, and a value that is not one complete JSON object decodes to NULLs.
Event time is the ISO ``timestamp`` text read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import utc_date
from tablekit.operators.activity import visits
from tablekit.operators.aggregates import key_share
from tablekit.operators.joins import hot_keys
from tablekit.operators.ranking import best_per_group, first_position
from tablekit.operators.skew import partition_profile
from tablekit.session import fresh_dir
from tablekit.sources.feed import EVENT_FIELDS, decode_events
from tablekit.sources.loads import appended
from tablekit.sources.tables import read_saved, read_table
from tablekit.streaming.events import read_feed_files, run_to_completion, windowed_counts, write_append, write_tables

FEED = "app_event_feed"
# Event types that belong to the checkout funnel.
CHECKOUT_TYPES = ["add_to_cart", "purchase"]
WINDOW = "10 minutes"
WATERMARK = "5 minutes"

# Decoded feed in DuckDB's dialect: strict JSON types, ISO text read as UTC.
_DECODED_CTE = r"""
WITH o AS (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                          THEN decode(value) END AS j FROM app_event_feed),
d AS (SELECT kpartition, koffset, topic, broker_ts, msg_key, value,
        CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
        CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END
          AS event_type,
        CASE WHEN json_type(j, '$.session_id') = 'VARCHAR' THEN json_extract_string(j, '$.session_id') END
          AS session_id,
        CASE WHEN json_type(j, '$.page') = 'VARCHAR' THEN json_extract_string(j, '$.page') END AS page,
        CASE WHEN json_type(j, '$.device') = 'VARCHAR' THEN json_extract_string(j, '$.device') END AS device,
        CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
        CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text
      FROM o),
e AS (SELECT *, CASE WHEN regexp_full_match(ts_text,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|\+00:00)?')
        THEN try_strptime(replace(substr(ts_text, 1, 19), ' ', 'T'), '%Y-%m-%dT%H:%M:%S')
             + to_microseconds(CAST(rpad(regexp_extract(ts_text, '^.{19}\.([0-9]{1,6})', 1), 6, '0') AS BIGINT))
        END AS event_time
      FROM d)
"""


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED)


def _feed_stream(spark: SparkSession, base: str) -> DataFrame:
    """The stored feed as a file stream, whether the table is one file or a folder of them."""
    # A stream takes folders and patterns, but no single file: the pattern names either.
    return read_feed_files(spark, f"{base.rstrip('/')}/{FEED}.parque[t]", read_table(spark, base, FEED).schema)


def _decoded(feed: DataFrame, names: list[str], keep=("kpartition", "koffset"), with_time: bool = True):
    fields = [(n, t) for n, t in EVENT_FIELDS if n in names]
    return decode_events(feed, fields, keep=list(keep), time_field="timestamp" if with_time else None)


EVENT_PAYLOAD_DECODE_SQL = _DECODED_CTE + """
SELECT kpartition, koffset, topic, broker_ts, user_id, event_type, event_time, session_id, page, device, amount
FROM e
"""


def event_payload_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every message with its JSON payload decoded into typed columns beside topic and position."""
    out = decode_events(_feed(spark, base), EVENT_FIELDS, keep=["kpartition", "koffset", "topic", "broker_ts"])
    return out.select("kpartition", "koffset", "topic", "broker_ts", "user_id", "event_type", "event_time",
                      "session_id", "page", "device", "amount")


EVENT_STREAM_DECODE_SQL = _DECODED_CTE + """
SELECT kpartition, koffset, user_id, event_type, event_time AS timestamp FROM e
"""


def event_stream_decode(spark: SparkSession, base: str) -> DataFrame:
    """Subscribe to the feed as a stream, decode user, type and time, append to a table; read it back."""
    stream = decode_events(_feed_stream(spark, base), [("user_id", "string"), ("event_type", "string")],
                           keep=["kpartition", "koffset"], time_alias="timestamp")
    work = fresh_dir(spark, "event-decode")
    run_to_completion(write_append(stream, f"{work}/table", f"{work}/checkpoint"))
    return read_saved(spark, f"{work}/table").select("kpartition", "koffset", "user_id", "event_type",
                                                     "timestamp")


EVENT_WINDOW_COUNTS_STREAM_SQL = _DECODED_CTE + """
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end, event_type, count(*) AS count
FROM e WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE
       <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM e)
"""


def event_window_counts_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Events per type in 10-minute windows, finalised by a 5-minute watermark and appended once.

    The checkpoint records which windows were emitted, so a later call with the same ``work`` folder goes
    on from where the last one stopped without losing or repeating a window.
    """
    events = _decoded(_feed_stream(spark, base), ["event_type"], keep=())
    counts = windowed_counts(events, "event_time", ["event_type"], WINDOW, watermark=WATERMARK)
    work = work or fresh_dir(spark, "event-windows")
    run_to_completion(write_append(counts, f"{work}/table", f"{work}/checkpoint"))
    return read_saved(spark, f"{work}/table").select("window_start", "window_end", "event_type", "count")


EVENT_WINDOW_COUNTS_COMPLETE_SQL = _DECODED_CTE + """
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end, event_type, count(*) AS count
FROM e WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def event_window_counts_complete(spark: SparkSession, base: str) -> DataFrame:
    """Events per type in every 10-minute window, open windows included.

    This is the final state of the complete-mode stream; on a table at rest the
    same aggregation runs as one batch job.
    """
    events = _decoded(_feed(spark, base), ["event_type"], keep=())
    return windowed_counts(events, "event_time", ["event_type"], WINDOW)


EVENT_TYPE_COUNTS_SQL = _DECODED_CTE + """
SELECT event_type, count(*) AS messages FROM e GROUP BY event_type
"""


def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per decoded event type, exactly as sent (NULL is its own row)."""
    types = _decoded(_feed(spark, base), ["event_type"], keep=(), with_time=False)
    return types.groupBy("event_type").agg(F.count(F.lit(1)).alias("messages"))


FIRST_PURCHASE_POSITION_SQL = _DECODED_CTE + """
, p AS (SELECT user_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY event_time, kpartition, koffset)
               - 1 AS pos FROM e WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, CAST(coalesce(min(pos) FILTER (WHERE event_type = 'purchase'), -1) AS INTEGER) AS first_purchase_pos
FROM p GROUP BY user_id
"""


def first_purchase_position(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based position of each user's first purchase in time order, or -1."""
    events = _decoded(_feed(spark, base), ["user_id", "event_type"]).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return first_position(events, "user_id", ["event_time", "kpartition", "koffset"],
                          F.col("event_type") == "purchase", "first_purchase_pos")


CHECKOUT_EVENTS_SQL = _DECODED_CTE + """
SELECT kpartition, koffset, user_id, event_type, event_time, amount FROM e
WHERE event_type IN ('add_to_cart', 'purchase')
"""


def checkout_events(spark: SparkSession, base: str) -> DataFrame:
    """Messages of the checkout types (exact match), redeliveries included."""
    events = _decoded(_feed(spark, base), ["user_id", "event_type", "amount"])
    return events.where(F.col("event_type").isin(*CHECKOUT_TYPES)).select(
        "kpartition", "koffset", "user_id", "event_type", "event_time", "amount")


HOT_USER_SHARE_SQL = _DECODED_CTE + """
SELECT user_id, count(*) AS messages, count(*) / (SELECT count(*) FROM app_event_feed) AS share
FROM e GROUP BY user_id
"""


def hot_user_share(spark: SparkSession, base: str) -> DataFrame:
    """Messages per user (NULL one group) and each user's share of all messages."""
    users = _decoded(_feed(spark, base), ["user_id"], keep=(), with_time=False)
    total = read_table(spark, base, FEED).select(F.count(F.lit(1))).scalar()
    return key_share(users, "user_id", "messages", total=total)


EVENTS_REPARTITION_BY_USER_SQL = _DECODED_CTE + """
SELECT kpartition, koffset, user_id, event_type, event_time FROM e
"""


def events_repartition_by_user(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Decoded events hash-partitioned by user; the rows are unchanged.

    Users holding 2% of the messages or more, and messages without a user, are spread over all
    partitions by a hash of the message position, so no partition receives a
    whole hot user; per-user work on those users merges partial results. Hot
    users are found by counting the raw message keys (the user id bytes), which
    needs no JSON parsing; the choice only decides which users are spread.
    """
    feed = _feed(spark, base)
    events = _decoded(feed, ["user_id", "event_type"])
    keys = read_table(spark, base, FEED).select(F.col("msg_key").cast("string").alias("user_id"))
    hot = [h[0] for h in hot_keys(keys, "user_id", min_share=0.02)]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.when(F.col("user_id").isNull() | F.col("user_id").isin(hot),
                    F.pmod(F.xxhash64("kpartition", "koffset"), F.lit(n))).otherwise(F.lit(0))
    keyed = events.withColumn("_spread", spread)
    return keyed.repartition(n, "user_id", "_spread").select(
        "kpartition", "koffset", "user_id", "event_type", "event_time")


def partition_row_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows and summed amount per partition in which the stored feed is read."""
    events = _decoded(_feed(spark, base), ["amount"], with_time=False)
    return partition_profile(events, "amount")


EVENT_REDELIVERY_DEDUP_SQL = _DECODED_CTE + """
SELECT kpartition, koffset, broker_ts, decode(value) AS value_text FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_key, value ORDER BY broker_ts, kpartition, koffset) AS rn
  FROM app_event_feed) WHERE rn = 1
"""


def event_redelivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct (key, value) message: its earliest arrival, value as text.

    An aggregation of the smallest (arrival, partition, offset) per (key, value):
    redelivered copies are merged map-side before the shuffle. On a live feed,
    :func:`event_feed_load` keeps one of each as a stream.
    """
    feed = _feed(spark, base)
    first = best_per_group(feed, ["msg_key", "value"],
                           [F.col("broker_ts"), F.col("kpartition"), F.col("koffset")],
                           ["kpartition", "koffset", "broker_ts"])
    return first.select("kpartition", "koffset", "broker_ts", F.col("value").cast("string").alias("value_text"))


EVENT_USER_DAILY_ACTIVITY_SQL = _DECODED_CTE + """
SELECT user_id, CAST(event_time AS DATE) AS event_day, count(*) AS events FROM e
WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""


def event_user_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Events per user per UTC day of event time."""
    events = _decoded(_feed(spark, base), ["user_id"], keep=()).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return events.groupBy("user_id", utc_date("event_time").alias("event_day")) \
        .agg(F.count(F.lit(1)).alias("events"))


# Event types that mark the steps of the checkout funnel, in order.
FUNNEL_STEPS = {"viewed": "view", "added_to_cart": "add_to_cart", "purchased": "purchase"}


CHECKOUT_FUNNEL_BY_DEVICE_SQL = _DECODED_CTE + """
, s AS (SELECT device, CAST(event_time AS DATE) AS event_day, session_id,
               max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS viewed,
               max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS added_to_cart,
               max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
        FROM e WHERE session_id IS NOT NULL AND device IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT device, event_day, count(*) AS sessions, CAST(sum(viewed) AS BIGINT) AS viewed,
       CAST(sum(added_to_cart) AS BIGINT) AS added_to_cart, CAST(sum(purchased) AS BIGINT) AS purchased,
       CASE WHEN sum(viewed) > 0 THEN sum(added_to_cart) / sum(viewed) END AS view_to_cart,
       CASE WHEN sum(added_to_cart) > 0 THEN sum(purchased) / sum(added_to_cart) END AS cart_to_purchase
FROM s GROUP BY 1, 2
"""


def checkout_funnel_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per device and UTC day that viewed, added to cart and purchased, with conversions.

    Event types match exactly. Each session is first reduced to one row with a
    flag per step (an aggregation by device, day and session, combined map-side),
    then the flags are summed per device and day. Sessions are counted on every
    day they have events; messages without session, device or event time are left out.
    """
    events = _decoded(_feed(spark, base), ["event_type", "session_id", "device"], keep=()).where(
        F.col("session_id").isNotNull() & F.col("device").isNotNull() & F.col("event_time").isNotNull())
    flags = [F.max((F.col("event_type") == step).cast("int")).alias(name) for name, step in FUNNEL_STEPS.items()]
    sessions = events.groupBy("device", utc_date("event_time").alias("event_day"), "session_id").agg(*flags)
    per_day = sessions.groupBy("device", "event_day").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(name).alias(name) for name in FUNNEL_STEPS])
    return per_day.select(
        "*", F.try_divide(F.col("added_to_cart"), F.col("viewed")).alias("view_to_cart"),
        F.try_divide(F.col("purchased"), F.col("added_to_cart")).alias("cart_to_purchase"))


LATE_EVENT_SHARE_SQL = _DECODED_CTE + """
SELECT topic, date_trunc('hour', broker_ts) AS arrival_hour, count(*) AS messages,
       count(*) FILTER (WHERE broker_ts - event_time > INTERVAL 5 MINUTE) AS late_messages,
       count(*) FILTER (WHERE broker_ts - event_time > INTERVAL 5 MINUTE) / count(*) AS late_share
FROM e GROUP BY 1, 2
"""


def late_event_share(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and hour of arrival: messages, and those arriving more than 5 minutes after
    their event time, which a stream with a 5-minute watermark may drop."""
    events = _decoded(_feed(spark, base), [], keep=("topic", "broker_ts"))
    lag_micros = F.unix_micros("broker_ts") - F.unix_micros("event_time")
    late = F.coalesce(lag_micros > F.lit(5 * 60 * 1_000_000), F.lit(False))
    hour_micros = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("broker_ts") / hour_micros).cast("long") * hour_micros)
    return events.groupBy("topic", hour.alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages"),
    ).withColumn("late_share", F.col("late_messages") / F.col("messages"))


USER_VISITS_SQL = _DECODED_CTE + """
, g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS apart
        FROM e WHERE user_id IS NOT NULL AND event_time IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
v AS (SELECT *, sum(apart) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM g)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM v GROUP BY user_id, visit
"""


def user_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits of every user, which end after 30 minutes without an event, with their events and purchases."""
    purchase = F.coalesce((F.col("event_type") == "purchase").cast("int"), F.lit(0))
    return visits(_decoded(_feed(spark, base), ["user_id", "event_type"], keep=()), "user_id", "event_time", 30,
                  events=F.lit(1), purchases=purchase)


EVENT_FEED_LOAD_SQL = _DECODED_CTE + """
SELECT user_id, event_type, event_time, session_id, page, device, amount FROM (
  SELECT DISTINCT msg_key, value, user_id, event_type, event_time, session_id, page, device, amount FROM e
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL)
"""


def event_feed_load(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream the feed into a table of events, each once however often it was delivered.

    Messages without a user, type or valid time are set aside raw in the table ``quarantine``. Both tables lie
    in ``work``, a new folder if not given; a later call with the same folder loads what is new. Deliveries of one
    event have the same key and value. Spark's deduplication state keeps a digest of each event for good, as
    a copy may arrive at any time later: run large feeds with the RocksDB state store.
    """
    work = work or fresh_dir(spark, "event-load")
    events = decode_events(_feed_stream(spark, base), keep=["kpartition", "koffset", "msg_key", "value"])
    usable = F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_time").isNotNull()
    key_length = F.coalesce(F.length("msg_key").cast("string"), F.lit("none"))
    content = F.concat(key_length.cast("binary"), F.lit(b":"), F.coalesce("msg_key", F.lit(b"")), F.col("value"))
    place = F.concat_ws(":", F.lit("message"), "kpartition", "koffset")
    once = events.withColumn("usable", usable).withColumn("delivery", F.when(usable, F.sha2(content, 256)).otherwise(place)) \
        .dropDuplicates(["delivery"])

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {"events": batch.where("usable").select("user_id", "event_type", "event_time", "session_id", "page", "device", "amount"),
                "quarantine": batch.where("NOT usable").select("kpartition", "koffset", "msg_key", "value")}

    run_to_completion(write_tables(once, work, split))
    return appended(spark, work, "events")
