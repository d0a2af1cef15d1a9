"""Type 2 slowly changing dimensions: versioned history with validity dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import join_keyed

# Sort slots per start day when a day and a version are packed into one number.
DAY_SLOTS = 1 << 32


def _differs(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def scd2(dim: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str], as_of,
         start: str = "start_date", end: str = "end_date", current: str = "is_current",
         version: str | None = "version") -> DataFrame:
    """Next type 2 history after a source batch holding one row per key.

    A source key whose current row differs in a tracked column (NULL-safe) has
    that row closed on ``as_of`` and a new current row opened from ``as_of`` with
    the next version number; a key with no current row just opens one. Unchanged
    keys and keys absent from the source are untouched. The whole dimension comes
    out of one plan, so no key is ever left without a current row, and applying
    the same batch again changes nothing.
    """
    keys = list(keys)
    as_of_col = F.lit(as_of).cast("date")
    per_key = dim.groupBy(*keys).agg(
        *([F.max(version).alias("_max_version")] if version else []),
        F.max(F.when(F.col(current), F.struct(*[F.col(c) for c in tracked]))).alias("_cur"),
        F.count_if(F.col(current)).alias("_n_current"),
    )
    src = source.select(*keys, *tracked).join(per_key, keys, "left")
    changed = F.coalesce(F.col("_n_current"), F.lit(0)) == 0
    for c in tracked:
        changed = changed | _differs(F.col(f"_cur.{c}"), F.col(c))
    opening = src.where(changed)

    closing_keys = opening.where(F.col("_n_current") > 0).select(*keys, F.lit(True).alias("_close"))
    history = dim.join(closing_keys, keys, "left")
    close = F.coalesce(F.col("_close"), F.lit(False)) & F.col(current)
    closed = history.select(*[
        F.when(close, as_of_col).otherwise(F.col(end)).alias(end) if c == end else
        F.when(close, F.lit(False)).otherwise(F.col(current)).alias(current) if c == current else
        F.col(c)
        for c in dim.columns
    ])

    new_cols = {
        start: as_of_col,
        end: F.lit(None).cast("date"),
        current: F.lit(True),
    }
    if version:
        new_cols[version] = (F.coalesce(F.col("_max_version"), F.lit(0)) + 1).cast("int")
    opened = opening.select(*[
        new_cols[c].alias(c) if c in new_cols else F.col(c) if c in keys or c in tracked
        else F.lit(None).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns
    ])
    return closed.unionByName(opened)


def current_rows(dim: DataFrame, current: str = "is_current") -> DataFrame:
    """Current versions."""
    return dim.where(F.col(current))


def expired_rows(dim: DataFrame, current: str = "is_current") -> DataFrame:
    """Superseded versions."""
    return dim.where(~F.col(current))


def history_of(dim: DataFrame, keys: dict, start: str = "start_date") -> DataFrame:
    """All versions of one key, oldest first."""
    cond = F.lit(True)
    for k, v in keys.items():
        cond = cond & (F.col(k) == F.lit(v))
    return dim.where(cond).orderBy(start)


def integrity_breaks(dim: DataFrame, keys: Sequence[str], start: str = "start_date",
                     end: str = "end_date", current: str = "is_current",
                     version: str = "version") -> DataFrame:
    """Keys whose history breaks the rules: not exactly one current row, or gaps and overlaps.

    Versions are ordered by start date, then version. A break is an open row
    (NULL end) that is not the last, or a row whose end differs from the next
    row's start. Output: keys, current_rows, breaks, for offending keys only.

    Each version gets its position in its key's order from :func:`position_in_group`
    over start day and version packed into one number (a window per key while the
    longest history fits one task, ranges of 32 days beyond that), and meets its
    successor through an equi-join on (key, position + 1), so even a key with a very
    long history is spread over many tasks.
    """
    from tablekit.operators.ranking import position_in_group

    keys = list(keys)
    day = F.unix_date(F.col(start)).cast("long")
    order = day * F.lit(DAY_SLOTS) + (F.col(version).cast("long") + F.lit(DAY_SLOTS // 2))
    rows = dim.select(*keys, start, end, current, order.alias("_order"))
    longest = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    numbered = position_in_group(rows, keys, "_order", "_pos", bucket_width=DAY_SLOTS * 32, largest_group=longest)
    successor = numbered.select(*[F.col(k).alias(f"_next_{k}") for k in keys],
                                (F.col("_pos") - 1).alias("_prev_pos"), F.col(start).alias("_next_start"))
    cond = [numbered["_pos"] == successor["_prev_pos"]]
    cond += [numbered[k] == successor[f"_next_{k}"] for k in keys]
    paired = numbered.join(successor, cond, "left")
    has_next = F.col("_prev_pos").isNotNull()
    brk = has_next & (F.col(end).isNull() | (F.col(end) != F.col("_next_start")))
    per_key = paired.groupBy(*keys).agg(F.count_if(F.col(current)).alias("current_rows"),
                                        F.count_if(brk).alias("breaks"))
    return per_key.where((F.col("current_rows") != 1) | (F.col("breaks") > 0))


def with_version_at(facts: DataFrame, history: DataFrame, key: str, day: str, cols: Sequence[str],
                    start: str = "start_date", end: str = "end_date", version: str = "version") -> DataFrame:
    """Each fact with ``version`` and ``cols`` of the version of its ``key`` that held on its ``day``, else NULLs.

    A version holds from its start up to, but not including, its end (NULL: without end); of several the
    highest counts. Versions are looked up once for each different key and day and then joined to the facts by
    equality, so a key with a large share of the facts is looked up for no more than the days of the calendar.
    """
    asked = facts.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct()
    spans = history.select(key, F.col(start).alias("_from"), F.col(end).alias("_to"), F.struct(version, *cols).alias("_version"))
    held = (F.col(day) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(day) < F.col("_to")))
    found = asked.join(spans, key).where(held).groupBy(key, day).agg(F.max("_version").alias("_version"))
    return join_keyed(facts, found, [key, day], "left").select(*facts.columns, *[F.col(f"_version.{c}").alias(c) for c in (version, *cols)])


def replay(changes: DataFrame, key: str, time: str, payload: Sequence[str], gone: str) -> DataFrame:
    """The versions that ``changes`` make: (key, version, payload, valid_from, valid_to).

    ``changes`` holds at most one row per key and time: the whole payload from then on or, where ``gone`` is
    true, the key's end. A change that differs from the standing payload (NULLs are equal) opens a version,
    and so does one while none stands; the next version or end closes it.

    As every change tells the whole payload, it only has to be compared with the change before it. All
    versions thus come out of one sort per key, of as many rows as the key has different change times.
    """
    order = Window.partitionBy(key).orderBy(time)
    stated = F.when(~F.col(gone), F.struct(*payload))
    steps = changes.withColumn("_new", stated).withColumn("_old", F.lag("_new").over(order))
    turns = steps.where(~F.col("_new").eqNullSafe(F.col("_old")))  # a version opens, or the standing one ends
    ended = turns.withColumn("valid_to", F.lead(time).over(order)).where(F.col("_new").isNotNull())
    return ended.select(key, F.row_number().over(order).alias("version"), *payload, F.col(time).alias("valid_from"), "valid_to")
