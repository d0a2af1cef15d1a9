"""Joins: bounded broadcast lookups, salted joins for hot keys, enrichment and pair joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast by default: a few narrow columns per row, tens of MB.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_bounded(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(lookup)`` when it provably holds at most ``max_rows`` rows, else ``lookup``.

    The bound is checked with a count that stops after ``max_rows + 1`` rows, so an
    unexpectedly large side falls back to a shuffle join (which adaptive execution
    may still turn into a broadcast when its real size is small).
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a small lookup without shuffling the large side, when its size allows."""
    return df.join(broadcast_if_bounded(lookup, max_rows), on, how)


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str], list[str]]],
           how: str = "left") -> DataFrame:
    """Attach attributes of several dimensions to every fact row.

    ``dims`` holds (dimension, join key(s), attribute columns). Each dimension is
    reduced to its key and attributes before the join so that only those columns
    travel. Keys must be unique in their dimension, or fact rows multiply.
    """
    out = fact
    for dim, on, cols in dims:
        keys = [on] if isinstance(on, str) else list(on)
        out = out.join(dim.select(*keys, *cols), keys, how)
    return out


def with_parent(df: DataFrame, id_col: str, parent_col: str, cols: dict[str, str]) -> DataFrame:
    """Each row with attributes of the row its ``parent_col`` points at; roots get NULL.

    ``cols`` maps parent columns to output names. Only the direct parent is looked
    up. Ids are unique, so the parent side has one row per key and a parent with a
    large share of the children is salted rather than joined by one task.
    """
    parents = df.select(F.col(id_col).alias(parent_col),
                        *[F.col(c).alias(alias) for c, alias in cols.items()])
    return join_keyed(df, parents, parent_col, "left", materialize=False)


def hot_key_counts(df: DataFrame, keys: str | list[str], min_share: float = 0.02,
                   limit: int = 64) -> tuple[list[tuple], list[int], int]:
    """Non-NULL key values holding at least ``min_share`` of the rows (at most ``limit``).

    One aggregation with map-side combining; only the bounded list of hot values,
    their row counts and the table's row count reach the driver. Values are
    tuples, one item per key column.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    total = df.count()
    non_null = df
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    rows = (non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= F.lit(min_share * total))
            .orderBy(F.col("_n").desc()).limit(limit).collect())
    return [tuple(r[:len(keys)]) for r in rows], [r["_n"] for r in rows], total


def hot_keys(df: DataFrame, keys: str | list[str], min_share: float = 0.02, limit: int = 64) -> list[tuple]:
    """Non-NULL key values holding at least ``min_share`` of the rows (see :func:`hot_key_counts`)."""
    return hot_key_counts(df, keys, min_share, limit)[0]


def salt_buckets(rows: int, total: int, partitions: int, cap: int = 4096) -> int:
    """Buckets for a hot key: enough that each holds about one average shuffle partition."""
    per_partition = max(1, total // max(1, partitions))
    return max(2, min(cap, -(-rows // per_partition)))


def _match(keys: list[str], values: tuple) -> Column:
    match = F.lit(True)
    for k, v in zip(keys, values):
        match = match & (F.col(k) == F.lit(v)) if v is not None else match & F.col(k).isNull()
    return match


def salted_join(big: DataFrame, other: DataFrame, on: str | list[str], hot: Sequence,
                buckets: int | Sequence[int] = 16, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``other`` with the ``hot`` key values spread over several tasks each.

    ``buckets`` is one count for every hot key, or one per hot key (see
    :func:`salt_buckets`). Rows of ``big`` with a hot key get a salt from a hash of
    their own columns (a retried task salts every row the same way again); other
    rows get salt 0 (maps and variants, which cannot be hashed, are left out of the
    hash). Only the hot keys of ``other`` are replicated, once per salt,
    so the result equals the plain join. The large side stays on the left: inner,
    left, left_semi and left_anti joins are supported. ``hot`` holds key values
    (tuples for several keys).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError("salted_join keeps the large side on the left: inner, left, left_semi, left_anti")
    keys = [on] if isinstance(on, str) else list(on)
    hot = [h if isinstance(h, tuple) else (h,) for h in hot]
    per_key = [buckets] * len(hot) if isinstance(buckets, int) else list(buckets)
    count = F.lit(1)
    for values, n in zip(hot, per_key):
        count = F.when(_match(keys, values), F.lit(n)).otherwise(count)
    hashable = [f.name for f in big.schema.fields
                if "map<" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in hashable or keys]), count).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_other = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), count - 1)))
    return salted_big.join(salted_other, [*keys, "_salt"], how).drop("_salt")


def join_keyed(df: DataFrame, keyed: DataFrame, on: str | list[str], how: str = "inner",
               count_col: str | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
               min_share: float = 0.02, materialize: bool = True) -> DataFrame:
    """Join rows to a table holding one row per key (such as per-group aggregates).

    A derived keyed side is computed once and written to the shared checkpoint
    folder, which also cuts its lineage (``materialize=False`` skips this for a
    keyed side that is a plain table scan). When it provably has at most
    ``max_broadcast_rows`` rows it is broadcast, so the large side is not shuffled
    at all and hot keys cost nothing extra. Beyond that bound the join shuffles
    and salts the keys holding at least ``min_share`` of the rows of ``df``, each
    over enough buckets to make its slices about one average shuffle partition.
    Row counts come from ``count_col`` of the keyed side when it has one (no
    extra pass over ``df``).
    """
    from tablekit.session import shared_dir

    keys = [on] if isinstance(on, str) else list(on)
    spark = keyed.sparkSession
    if materialize:
        shared_dir(spark)
        keyed = keyed.checkpoint(eager=True)
    if keyed.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return df.join(F.broadcast(keyed), keys, how)
    if count_col:
        table_rows = keyed.agg(F.sum(count_col)).first()[0] or 0
        top = (keyed.where(F.col(count_col) >= F.lit(min_share * table_rows))
               .orderBy(F.col(count_col).desc()).limit(64).select(*keys, count_col).collect())
        hot, counts = [tuple(r[:len(keys)]) for r in top], [r[count_col] for r in top]
    else:
        hot, counts, table_rows = hot_key_counts(df, keys, min_share)
    if not hot:
        return df.join(keyed, keys, how)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = [salt_buckets(n, table_rows, partitions) for n in counts]
    return salted_join(df, keyed, keys, hot, buckets=buckets, how=how)


def pairs_summing_to(df: DataFrame, id_col: str, value_col: str, target: float,
                     by: Sequence[str] = ()) -> DataFrame:
    """Unordered pairs of distinct rows within ``by`` whose values add up to ``target``.

    An equi-join on ``b.value = target - a.value`` (plus the group keys), so only
    matching pairs are ever formed; ``a.id < b.id`` keeps each pair once.
    """
    by = list(by)
    a = df.where(F.col(value_col).isNotNull()).select(
        *by, F.col(id_col).alias("_a_id"), F.col(value_col).alias("_a_v"),
        (F.lit(target) - F.col(value_col).cast("double")).alias("_need"))
    b = df.where(F.col(value_col).isNotNull()).select(
        *[F.col(c).alias(f"_b_{c}") for c in by], F.col(id_col).alias("_b_id"),
        F.col(value_col).alias("_b_v"))
    cond = [a["_need"] == b["_b_v"].cast("double"), a["_a_id"] < b["_b_id"]]
    cond += [a[c] == b[f"_b_{c}"] for c in by]
    return a.join(b, cond, "inner").select(*by, "_a_id", "_a_v", "_b_id", "_b_v")
