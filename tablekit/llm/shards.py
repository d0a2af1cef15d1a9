"""Documents dealt into shards of equal row counts that keep equal texts together.

Documents with equal texts are linked. Large groups of them are placed first, each in a shard
that holds it whole; only one that fits into no shard is split. The others follow by balanced label
propagation: a group moves as one, step by step, to the shard where most of it already lies, as
far as that shard has room. Documents without links fill up the shards at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.graph import saved

# Rows numbered by one task at a time.
BUCKET_ROWS = 20_000
# Groups of at least this part of a shard are placed one by one.
LARGE_PART = 1 / 50


def _numbered(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with ``place``: a gapless number from 0 in each shard, linked documents first.

    Rows are numbered inside small random buckets, whose sizes then give each bucket's start.
    """
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(total // BUCKET_ROWS + 1)))
    cell = ["shard", "alone", "bucket"]
    starts = bucketed.groupBy(*cell).count().withColumn(
        "start", F.sum("count").over(Window.partitionBy("shard").orderBy("alone", "bucket")) - F.col("count"))
    inside = F.row_number().over(Window.partitionBy(*cell).orderBy("row")) - 1
    return (bucketed.withColumn("inside", inside).join(starts.drop("count"), cell)
            .withColumn("place", F.col("start") + F.col("inside")).drop("bucket", "start", "inside"))


def _by_shard(values: dict[int, float], shard: str) -> Column:
    return F.element_at(F.array(*[F.lit(float(values.get(s, 0))) for s in range(max(values) + 1)]), F.col(shard) + 1)


def _large_groups(groups: list[tuple[int, int]], rooms: list[int]) -> list[tuple[int, float, float, int]]:
    """(grp, low, high, shard): which part of the rows of each of ``groups`` (grp, members) goes where; ``rooms`` shrink.

    The largest come first, each to where it leaves least room. One that fits nowhere fills the emptiest shards.
    """
    parts = []
    for grp, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        done = 0
        while done < members:
            fits = [s for s, room in enumerate(rooms) if room >= members - done]
            to = min(fits, key=rooms.__getitem__) if fits else max(range(len(rooms)), key=rooms.__getitem__)
            n = min(members - done, rooms[to])
            parts.append((grp, done / members, (done + n) / members, to))
            rooms[to] -= n
            done += n
    return parts


def _propagated(cells: DataFrame, rooms: list[int], rounds: int) -> DataFrame:
    """``cells`` (grp, home, shard, n) after moving towards each group's main shard."""
    for step in range(rounds):
        main = (cells.groupBy("grp", "shard").agg(F.sum("n").alias("n"))
                .groupBy("grp").agg(F.max(F.struct("n", F.xxhash64("grp", "shard"), "shard"))["shard"].alias("main")))
        aimed = saved(cells.join(main, "grp"), "moves")
        moving = F.when(F.col("shard") != F.col("main"), F.col("n")).otherwise(0)
        load = {r[0]: r[1] for r in aimed.groupBy("shard").agg(F.sum("n")).collect()}  # one row a shard
        leave = {r[0]: r[1] for r in aimed.groupBy("shard").agg(F.sum(moving)).collect()}
        enter = {r[0]: r[1] for r in aimed.groupBy("main").agg(F.sum(moving)).collect()}
        if not sum(enter.values()):
            break
        share = {s: min(1.0, max(0.0, room - load.get(s, 0) + leave.get(s, 0) / 2) / max(1, enter.get(s, 0)))
                 for s, room in enumerate(rooms)}
        chance = F.pmod(F.xxhash64("grp", F.lit(step)), F.lit(1_000_003)) / 1_000_003
        cells = aimed.withColumn("shard", F.when(chance < _by_shard(share, "main"), F.col("main"))
                                 .otherwise(F.col("shard"))).drop("main")
    return cells


def balanced_shards(documents: DataFrame, shards: int = 24, rounds: int = 8) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its shard, its slot there and digests of its text.

    Columns: doc_id; size, the UTF-8 bytes of the text plus 8; text_crc32 (unsigned); law,
    always "rows": row counts of shards are at most one apart; shard, from 0; slot, gapless
    from 0 in each shard; grown_shard, always missing, as another number of shards deals anew.
    A missing text counts as empty. Rows that repeat are dealt as rows of their own, and a
    missing doc_id stays missing. Other columns are ignored.

    A group of equal texts is split only if no shard has room for it, into as few parts as fit.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("grp")), "texts")
    total = rows.count()
    want = {s: total // shards + (s < total % shards) for s in range(shards)}
    groups = saved(rows.groupBy("grp").agg(F.count("*").alias("members")).where("members > 1"), "groups")
    rooms = list(want.values())
    # At most shards / LARGE_PART groups are so large.
    large = _large_groups([tuple(r) for r in groups.where(F.col("members") >= total / shards * LARGE_PART).collect()], rooms)
    parts = rows.sparkSession.createDataFrame(large, "grp long, low double, high double, to int")

    def drawn(name: str) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(name)), F.lit(1 << 40)) / float(1 << 40)

    # All others begin where room is left, in proportion to it.
    home = sum(((drawn("home") >= sum(rooms[: s + 1]) / max(1, sum(rooms))).cast("int") for s in range(shards - 1)), F.lit(0))
    linked = rows.withColumns({"home": home, "drawn": drawn("part")}).join(groups, "grp", "left")
    here = (F.col("grp") == F.col("of")) & (F.col("drawn") >= F.col("low")) & (F.col("drawn") < F.col("high"))
    linked = saved(linked.join(F.broadcast(parts.withColumnRenamed("grp", "of")), here, "left").select(
        "grp", "row", "doc_id", "size", "text_crc32", "home", "to", F.col("members").isNull().alias("alone")), "linked")

    cells = linked.where("NOT alone AND to IS NULL").groupBy("grp", "home").agg(F.count("*").alias("n"))
    moved = _propagated(cells.withColumn("shard", F.col("home")), rooms, rounds)
    dealt = linked.join(moved.select("grp", "home", "shard"), ["grp", "home"], "left").select(
        "row", "doc_id", "size", "text_crc32", "alone", F.coalesce("to", "shard", "home").alias("shard"))
    placed = saved(_numbered(dealt, total), "placed")

    # What a shard holds beyond its exact number of rows fills the shards that lack some.
    have = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}  # one row a shard
    over, lack, gaps = {}, 0, []
    for s in range(shards):
        over[s] = sum(max(0, have.get(t, 0) - want[t]) for t in range(s)) - want[s]
        if want[s] > have.get(s, 0):
            gaps.append((lack, s, have.get(s, 0) - lack))
            lack += want[s] - have.get(s, 0)
    extra = F.col("place") >= _by_shard(want, "shard")
    spare = (F.col("place") + _by_shard(over, "shard")).cast("long")
    to, slot = F.col("shard"), F.col("place")
    for start, s, shift in gaps:
        to = F.when(extra & (spare >= start), F.lit(s)).otherwise(to)
        slot = F.when(extra & (spare >= start), spare + shift).otherwise(slot)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), to.cast("int").alias("shard"),
                         slot.cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
