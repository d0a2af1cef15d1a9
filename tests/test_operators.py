"""Operators on small hand-built inputs: NULL keys, ties, duplicates, hot keys, empty tables."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.functions.columns import iso_utc_timestamp, safe_divide, strict_iso_date
from tablekit.functions.json_fields import json_field, json_object
from tablekit.operators.aggregates import conditional_sums, nth_largest, token_counts
from tablekit.operators.joins import join_keyed, salted_join
from tablekit.operators.merge import apply_changes, latest_per_key, upsert
from tablekit.operators.ranking import best_per_group, first_position, rank_within, running_total_within
from tablekit.operators.scd import integrity_breaks, scd2
from tablekit.operators.star import date_dimension
from tablekit.operators.subqueries import where_not_in


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(7)
    # Made-up rows: key 1 is hot, some keys are NULL or missing on the right, and rows repeat.
    big = spark.createDataFrame([(rng.choice([1] * 8 + [2, 3, None, 9]), rng.randint(0, 3)) for _ in range(400)],
                                "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, name string")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        assert _bag(salted_join(big, small, "k", [1, 2], buckets=5, how=how)) == _bag(big.join(small, "k", how))
        assert _bag(salted_join(big, small, "k", [1, 2], buckets=[7, 2], how=how)) == _bag(big.join(small, "k", how))


def test_salted_join_with_unhashable_columns(spark):
    big = spark.createDataFrame([(1, {"a": i}) for i in range(50)] + [(2, {"b": 1})], "k int, m map<string,int>")
    small = spark.createDataFrame([(1, "x"), (2, "y")], "k int, name string")
    got = salted_join(big, small, "k", [1], buckets=4).select("k", "name")
    assert _bag(got) == _bag(big.join(small, "k").select("k", "name"))


def test_salt_buckets_track_the_share():
    from tablekit.operators.joins import salt_buckets

    assert salt_buckets(rows=333, total=1000, partitions=1000) == 333
    assert salt_buckets(rows=30, total=1000, partitions=10) == 2
    assert salt_buckets(rows=10 ** 12, total=3 * 10 ** 12, partitions=10 ** 6) == 4096


def test_join_keyed_falls_back_to_salting(spark):
    big = spark.createDataFrame([(i % 3 if i % 2 else 0, i) for i in range(300)], "k int, v int")
    keyed = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    plain = _bag(big.join(keyed, "k"))
    assert _bag(join_keyed(big, keyed, "k", count_col="n", max_broadcast_rows=1)) == plain
    assert _bag(join_keyed(big, keyed, "k", max_broadcast_rows=1)) == plain
    assert _bag(join_keyed(big, keyed, "k")) == plain


def test_not_in_follows_three_valued_logic(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    with_null = spark.createDataFrame([(1,), (None,)], "y int")
    without_null = spark.createDataFrame([(1,)], "y int")
    empty = spark.createDataFrame([], "y int")
    assert where_not_in(left, "x", with_null, "y").count() == 0
    assert [r.x for r in where_not_in(left, "x", without_null, "y").collect()] == [2]
    assert where_not_in(left, "x", empty, "y").count() == 3


def _random_staff(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([100.0, 200.0, 200.0, 300.0, None]))
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, g int, v double")


def test_rank_within_matches_windows(spark):
    df = _random_staff(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = (df.where("g IS NOT NULL AND v IS NOT NULL")
            .select("id", "g", "v", F.row_number().over(w.orderBy(F.col("v").desc(), "id")).alias("row_num"),
                    F.rank().over(w).alias("rnk"), F.dense_rank().over(w).alias("dense_rnk")))
    got = rank_within(df, ["g"], "v", "id").select("id", "g", "v", "row_num", "rnk", "dense_rnk")
    assert _bag(got) == _bag(want)


def test_position_in_group_with_small_buckets(spark):
    from tablekit.operators.ranking import position_in_group

    df = _random_staff(spark, n=500).where("g IS NOT NULL")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("id")).alias("p"))
    got = position_in_group(df, ["g"], "id", "p", bucket_width=7).select("id", "p")
    assert _bag(got) == _bag(want)
    by_text = df.withColumn("sid", F.format_string("%05d", "id"))
    got_text = position_in_group(by_text, ["g"], "sid", "p").select("id", "p")
    assert _bag(got_text) == _bag(want)


def test_running_total_matches_rows_frame(spark):
    df = _random_staff(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.where("g IS NOT NULL AND v IS NOT NULL").select("id", F.sum("v").over(w).alias("t"))
    got = running_total_within(df, ["g"], "v", "id").select("id", F.col("running_total").alias("t"))
    assert _bag(got) == _bag(want)


def test_first_position_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), rng.randint(0, 20), i, rng.choice(["view", "buy"])) for i in range(200)]
    df = spark.createDataFrame(rows, "u string, t int, seq int, kind string")
    want = {}
    for u in "abc":
        ordered = sorted((r for r in rows if r[0] == u), key=lambda r: (r[1], r[2]))
        want[u] = next((i for i, r in enumerate(ordered) if r[3] == "buy"), -1)
    got = {r.u: r.pos for r in first_position(df, "u", ["t", "seq"], F.col("kind") == "buy", "pos").collect()}
    assert got == want


def test_best_per_group_picks_one_row(spark):
    df = spark.createDataFrame([(1, 5.0, "b"), (1, 5.0, "a"), (1, 4.0, "c"), (2, 1.0, "z")], "k int, s double, o string")
    got = {r.k: r.o for r in best_per_group(df, ["k"], [-F.col("s"), F.col("o")], ["o"]).collect()}
    assert got == {1: "a", 2: "z"}


def test_latest_per_key_puts_null_lowest(spark):
    df = spark.createDataFrame([(1, 5, None), (1, 5, "x"), (2, 3, "y"), (2, 4, None)], "k int, t int, p string")
    got = {r.k: (r.t, r.p) for r in latest_per_key(df, ["k"], [F.col("t"), F.col("p")], ["t", "p"]).collect()}
    assert got == {1: (5, "x"), 2: (4, None)}


def test_upsert_and_apply_changes_are_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    changes = spark.createDataFrame([(2, None, "U"), (3, None, "D"), (4, "d", "I"), (9, None, "D")],
                                    "k int, v string, operation string")
    once = apply_changes(target, changes, ["k"])
    twice = apply_changes(once, changes, ["k"])
    assert _bag(once) == _bag(twice) == Counter({(1, "a"): 1, (2, None): 1, (4, "d"): 1})
    source = changes.where("operation <> 'D'").select("k", "v")
    assert _bag(upsert(upsert(target, source, ["k"]), source, ["k"])) == _bag(upsert(target, source, ["k"]))


def test_scd2_closes_opens_and_is_idempotent(spark):
    dim = spark.createDataFrame(
        [(1, "a", date(2024, 1, 1), None, True, 1), (2, None, date(2024, 1, 1), None, True, 1),
         (3, "c", date(2023, 1, 1), date(2024, 1, 1), False, 1), (3, "c2", date(2024, 1, 1), None, True, 2)],
        "k int, city string, start_date date, end_date date, is_current boolean, version int")
    source = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c3"), (4, "d")], "k int, city string")
    as_of = date(2024, 4, 8)
    once = scd2(dim, source, ["k"], ["city"], as_of)
    rows = {(r.k, r.version): (r.city, r.end_date, r.is_current) for r in once.collect()}
    assert rows[(1, 1)] == ("a", None, True)
    assert rows[(2, 1)] == (None, as_of, False) and rows[(2, 2)] == ("b", None, True)
    assert rows[(3, 2)] == ("c2", as_of, False) and rows[(3, 3)] == ("c3", None, True)
    assert rows[(4, 1)] == ("d", None, True)
    assert integrity_breaks(once, ["k"]).count() == 0
    assert _bag(scd2(once, source, ["k"], ["city"], as_of)) == _bag(once)


def test_strict_json_fields(spark):
    # Made-up message bodies covering wrong types, truncation and non-objects.
    texts = ['{"u": "x", "n": 3, "d": 1.5}', '{"u": 7, "n": "3", "d": "1.5"}', '{"u": "x"', "[1]",
             '{"u": null, "n": 3.0, "d": 2}', "plain text", '{"n": 99999999999}']
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(json_object(F.col("s")).alias("o"))
    got = [tuple(r) for r in df.select(json_field(F.col("o"), "u", "string"), json_field(F.col("o"), "n", "int"),
                                       json_field(F.col("o"), "d", "double")).collect()]
    assert got == [("x", 3, 1.5), (None, None, None), (None, None, None), (None, None, None),
                   (None, None, 2.0), (None, None, None), (None, None, None)]


def test_iso_timestamps_and_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2024-03-01T10:00:00Z", "2024-03-01 10:00:00", "2024-03-01T10:00:00.123456789+00:00",
                 "2024-02-30T10:00:00Z", "2024-03-01T10:00:00+05:00", "yesterday", ""]
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        got = [r[0] for r in df.select(F.unix_micros(iso_utc_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1709287200000000  # 2024-03-01T10:00:00Z in microseconds
    assert got == [base, base, base + 123456, None, None, None, None]
    dates = spark.createDataFrame([(" 2024-02-29 ",), ("2023-02-29",), ("01/02/2024",), (None,)], "s string")
    assert [r[0] for r in dates.select(strict_iso_date("s")).collect()] == [date(2024, 2, 29), None, None, None]


def test_small_functions(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [None, None, 1.5]
    # Made-up product names with a non-breaking space and repeated words.
    names = spark.createDataFrame([("Pro  pro X - Y",), (None,)], "name string")
    assert {r.token: r.occurrences for r in token_counts(names, "name").collect()} == \
        {"pro": 2, "x": 1, "-": 1, "y": 1}
    sales = spark.createDataFrame([(1, "A", 2), (1, "B", 3), (2, "A", 1)], "k int, s string, q int")
    grid = {r.k: (r.a, r.c) for r in conditional_sums(sales, ["k"], "s", {"a": "A", "c": "C"}, "q").collect()}
    assert grid == {1: (2, 0), 2: (1, 0)}
    values = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "v double")
    assert nth_largest(values, "v", 3).count() == 0
    assert [r.v for r in nth_largest(values, "v", 2).collect()] == [1.0]
    days = spark.createDataFrame([(date(2023, 1, 1),), (date(2024, 12, 30),)], "d date")
    got = {r.full_date: (r.week, r.day_of_week, r.month_name, r.date_id) for r in date_dimension(days, "d").collect()}
    assert got[date(2023, 1, 1)] == (52, "Sunday", "January", 20230101)
    assert got[date(2024, 12, 30)] == (1, "Monday", "December", 20241230)


def test_cdc_batch_equals_its_ordered_parts(spark):
    import os

    from conftest import data_dir
    from tablekit.plans.shoppers import KEY, SHOPPER_COLUMNS, _as_rows, latest_changes
    from tablekit.functions.columns import utc_text_timestamp

    base = data_dir("sf0.01")
    shoppers = spark.read.parquet(os.path.join(base, "shoppers.parquet"))
    changes = spark.read.parquet(os.path.join(base, "shopper_cdc.parquet")) \
        .withColumn("change_time", utc_text_timestamp("last_updated"))
    cut = changes.agg(F.percentile_approx("change_time", 0.5)).first()[0]
    early, late = changes.where(F.col("change_time") <= F.lit(cut)), changes.where(F.col("change_time") > F.lit(cut))
    assert early.count() and late.count()

    def apply(target, batch):
        return apply_changes(target, _as_rows(latest_changes(batch)), KEY).select(*SHOPPER_COLUMNS)

    at_once = apply(shoppers, changes)
    in_parts = apply(apply(shoppers, early), late)
    assert _bag(in_parts) == _bag(at_once)


def test_ranking_on_random_groups(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tablekit.operators.ranking import position_in_group

    rows = st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.sampled_from([5.0, 5.0, 7.0, None])),
                    min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(rows)
    def check(data):
        df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(data)], "id long, g int, v double")
        w = Window.partitionBy("g").orderBy(F.col("v").desc())
        want = (df.where("g IS NOT NULL AND v IS NOT NULL")
                .select("id", F.row_number().over(w.orderBy(F.col("v").desc(), "id")).alias("row_num"),
                        F.rank().over(w).alias("rnk"), F.dense_rank().over(w).alias("dense_rnk")))
        got = rank_within(df, ["g"], "v", "id").select("id", "row_num", "rnk", "dense_rnk")
        assert _bag(got) == _bag(want)
        pos = position_in_group(df.where("g IS NOT NULL"), ["g"], "id", "p", bucket_width=3).select("id", "p")
        assert _bag(pos) == _bag(df.where("g IS NOT NULL").select(
            "id", F.row_number().over(Window.partitionBy("g").orderBy("id")).alias("p")))

    check()


def test_integrity_breaks_cases(spark):
    d = date
    rows = [
        (1, d(2024, 1, 1), d(2024, 2, 1), False, 1), (1, d(2024, 2, 1), None, True, 2),          # clean
        (2, d(2024, 1, 1), d(2024, 1, 15), False, 1), (2, d(2024, 2, 1), None, True, 2),         # gap
        (3, d(2024, 1, 1), None, True, 1), (3, d(2024, 2, 1), None, True, 2),                    # open, not last
        (4, d(2024, 1, 1), d(2024, 3, 1), False, 1), (4, d(2024, 2, 1), d(2024, 4, 1), False, 2),  # overlap
        (5, d(2024, 1, 1), d(2024, 1, 1), False, 1),                                             # no current row
    ]
    dim = spark.createDataFrame(rows, "k int, start_date date, end_date date, is_current boolean, version int")
    got = {r.k: (r.current_rows, r.breaks) for r in integrity_breaks(dim, ["k"]).collect()}
    assert got == {2: (1, 1), 3: (2, 1), 4: (0, 1), 5: (0, 0)}


def test_range_numbering_path_gives_the_same_answers(spark, monkeypatch):
    from tablekit.operators import ranking

    monkeypatch.setattr(ranking, "WINDOW_GROUP_ROWS", 0)
    test_integrity_breaks_cases(spark)
    test_rank_within_matches_windows(spark)
    test_running_total_matches_rows_frame(spark)


def test_only_one_whole_json_object_counts(spark):
    # Deliberately corrupted records, made up for the test.
    good = ['{"id":1}', ' {"id":1}\r', '{"id":1,"x":[{}]}']
    bad = ['{"id":1} {"id":2}', '{"id":1},{"id":2}', '{"id":1}]{}', '{"id":1} x {}', '[{"id":1}]', '{"id":1', "{}}", None, '{"id":1},"~end~"],{}']
    df = spark.createDataFrame([(x,) for x in good + bad], "line string")
    got = [r[0] for r in df.select(json_field(json_object(F.col("line")), "id", "int")).collect()]
    assert got == [1] * len(good) + [None] * len(bad)


def test_times_and_dates_as_text(spark):
    rows = spark.createDataFrame([("2024-03-01 10:10:60", "\t2024-03-01\n"), ("2024-03-01T10:10:59.1234567890123Z", "2024-02-30")],
                                 "t string, d string").select(
        F.unix_micros(iso_utc_timestamp("t")) % 60_000_000, strict_iso_date("d").cast("string")).collect()
    assert [tuple(r) for r in rows] == [(None, "2024-03-01"), (59_123_456, None)]
