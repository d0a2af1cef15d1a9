"""Loads that resume, replace and report, and the operators behind them, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tablekit.operators.activity import visits
from tablekit.operators.hierarchy import rollup
from tablekit.operators.scd import replay, with_version_at
from tablekit.plans import orders, products
from tablekit.sources.loads import appended, latest, loads, publish


def test_last_load_counts_and_repeated_runs_do_not(spark, tmp_path):
    target = str(tmp_path)
    assert publish(spark, target, {"a": spark.range(3), "b": spark.range(0)}, run="one") == {"a": 3, "b": 0}
    assert publish(spark, target, {"a": spark.range(9)}, run="one") == {"a": 3, "b": 0}
    publish(spark, target, {"a": spark.range(5)}, run="two")
    assert latest(spark, target, "a").count() == 5 and appended(spark, target, "a").count() == 8
    assert loads(spark, target).count() == 2


def test_rollup_of_a_long_chain_a_star_and_circles(spark):
    depth = 10_000
    chain = [(i, i - 1 if i else None, 1.0) for i in range(depth)]
    star = [(20_000, 999_999, 5.0)] + [(20_001 + i, 20_000, None if i % 2 else 2.0) for i in range(500)]
    circle = [(40_000, 40_001, 1.0), (40_001, 40_000, 1.0), (40_002, 40_001, 1.0), (40_003, 40_002, 1.0), (50_000, 50_000, 1.0)]
    df = spark.createDataFrame(chain + star + circle, "emp long, boss long, pay double")
    got = {r.emp: tuple(r)[1:] for r in rollup(df, "emp", "boss", "pay").collect()}
    assert len(got) == depth + 506
    assert all(got[i] == (i, 0, depth - 1 - i, float(depth - 1 - i)) for i in range(depth))
    assert got[20_000] == (0, 20_000, 500, 500.0) and got[20_007] == (1, 20_000, 0, 0.0)
    assert all(got[i] == (None,) * 4 for i, _, _ in circle)


def test_replay_equals_applying_changes_one_by_one(spark):
    rnd = random.Random(9)
    changes = [(key, at, rnd.choice("aab") if rnd.random() < 0.7 else None, rnd.random() < 0.3)
               for key in range(200) for at in sorted(rnd.sample(range(50), rnd.randrange(12)))]
    want = {}
    for key, at, value, gone in changes:
        versions = want.setdefault(key, [])
        standing = versions and versions[-1][2] is None
        if standing and (gone or versions[-1][0] != value):
            versions[-1][2] = at
        if not gone and not (standing and versions[-1][0] == value):
            versions.append([value, at, None])
    df = spark.createDataFrame(changes, "key int, at int, value string, gone boolean").repartition(3)
    got = {(r.key, r.version): (r.value, r.valid_from, r.valid_to) for r in replay(df, "key", "at", ["value"], "gone").collect()}
    assert got == {(key, n): tuple(v) for key, versions in want.items() for n, v in enumerate(versions, 1)}


def test_visits_equal_walking_through_the_events(spark):
    rnd = random.Random(7)
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    times = {user: sorted(start + timedelta(seconds=rnd.choice([1, 1800]) * rnd.randrange(1, 3000)) for _ in range(n))
             for user, n in (("often", 3000), ("rarely", 40), ("once", 1))}
    times["edge"] = [start, start + timedelta(minutes=30), start + timedelta(minutes=60, microseconds=-1)]
    want = set()
    for user, events in times.items():
        run = [events[0]]
        for at in events[1:] + [None]:
            if at is None or at - run[-1] >= timedelta(minutes=30):
                want.add((user, run[0].timestamp(), run[-1].timestamp(), len(run)))
                run = []
            run.append(at)
    rows = [(user, at) for user, events in times.items() for at in events] + [(None, start), ("x", None)]
    got = visits(spark.createDataFrame(rows, "user string, at timestamp").repartition(5), "user", "at", n=F.lit(1))
    got = got.select("user", F.unix_micros("visit_start") / 1e6, F.unix_micros("visit_end") / 1e6, "n")
    assert {tuple(r) for r in got.collect()} == want


def test_version_that_held_on_the_day(spark):
    history = spark.createDataFrame([(1, 1, "2024-01-01", "2024-02-01", "a"), (1, 2, "2024-02-01", None, "b"),
                                     (1, 3, "2024-02-10", "2024-02-12", "c"), (None, 1, "2024-01-01", None, "d")],
                                    "k int, version int, start_date string, end_date string, city string")
    history = history.withColumns({c: F.to_date(c) for c in ("start_date", "end_date")})
    days = [(1, "2023-12-31"), (1, "2024-01-31"), (1, "2024-02-01"), (1, "2024-02-11"), (1, "2024-02-12"), (2, "2024-02-01"),
            (None, "2024-02-01"), (1, None)]
    facts = spark.createDataFrame(days * 2, "k int, day string").withColumn("day", F.to_date("day"))
    got = [(r.k, str(r.day), r.city) for r in with_version_at(facts, history, "k", "day", ["city"]).collect()]
    cities = [None, "a", "b", "c", "b", None, None, None]
    assert sorted(got, key=str) == sorted([(k, str(d), c) for (k, d), c in zip(days * 2, cities * 2)], key=str)


def test_categories_that_differ_in_case_get_their_own_columns(spark, tmp_path):
    facts = spark.createDataFrame([(1, "2024-01-05", 2.0), (2, "2024-01-06", 3.0)], "product_id long, order_date string, sales float")
    facts.withColumn("order_date", F.to_date("order_date")).write.parquet(str(tmp_path / "order_facts.parquet"))
    spark.createDataFrame([(1, "Toys"), (2, "toys")], "product_id long, category string").write.parquet(str(tmp_path / "products.parquet"))
    got = orders.monthly_category_pivot_table(spark, str(tmp_path), str(tmp_path / "work")).collect()
    assert {tuple(r) for r in got} == {("2024-01", "Toys", 2.0), ("2024-01", "toys", 3.0)}
