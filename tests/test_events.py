"""Event-feed reports checked against a row-by-row Python reading of the same messages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from plain_readers import decode_value, iso_utc, num_field, str_field
from tablekit.plans import events

FOLDERS = ["sf0.01", "odd"]


def _feed_rows(folder: str) -> list[dict]:
    rows = pq.read_table(os.path.join(data_dir(folder), "app_event_feed.parquet")).to_pylist()
    for r in rows:
        obj = decode_value(r["value"])
        r["user_id"] = str_field(obj, "user_id")
        r["event_type"] = str_field(obj, "event_type")
        r["amount"] = num_field(obj, "amount")
        r["event_time"] = iso_utc(str_field(obj, "timestamp"))
        for f in ("session_id", "page", "device"):
            r[f] = str_field(obj, f)
    return rows


@pytest.fixture(scope="module", params=FOLDERS)
def feed(request):
    return request.param, _feed_rows(request.param)


def _naive(v):
    return v.replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else v


def test_payload_decode_matches_python(spark, feed):
    folder, rows = feed
    got = {(r.kpartition, r.koffset): r.asDict() for r in events.event_payload_decode(spark, data_dir(folder)).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g = got[(r["kpartition"], r["koffset"])]
        for f in ("user_id", "event_type", "session_id", "page", "device", "amount", "event_time"):
            assert _naive(g[f]) == r[f], (f, g, r)


def test_event_type_counts(spark, feed):
    folder, rows = feed
    got = {r.event_type: r.messages for r in events.event_type_counts(spark, data_dir(folder)).collect()}
    assert got == dict(Counter(r["event_type"] for r in rows))
    assert sum(got.values()) == len(rows)


def test_hot_user_share(spark, feed):
    folder, rows = feed
    got = events.hot_user_share(spark, data_dir(folder)).collect()
    assert {r.user_id: r.messages for r in got} == dict(Counter(r["user_id"] for r in rows))
    assert abs(sum(r.share for r in got) - 1.0) < 1e-9


def test_checkout_events(spark, feed):
    folder, rows = feed
    got = sorted((r.kpartition, r.koffset, r.user_id, r.event_type, _naive(r.event_time), r.amount)
                 for r in events.checkout_events(spark, data_dir(folder)).collect())
    want = sorted((r["kpartition"], r["koffset"], r["user_id"], r["event_type"], r["event_time"], r["amount"])
                  for r in rows if r["event_type"] in ("add_to_cart", "purchase"))
    assert got == want


def test_first_purchase_position(spark, feed):
    folder, rows = feed
    per_user = defaultdict(list)
    for r in rows:
        if r["user_id"] is not None and r["event_time"] is not None:
            per_user[r["user_id"]].append(r)
    want = {}
    for user, rs in per_user.items():
        rs.sort(key=lambda r: (r["event_time"], r["kpartition"], r["koffset"]))
        want[user] = next((i for i, r in enumerate(rs) if r["event_type"] == "purchase"), -1)
    got = {r.user_id: r.first_purchase_pos for r in events.first_purchase_position(spark, data_dir(folder)).collect()}
    assert got == want


def test_user_daily_activity(spark, feed):
    folder, rows = feed
    want = Counter((r["user_id"], r["event_time"].date()) for r in rows
                   if r["user_id"] is not None and r["event_time"] is not None)
    got = {(r.user_id, r.event_day): r.events
           for r in events.event_user_daily_activity(spark, data_dir(folder)).collect()}
    assert got == dict(want)


def _window_counts(rows):
    counts = Counter()
    for r in rows:
        t = r["event_time"]
        if t is None:
            continue
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        counts[(start, r["event_type"])] += 1
    return counts


def test_window_counts_complete(spark, feed):
    folder, rows = feed
    got = {(_naive(r.window_start), r.event_type): r["count"]
           for r in events.event_window_counts_complete(spark, data_dir(folder)).collect()}
    assert got == dict(_window_counts(rows))


def test_window_counts_stream_emits_closed_windows_once(spark, feed):
    folder, rows = feed
    watermark = max(r["event_time"] for r in rows if r["event_time"]) - timedelta(minutes=5)
    want = {k: v for k, v in _window_counts(rows).items() if k[0] + timedelta(minutes=10) <= watermark}
    got_rows = events.event_window_counts_stream(spark, data_dir(folder)).collect()
    got = {(_naive(r.window_start), r.event_type): r["count"] for r in got_rows}
    assert len(got) == len(got_rows)
    assert got == want


def test_stream_decode_equals_batch_decode(spark, feed):
    folder, rows = feed
    got = sorted((r.kpartition, r.koffset, r.user_id, r.event_type, _naive(r.timestamp))
                 for r in events.event_stream_decode(spark, data_dir(folder)).collect())
    want = sorted((r["kpartition"], r["koffset"], r["user_id"], r["event_type"], r["event_time"]) for r in rows)
    assert got == want


def test_redelivery_dedup_keeps_first_arrival(spark, feed):
    folder, rows = feed
    first = {}
    for r in rows:
        key = (r["msg_key"], r["value"])
        rank = (r["broker_ts"], r["kpartition"], r["koffset"])
        if key not in first or rank < first[key][0]:
            first[key] = (rank, r)
    want = sorted((r["kpartition"], r["koffset"], r["value"].decode("utf-8")) for _, r in first.values())
    got = sorted((r.kpartition, r.koffset, r.value_text)
                 for r in events.event_redelivery_dedup(spark, data_dir(folder)).collect())
    assert got == want


def test_repartition_keeps_rows(spark, feed):
    folder, rows = feed
    got = Counter((r.kpartition, r.koffset, r.user_id, r.event_type, _naive(r.event_time))
                  for r in events.events_repartition_by_user(spark, data_dir(folder), partitions=5).collect())
    want = Counter((r["kpartition"], r["koffset"], r["user_id"], r["event_type"], r["event_time"]) for r in rows)
    assert got == want


def test_partition_profile_totals(spark, feed):
    folder, rows = feed
    got = events.partition_row_profile(spark, data_dir(folder)).collect()
    assert sum(r.rows for r in got) == len(rows)
    assert abs(sum(r.sum_amount or 0 for r in got) - sum(r["amount"] or 0 for r in rows)) < 1e-6


def test_checkout_funnel_by_device(spark, feed):
    folder, rows = feed
    sessions = defaultdict(set)
    for r in rows:
        if r["session_id"] is None or r["device"] is None or r["event_time"] is None:
            continue
        sessions[(r["device"], r["event_time"].date(), r["session_id"])].add(r["event_type"])
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (device, day, _), kinds in sessions.items():
        cell = want[(device, day)]
        cell[0] += 1
        for i, step in enumerate(["view", "add_to_cart", "purchase"]):
            cell[i + 1] += step in kinds
    got = {(r.device, r.event_day): [r.sessions, r.viewed, r.added_to_cart, r.purchased]
           for r in events.checkout_funnel_by_device(spark, data_dir(folder)).collect()}
    assert got == dict(want)


def test_late_event_share(spark, feed):
    folder, rows = feed
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        arrival = _naive(r["broker_ts"])
        cell = want[(r["topic"], arrival.replace(minute=0, second=0, microsecond=0))]
        cell[0] += 1
        cell[1] += r["event_time"] is not None and arrival - r["event_time"] > timedelta(minutes=5)
    got = {(r.topic, _naive(r.arrival_hour)): [r.messages, r.late_messages]
           for r in events.late_event_share(spark, data_dir(folder)).collect()}
    assert got == dict(want)
