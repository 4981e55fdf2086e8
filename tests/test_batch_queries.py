"""Batch jobs over the sample tables against the buffer rule applied row by row in Python."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from bronzeflow.plans import batches
from bronzeflow.plans.routing import routed
from bronzeflow.sources import Tables


def utf8_len(s):
    return 0 if s is None else len(s.encode("utf-8"))


def record_size(r):
    attrs = r.attributes or {}
    return utf8_len(r.text) + utf8_len(r.message_id) + sum(utf8_len(k) + utf8_len(v) for k, v in attrs.items())


def brute(spark, folder, quota=None):
    """Per ack_id: (shard, batch_no); per batch: messages, records, bytes, first/last publish, reason.

    ``quota`` replaces every subscription's memory quota when given.
    """
    rows = routed(spark, folder).collect()
    return (rows, *cut(rows, quota))


def cut(rows, quota=None):
    shards = defaultdict(list)
    for r in rows:
        # The test session runs in UTC, so the naive times Spark returns are UTC times.
        shards[(r.topic_id, r.subscription_id, r.publish_time.date())].append(r)
    assign, stats = {}, {}
    for shard, members in shards.items():
        members.sort(key=lambda r: (r.publish_time, r.message_id, r.received_at, r.ack_id))
        nbytes, count, batch = 0, 0, 0
        for r in members:
            q = r.memory_quota if quota is None else quota
            if r.route == "deadletter":
                assign[r.ack_id] = (shard, None)
                continue
            if nbytes >= q or count >= r.flow_control:
                stats[(*shard, batch)]["reason"] = "quota" if nbytes >= q else "count"
                batch += 1
                nbytes, count = 0, 0
            assign[r.ack_id] = (shard, batch)
            size = record_size(r) if r.route == "accept" else 0
            s = stats.setdefault((*shard, batch), {"messages": 0, "records": 0, "bytes": 0, "times": [], "reason": "end"})
            s["messages"] += 1
            s["records"] += r.route == "accept"
            s["bytes"] += size
            s["times"].append(r.publish_time)
            s.setdefault("accepted", [])
            if r.route == "accept":
                s["accepted"].append(r)
            count += 1
            nbytes += size
            s["closing"] = (nbytes, count)
    return assign, stats


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, brute(spark, folder)


def test_batch_by_quota(spark, case):
    folder, (_, assign, _) = case
    got = {r.ack_id: ((r.topic_id, r.subscription_id, r.publish_date), r.batch_no) for r in batches.batch_by_quota(spark, folder).collect()}
    assert got == assign


def test_batch_stats(spark, case):
    folder, (_, _, stats) = case
    got = {
        (r.topic_id, r.subscription_id, r.publish_date, r.batch_no): (r.messages, r.records, r.bytes, r.first_publish, r.last_publish)
        for r in batches.batch_stats(spark, folder).collect()
    }
    want = {k: (s["messages"], s["records"], s["bytes"], min(s["times"]), max(s["times"])) for k, s in stats.items()}
    assert got == want


def test_flush_reasons(spark, case):
    folder, (_, _, stats) = case
    got = {
        (r.topic_id, r.subscription_id, r.publish_date, r.batch_no): (r.reason, r.closing_bytes, r.closing_count)
        for r in batches.flush_reasons(spark, folder).collect()
    }
    assert got == {k: (s["reason"], *s["closing"]) for k, s in stats.items()}


def test_batch_by_count(spark, case):
    folder, (rows, _, _) = case
    shards = defaultdict(list)
    for r in rows:
        if r.route == "accept":
            shards[(r.topic_id, r.subscription_id, r.publish_time.date())].append(r)
    want = {}
    for members in shards.values():
        members.sort(key=lambda r: (r.publish_time, r.message_id, r.received_at, r.ack_id))
        for i, r in enumerate(members):
            want[r.ack_id] = i // r.flow_control
    got = {r.ack_id: r.batch_no for r in batches.batch_by_count(spark, folder).collect()}
    assert got == want


def publish_text(t):
    frac = f".{t.microsecond:06d}" if t.microsecond else ""
    return f"{t:%Y-%m-%d %H:%M:%S}{frac}+00:00"


def record_object(r):
    return {
        "data": r.text,
        "message_id": r.message_id,
        "meta_data": r.attributes,
        "topic_id": r.topic_id,
        "subscription_id": r.subscription_id,
        "publish_time": publish_text(r.publish_time),
        "publish_date": f"{r.publish_time:%Y-%m-%d}",
    }


def test_pack_batches(spark, case):
    folder, (_, _, stats) = case
    want = {k: [record_object(r) for r in s["accepted"]] for k, s in stats.items() if s["accepted"]}
    got = {
        (r.topic_id, r.subscription_id, r.publish_date, r.batch_no): (r.n_records, json.loads(r.records_json))
        for r in batches.pack_batches(spark, folder).collect()
    }
    assert got == {k: (len(v), v) for k, v in want.items()}


def test_quota_sweep(spark, case):
    folder, (rows, _, _) = case
    want = {}
    for q in batches.DEFAULT_SWEEP_QUOTAS:
        _, stats = cut(rows, q)
        per_sub = defaultdict(list)
        for k, s in stats.items():
            per_sub[k[1]].append(s)
        for sub, ss in per_sub.items():
            want[(sub, q)] = (len(ss), sum(s["records"] for s in ss) / len(ss), max(s["bytes"] for s in ss))
    got = {(r.subscription_id, r.quota): (r.batches, r.mean_records, r.max_bytes) for r in batches.quota_sweep(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, mean, mx) in want.items():
        assert got[k][0] == n and got[k][2] == mx and abs(got[k][1] - mean) < 1e-9


def test_oversized_records(spark, case):
    folder, (rows, _, _) = case
    want = {
        r.ack_id: (r.message_id, r.subscription_id, record_size(r), r.memory_quota)
        for r in rows
        if r.route == "accept" and record_size(r) >= r.memory_quota
    }
    got = {r.ack_id: (r.message_id, r.subscription_id, r.size_bytes, r.quota) for r in batches.oversized_records(spark, folder).collect()}
    assert got == want


def test_batch_by_time(spark, case):
    folder, (rows, _, _) = case
    epoch = dt.datetime(1970, 1, 1)
    want = {}
    for r in rows:
        if r.route != "accept":
            continue
        micros = (r.publish_time - epoch) // dt.timedelta(microseconds=1)
        w = r.patrol_interval * 1_000_000
        start = epoch + dt.timedelta(microseconds=micros - micros % w)
        want[r.ack_id] = (r.subscription_id, start, start + dt.timedelta(seconds=r.patrol_interval))
    got = {r.ack_id: (r.subscription_id, r.window_start, r.window_end) for r in batches.batch_by_time(spark, folder).collect()}
    assert got == want


def test_batch_label(spark, case):
    folder, (_, _, stats) = case
    jobs = {r.subscription_id: r.job_name for r in Tables(spark, folder).subscriptions.collect()}
    want = {}
    for k, s in stats.items():
        stamp = f"{max(s['times']):%Y-%m-%d_%H-%M-%S}"
        want[k] = f"pre_{jobs[k[1]] or 'bronze_ingest'}_{stamp}.json"
    got = {
        (r.topic_id, r.subscription_id, r.publish_date, r.batch_no): r.label
        for r in batches.batch_label(spark, folder, prefix="pre").collect()
    }
    assert got == want
