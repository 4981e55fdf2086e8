"""Reports that need payload decoding, against plain-Python runs over the same tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from bronzeflow.functions import codec
from bronzeflow.plans import reports
from tests.bruteforce import brute_routes, load


def utc_day(t):
    return t.astimezone(dt.timezone.utc).date()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, brute_routes(folder)


def close(a, b):
    return abs(a - b) < 1e-9


def test_route_summary(spark, case):
    folder, (_, _, routes) = case
    want = defaultdict(lambda: [0, set()])
    for d, route, reason, _, _ in routes.values():
        w = want[(d["subscription_id"], route, reason)]
        w[0] += 1
        w[1].add(d["message_id"])
    got = {(r.subscription_id, r.route, r.reason): (r.deliveries, r.messages) for r in reports.route_summary(spark, folder).collect()}
    assert got == {k: (n, len(m)) for k, (n, m) in want.items()}


def test_deadletter_daily(spark, case):
    folder, (_, _, routes) = case
    total = defaultdict(int)
    dead = defaultdict(lambda: [0, set()])
    for d, route, reason, _, _ in routes.values():
        day = utc_day(d["publish_time"])
        total[(d["subscription_id"], day)] += 1
        if route == "deadletter":
            w = dead[(d["subscription_id"], day, reason)]
            w[0] += 1
            w[1].add(d["message_id"])
    got = {(r.subscription_id, r.publish_date, r.reason): (r.dead_letters, r.messages, r.share) for r in reports.deadletter_daily(spark, folder).collect()}
    assert set(got) == set(dead)
    for k, (n, msgs) in dead.items():
        assert got[k][:2] == (n, len(msgs))
        assert close(got[k][2], n / total[k[:2]])


def test_decode_error_summary(spark, case):
    folder, (subs, _, _) = case
    want = defaultdict(lambda: [0, set(), 0])
    for d in load(folder, "broker_messages"):
        s = subs.get(d["subscription_id"])
        if s is None or d["data"] is None:
            continue
        if s["decompress"]:
            _, error = codec.unzip_json_text(d["data"])
        else:
            try:
                d["data"].decode("utf-8")
                error = None
            except UnicodeDecodeError:
                error = "bad_utf8"
        if error:
            w = want[(d["subscription_id"], error)]
            w[0] += 1
            w[1].add(d["message_id"])
            w[2] += len(d["data"])
    got = {
        (r.subscription_id, r.error): (r.deliveries, r.messages, r.raw_bytes, r.example_message_id)
        for r in reports.decode_error_summary(spark, folder).collect()
    }
    assert got == {k: (n, len(m), b, min(m)) for k, (n, m, b) in want.items()}


def test_payload_key_profile(spark, case):
    folder, (subs, _, routes) = case
    objects = defaultdict(int)
    members = defaultdict(lambda: [0, 0, set()])
    for d, route, _, _, text in routes.values():
        if route != "accept" or text is None:
            continue
        try:
            value = codec.parse_json(text)
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        topic = subs[d["subscription_id"]]["topic_id"]
        objects[topic] += 1
        for name, v in value.items():
            w = members[(topic, name)]
            w[0] += 1
            w[1] += v is None
            w[2].add(codec.json_type_name(v))
    got = {(r.topic_id, r.member): (r.records, r.null_records, list(r.types), r.share) for r in reports.payload_key_profile(spark, folder).collect()}
    assert set(got) == set(members)
    for k, (n, nulls, types) in members.items():
        assert got[k][:3] == (n, nulls, sorted(types))
        assert close(got[k][3], n / objects[k[0]])
