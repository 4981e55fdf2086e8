"""The daily tenant totals and routing against a plain-Python run over the same tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from bronzeflow.functions import codec
from bronzeflow.plans import reports
from bronzeflow.plans import routing as plans
from tests.bruteforce import brute_routes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_routes_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    _, _, want = brute_routes(folder)
    got = {r.ack_id: (r.route, r.reason) for r in plans.route_messages(spark, folder).collect()}
    assert got == {k: (v[1], v[2]) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_tenant_payload_totals_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    subs, listed, routes = brute_routes(folder)
    firsts = {}
    for d, route, _, tenant, text in routes.values():
        s = subs[d["subscription_id"]]
        if route != "accept" or not s["decompress"] or d["subscription_id"] not in listed:
            continue
        key = (s["topic_id"], d["subscription_id"], d["message_id"])
        rank = (d["received_at"], d["ack_id"])
        if key not in firsts or rank < firsts[key][0]:
            firsts[key] = (rank, d, tenant, text)
    want = defaultdict(lambda: [0, None, 0])
    for _, d, tenant, text in firsts.values():
        day = d["publish_time"].astimezone(dt.timezone.utc).date()
        acc = want[(d["subscription_id"], day, tenant)]
        value, _ = codec.json_int_field(text, "k")
        acc[0] += 1
        if value is None:
            acc[2] += 1
        else:
            acc[1] = value if acc[1] is None else acc[1] + value
    got = {
        (r.subscription_id, r.publish_date, r.tenant_id): [r.n_messages, r.sum_k, r.n_without_k]
        for r in reports.daily_tenant_payload_totals(spark, folder).collect()
    }
    assert got == dict(want)
