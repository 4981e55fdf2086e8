"""Approximate reports within their stated error, and tenant-key anomaly detection."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from bronzeflow.plans import reports
from tests.bruteforce import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def within_rank(values, v, q, tol=0.01):
    """``v`` equals a value whose 1-based rank in sorted ``values`` lies within (q ± tol) × n."""
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if abs(x - v) < 1e-6]
    return any((q - tol) * n - 1 <= r <= (q + tol) * n + 1 for r in ranks)


def attrs(d):
    return dict(d["attributes"]) if d["attributes"] is not None else None


def test_approx_distinct_tenants(spark, folder):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for d in load(folder, "broker_messages"):
        key = (d["subscription_id"], d["publish_time"].astimezone(dt.timezone.utc).date())
        counts[key] += 1
        t = (attrs(d) or {}).get("tenantId")
        if t is not None:
            exact[key].add(t)
    got = {(r.subscription_id, r.publish_date): (r.deliveries, r.tenants_est) for r in reports.approx_distinct_tenants(spark, folder).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        true = len(exact[k])
        assert got[k][0] == n
        assert (got[k][1] == 0) if true == 0 else abs(got[k][1] - true) <= 0.05 * true


def test_publish_latency_quantiles(spark, folder):
    first = {}
    for d in load(folder, "broker_messages"):
        key = (d["subscription_id"], d["message_id"])
        lat = (d["received_at"] - d["publish_time"]) / dt.timedelta(microseconds=1) / 1e6
        if key not in first or d["received_at"] < first[key][0]:
            first[key] = (d["received_at"], lat)
    per_sub = defaultdict(list)
    for (sub, _), (_, lat) in first.items():
        per_sub[sub].append(lat)
    rows = {r.subscription_id: r for r in reports.publish_latency_quantiles(spark, folder).collect()}
    assert set(rows) == set(per_sub)
    for sub, lats in per_sub.items():
        r = rows[sub]
        assert r.n == len(lats)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(lats, v, q), (sub, q, v)


def test_payload_size_quantiles(spark, folder):
    subs = {s["subscription_id"]: s["topic_id"] for s in load(folder, "subscriptions")}
    sizes = {}
    for d in load(folder, "broker_messages"):
        if d["subscription_id"] in subs and d["data"] is not None:
            sizes.setdefault((subs[d["subscription_id"]], d["message_id"]), set()).add(len(d["data"]))
    per_topic = defaultdict(list)
    for (topic, _), s in sizes.items():
        per_topic[topic].append(max(s))
    rows = {r.topic_id: r for r in reports.payload_size_quantiles(spark, folder).collect()}
    assert set(rows) == set(per_topic)
    for topic, vals in per_topic.items():
        r = rows[topic]
        assert (r.n, r.max_bytes) == (len(vals), max(vals))
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within_rank(vals, v, q), (topic, q, v)


def test_tenant_key_anomalies(spark, folder):
    allow = defaultdict(set)
    for a in load(folder, "tenant_allowlist"):
        if a["tenant_id"] is not None:
            allow[a["subscription_id"]].add(a["tenant_id"])
    listed_subs = {a["subscription_id"] for a in load(folder, "tenant_allowlist")}
    found = defaultdict(list)
    for d in load(folder, "broker_messages"):
        sub = d["subscription_id"]
        if sub not in listed_subs:
            continue
        m = attrs(d) or {}
        entries = allow[sub]
        tenant = m.get("tenantId")
        other = [k for k in m if k != "tenantId" and k.lower() == "tenantid"]
        if "tenantId" not in m and other:
            found[(sub, "key_case")].append(m[min(other)])
        elif tenant == "":
            found[(sub, "empty")].append(tenant)
        elif tenant is not None and tenant not in entries and tenant.strip().lower() in {e.strip().lower() for e in entries}:
            found[(sub, "value_variant")].append(tenant)
    got = {(r.subscription_id, r.kind): (r.deliveries, r.example) for r in reports.tenant_key_anomalies(spark, folder).collect()}
    want = {k: (len(v), min((x for x in v if x is not None), default=None)) for k, v in found.items()}
    assert got == want
