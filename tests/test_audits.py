"""Landing audits against a plain-Python comparison of routed keys and landed rows."""

import ast
import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from bronzeflow.functions import codec
from bronzeflow.plans import audits
from bronzeflow.plans.routing import routed


def parse_time(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rows = routed(spark, folder).select(
        "topic_id", "subscription_id", "message_id", "ack_id", "publish_time", "route", "reason", "output_format"
    ).collect()
    json_rows = [r for r in rows if r.output_format in (None, "json")]
    expected = defaultdict(list)
    for r in json_rows:
        if r.route == "accept":
            expected[(r.topic_id, r.subscription_id, r.message_id)].append(r)
    landed_rows = pq.read_table(os.path.join(folder, "landed_records.parquet")).to_pylist()
    landed = defaultdict(list)
    for r in landed_rows:
        if r["message_id"] is not None:
            landed[(r["topic_id"], r["subscription_id"], r["message_id"])].append(r)
    return folder, json_rows, expected, landed, landed_rows


def test_unlanded_messages(spark, case):
    folder, _, expected, landed, _ = case
    got = {(r.topic_id, r.subscription_id, r.message_id): (r.publish_time, r.deliveries) for r in audits.unlanded_messages(spark, folder).collect()}
    want = {k: (min(d.publish_time for d in v), len(v)) for k, v in expected.items() if k not in landed}
    assert got == want


def test_landing_reconciliation(spark, case):
    folder, _, expected, landed, _ = case
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for k, v in expected.items():
        w = want[(k[1], min(d.publish_time for d in v).date())]
        w[0] += 1
        w[2] += k not in landed
    for k, v in landed.items():
        times = [t for t in (parse_time(r["publish_time"]) for r in v) if t is not None]
        w = want[(k[1], min(times).date() if times else None)]
        w[1] += 1
        w[3] += k not in expected
        w[4] += len(v) >= 2
        w[5] += len(v)
    got = {
        (r.subscription_id, r.publish_date): [r.expected, r.landed, r.missing, r.unexpected, r.duplicated, r.landed_rows]
        for r in audits.landing_reconciliation(spark, folder).collect()
    }
    assert got == dict(want)


def test_landed_not_expected(spark, case):
    folder, json_rows, expected, landed, _ = case
    by_key = defaultdict(list)
    for r in json_rows:
        by_key[(r.topic_id, r.subscription_id, r.message_id)].append(r)
    want = {}
    for k, v in landed.items():
        if k in expected:
            continue
        deliveries = sorted(by_key.get(k, []), key=lambda r: r.ack_id)
        route, reason = (deliveries[0].route, deliveries[0].reason) if deliveries else ("no_delivery", None)
        want[k] = (route, reason, len(v))
    got = {(r.topic_id, r.subscription_id, r.message_id): (r.route, r.reason, r.rows) for r in audits.landed_not_expected(spark, folder).collect()}
    assert got == want


def test_dedupe_landed(spark, case):
    folder, _, _, landed, _ = case
    cols = ["file_path", "data", "message_id", "meta_data", "topic_id", "subscription_id", "publish_time", "publish_date"]
    want = {}
    for k, v in landed.items():
        keep = [r for r in v if any(r[c] is not None for c in cols if c != "file_path")]
        if not keep:
            continue
        order = lambda r: (r["file_path"] is None, r["file_path"] or "", r["data"] is None, r["data"] or "")
        first = min(order(r) for r in keep)
        # Rows tied on file and data may differ elsewhere in odd data; any of them may be kept.
        want[k] = {
            tuple(tuple(sorted(r["meta_data"])) if c == "meta_data" and r[c] is not None else r[c] for c in cols)
            for r in keep
            if order(r) == first
        }
    got = {}
    for r in audits.dedupe_landed(spark, folder).collect():
        got[(r.topic_id, r.subscription_id, r.message_id)] = tuple(
            tuple(sorted(r[c].items())) if c == "meta_data" and r[c] is not None else r[c] for c in cols
        )
    assert set(got) == set(want)
    assert all(got[k] in want[k] for k in want)


def test_unlanded_by_hour(spark, case):
    folder, _, expected, landed, _ = case
    want = defaultdict(lambda: [0, 0])
    for k, v in expected.items():
        t = min(d.publish_time for d in v)
        w = want[(k[1], t.replace(minute=0, second=0, microsecond=0))]
        w[1] += 1
        w[0] += k not in landed
    want = {k: (m, e, m / e) for k, (m, e) in want.items() if m}
    got = {(r.subscription_id, r.hour): (r.missing, r.expected, r.share) for r in audits.unlanded_by_hour(spark, folder).collect()}
    assert got == want


def canonical(text):
    """JSON text by parsed value; other text as it is."""
    if text is None:
        return None
    try:
        return ("json", json.dumps(codec.parse_json(text), sort_keys=True))
    except ValueError:
        return ("text", text)


def test_legacy_landing_repair(spark, case):
    folder, _, _, _, landed_rows = case
    decompress = {s["subscription_id"]: s["decompress"] for s in pq.read_table(os.path.join(folder, "subscriptions.parquet")).to_pylist()}
    want = []
    for r in landed_rows:
        if r["message_id"] is None:
            continue
        text, error = None, None
        if r["data"] is not None:
            try:
                value = ast.literal_eval(r["data"])
            except (ValueError, SyntaxError):
                value, error = None, "bad_literal"
            if error is None and isinstance(value, bytes):
                if decompress.get(r["subscription_id"]):
                    text, error = codec.unzip_json_text(value)
                else:
                    try:
                        text = value.decode("utf-8")
                    except UnicodeDecodeError:
                        error = "bad_utf8"
            elif error is None:
                text = json.dumps(value)
        t = parse_time(r["publish_time"])
        parsed = canonical(text)
        want.append((r["file_path"], r["message_id"], parsed, error, t, None if t is None else t.date()))
    got = []
    for r in audits.legacy_landing_repair(spark, folder).collect():
        parsed = canonical(r.data)
        got.append((r.file_path, r.message_id, parsed, r.error, r.publish_time, r.publish_date))
    assert sorted(got, key=repr) == sorted(want, key=repr)
