"""Per-delivery column jobs over the sample tables against plain-Python values."""

import datetime as dt
import io
import json
import os
import zipfile

import pytest

from bronzeflow.functions import codec
from bronzeflow.plans import routing as plans
from tests.bruteforce import brute_routes, load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, load(folder, "broker_messages"), brute_routes(folder)


def strict_text(data):
    if data is None:
        return None
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def as_dict(m):
    return None if m is None else dict(m)


def utc_naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_payload_text(spark, case):
    folder, rows, _ = case
    want = {d["ack_id"]: (strict_text(d["data"]), None if d["data"] is None else strict_text(d["data"]) is not None) for d in rows}
    got = {r.ack_id: (r.text, r.valid) for r in plans.payload_text(spark, folder).collect()}
    assert got == want


def test_extract_attributes(spark, case):
    folder, rows, _ = case
    want = {}
    for d in rows:
        m = as_dict(d["attributes"])
        want[d["ack_id"]] = ((m or {}).get("tenantId"), m is not None and "tenantId" in m, len(m or {}))
    got = {r.ack_id: (r.value, r.present, r.n_attributes) for r in plans.extract_attributes(spark, folder).collect()}
    assert got == want


def test_publish_time_fields(spark, case):
    folder, rows, _ = case
    want = {}
    for d in rows:
        t = utc_naive(d["publish_time"])
        frac = f".{t.microsecond:06d}" if t.microsecond else ""
        want[d["ack_id"]] = (f"{t:%Y-%m-%d %H:%M:%S}{frac}+00:00", t.date())
    got = {r.ack_id: (r.publish_text, r.publish_date) for r in plans.publish_time_fields(spark, folder).collect()}
    assert got == want


def test_to_envelope(spark, case):
    folder, rows, (subs, _, _) = case
    want = {
        d["ack_id"]: (
            strict_text(d["data"]), d["message_id"], as_dict(d["attributes"]), subs[d["subscription_id"]]["topic_id"],
            d["subscription_id"], utc_naive(d["publish_time"]), utc_naive(d["publish_time"]).date(),
        )
        for d in rows
        if d["subscription_id"] in subs
    }
    got = {
        r.ack_id: (r.data, r.message_id, r.meta_data, r.topic_id, r.subscription_id, r.publish_time, r.publish_date)
        for r in plans.to_envelope(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("ids", [None, [], ["t-0001", " t-0001"]])
def test_filter_tenants(spark, case, ids):
    folder, rows, _ = case
    wanted_ids = plans.DEFAULT_TENANT_IDS if ids is None else ids
    want = {}
    for d in rows:
        tenant = (as_dict(d["attributes"]) or {}).get("tenantId")
        if not wanted_ids or (tenant is not None and tenant in wanted_ids):
            want[d["ack_id"]] = (d["message_id"], d["subscription_id"], tenant)
    got = {r.ack_id: (r.message_id, r.subscription_id, r.tenant_id) for r in plans.filter_tenants(spark, folder, ids).collect()}
    assert got == want


def test_decompress_and_sql_functions(spark, case):
    folder, rows, (subs, _, _) = case
    want = {
        d["ack_id"]: codec.unzip_json_text(d["data"])
        for d in rows
        if d["subscription_id"] in subs and subs[d["subscription_id"]]["decompress"]
    }
    got = {r.ack_id: (r.text, r.error) for r in plans.decompress_payloads(spark, folder).collect()}
    assert got == want
    via_sql = {r.ack_id: (r.text, r.error) for r in plans.unzip_with_sql(spark, folder).collect()}
    assert via_sql == want


def test_compress_payloads_round_trip(spark, case):
    folder, rows, (subs, _, _) = case
    want = {}
    for d in rows:
        s = subs.get(d["subscription_id"])
        text = strict_text(d["data"])
        if s is None or s["decompress"] or text is None or not codec.is_json(text):
            continue
        want[d["ack_id"]] = text
    got = {r.ack_id: (bytes(r.zip), r.zip_bytes) for r in plans.compress_payloads(spark, folder).collect()}
    assert set(got) == set(want)
    for ack, (blob, size) in got.items():
        assert size == len(blob)
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            (info,) = zf.infolist()
            assert info.filename == "data.json" and info.compress_type == zipfile.ZIP_DEFLATED
        text, error = codec.unzip_json_text(blob)
        assert error is None
        assert json.dumps(codec.parse_json(text), sort_keys=True) == json.dumps(codec.parse_json(want[ack]), sort_keys=True)


def test_parse_and_serialize_payloads(spark, case):
    folder, _, (_, _, routes) = case
    shapes = {}
    for d, route, _, _, text in routes.values():
        if route == "accept":
            kind, members, _ = codec.json_shape(text)
            shapes[d["ack_id"]] = (kind, members)
    got = {r.ack_id: (r.json_type, r.members) for r in plans.parse_payloads(spark, folder).collect()}
    assert got == shapes
    serialized = {r.ack_id: json.loads(r.json) for r in plans.serialize_payloads(spark, folder).collect()}
    assert set(serialized) == set(shapes)
    for d, route, _, _, text in routes.values():
        if route == "accept":
            obj = serialized[d["ack_id"]]
            assert obj["data"] == text and obj["message_id"] == d["message_id"]
            assert obj["meta_data"] == as_dict(d["attributes"])
            assert obj["publish_date"] == f"{utc_naive(d['publish_time']):%Y-%m-%d}"
