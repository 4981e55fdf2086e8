"""Plain-Python routing over the parquet tables, for brute-force comparisons."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from bronzeflow.functions import codec


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def brute_routes(folder):
    subs = {s["subscription_id"]: s for s in load(folder, "subscriptions")}
    allow = defaultdict(set)
    for a in load(folder, "tenant_allowlist"):
        if a["tenant_id"] is not None:
            allow[a["subscription_id"]].add(a["tenant_id"])
    listed = {a["subscription_id"] for a in load(folder, "tenant_allowlist")}
    out = {}
    for d in load(folder, "broker_messages"):
        s = subs.get(d["subscription_id"])
        if s is None:
            continue
        attrs = dict(d["attributes"]) if d["attributes"] is not None else {}
        tenant = attrs.get("tenantId")
        text, error = None, None
        if d["subscription_id"] in listed and tenant is None:
            out[d["ack_id"]] = (d, "deadletter", "missing_tenant", tenant, None)
            continue
        if d["subscription_id"] in listed and tenant not in allow[d["subscription_id"]]:
            out[d["ack_id"]] = (d, "drop", None, tenant, None)
            continue
        if s["decompress"]:
            text, error = codec.unzip_json_text(d["data"])
        elif d["data"] is not None:
            try:
                text = d["data"].decode("utf-8")
            except UnicodeDecodeError:
                error = "bad_utf8"
        if error:
            out[d["ack_id"]] = (d, "deadletter", error, tenant, None)
        else:
            out[d["ack_id"]] = (d, "accept", None, tenant, text)
    return subs, listed, out
