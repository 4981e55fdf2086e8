"""Spark jobs against their reference SQL, run by DuckDB over the same parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from bronzeflow.plans import audits, landing, reports, routing, streams

CASES = {
    "tenant_daily_volume": (reports.tenant_daily_volume, reports.TENANT_DAILY_VOLUME_SQL),
    "late_arrivals": (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "hot_ordering_keys": (reports.hot_ordering_keys, reports.HOT_ORDERING_KEYS_SQL),
    "attribute_key_profile": (reports.attribute_key_profile, reports.ATTRIBUTE_KEY_PROFILE_SQL),
    "redelivery_stats": (reports.redelivery_stats, reports.REDELIVERY_STATS_SQL),
    "event_type_mix": (reports.event_type_mix, reports.EVENT_TYPE_MIX_SQL),
    "ordering_key_order_breaks": (reports.ordering_key_order_breaks, reports.ORDERING_KEY_ORDER_BREAKS_SQL),
    "duplicate_landings": (audits.duplicate_landings, audits.DUPLICATE_LANDINGS_SQL),
    "legacy_null_records": (audits.legacy_null_records, audits.LEGACY_NULL_RECORDS_SQL),
    "filter_tenants_by_table": (routing.filter_tenants_by_table, routing.FILTER_TENANTS_BY_TABLE_SQL),
    "subscription_hourly_throughput": (streams.subscription_hourly_throughput, streams.SUBSCRIPTION_HOURLY_THROUGHPUT_SQL),
    "read_messages": (landing.read_messages, landing.READ_MESSAGES_SQL),
}

TABLES = ["broker_messages", "subscriptions", "tenant_allowlist", "landed_records"]


def plain(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, plain(x)) for k, x in v.items()))
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    job, sql = CASES[name]
    got = job(spark, folder)
    names, rows = duck(folder, sql)
    assert got.columns == names
    mine = Counter(tuple(plain(r[c]) for c in names) for r in got.collect())
    theirs = Counter(tuple(plain(r[c]) for c in names) for r in rows)
    assert mine == theirs
