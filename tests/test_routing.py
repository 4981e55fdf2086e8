"""Routing rules, decoding and the envelope, on hand-made deliveries."""

import re

import pytest
from pyspark.sql import functions as F

from bronzeflow.operators import routing as R
from bronzeflow.plans import routing as plans
from bronzeflow.sources import Tables
from tests.tables import GOOD, write_tables

EXPECTED = {
    "a01": ("accept", None),
    "a02": ("accept", None),
    "a03": ("drop", None),  # unlisted tenant: dropped before its broken payload is looked at
    "a04": ("deadletter", "missing_tenant"),
    "a05": ("accept", None),  # the empty tenant is listed
    "a06": ("deadletter", "bad_zip"),
    "a07": ("deadletter", "bad_json"),
    "a08": ("drop", None),  # tenant match is case-sensitive
    "a09": ("accept", None),  # a null payload is accepted as null data
    "b01": ("accept", None),
    "b02": ("deadletter", "bad_utf8"),
    "b03": ("accept", None),
    "b04": ("accept", None),
    "b05": ("accept", None),
    "c01": ("accept", None),
    "c02": ("drop", None),
    "c03": ("deadletter", "bad_utf8"),
    "c04": ("accept", None),
    "d01": ("accept", None),
    "d02": ("accept", None),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


def test_route_labels(spark, root):
    got = {r.ack_id: (r.route, r.reason) for r in plans.route_messages(spark, root).collect()}
    assert got == EXPECTED  # e01 has no settings row and is not routed


def test_accepted_text(spark, root):
    rows = {r.ack_id: r for r in plans.build_bronze(spark, root).collect()}
    assert rows["a01"].data == GOOD
    assert rows["a09"].data is None
    assert rows["b05"].data == ""
    assert rows["a06"].data is None and rows["a06"].raw_data == b"PK\x03\x04broken"
    assert rows["a01"].raw_data is None
    assert rows["b01"].publish_time.microsecond == 123456
    assert str(rows["b05"].publish_date) == "2026-03-03"


def test_routing_adds_no_shuffle_of_deliveries(spark, root):
    t = Tables(spark, root)
    plan = R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_filter_tenants_list_is_exact(spark, root):
    got = sorted(r.ack_id for r in plans.filter_tenants(spark, root, ["t-1", ""]).collect())
    assert got == ["a01", "a02", "a05", "a06", "a07", "a09", "c01", "c03", "c04", "e01"]


def test_filter_tenants_by_table(spark, root):
    got = sorted(r.ack_id for r in plans.filter_tenants_by_table(spark, root).collect())
    assert got == ["a01", "a02", "a05", "a06", "a07", "a09", "c01", "c03", "c04"]


def test_odd_tables_route_every_known_delivery_once(spark, odd_root):
    t = Tables(spark, odd_root)
    routed = R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist)
    known = t.deliveries.join(t.subscriptions.select("subscription_id").distinct(), "subscription_id", "left_semi")
    assert routed.count() == known.count()
    assert routed.where(F.col("route").isNull()).count() == 0
    assert routed.select("ack_id").distinct().count() == routed.count()


def test_settings_are_broadcast_whatever_sizes_are_estimated(spark, scratch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plans.routed(spark, write_tables(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"BroadcastHashJoin \[subscription_id#\d+\], \[subscription_id#\d+\], Inner, BuildRight", plan)
