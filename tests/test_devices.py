"""Hourly device figures against a plain version, and payloads restated for Spark's own reader."""

import json
import math
import os
from collections import defaultdict

import pytest

from bronzeflow import schemas
from bronzeflow.functions import codec
from bronzeflow.operators import audit
from bronzeflow.operators import routing as R
from bronzeflow.operators.devices import outages
from bronzeflow.plans import devices
from bronzeflow.plans.routing import accepted, routed
from tests.tables import ts, write_tables

# Made-up readings: members of other types, repeated names, numbers that are none, deep nesting.
ODD = [
    '{"device_id": "d", "temp_c": 1, "samples": [1, "2", null, true, NaN, -3.5, [9], 1e999], "fault": {"code": "E1"}}',
    '{"device_id": "d", "temp_c": "7", "samples": {"0": 5}, "fault": {"code": 1}}',
    '{"device_id": "d", "temp_c": 5, "temp_c": 2.5, "fault": {"code": 1, "code": "x"}}',
    '{"device_id": "d", "temp_c": Infinity, "samples": 4, "fault": "E1"}',
    '{"device_id": "d", "temp_c": true, "samples": []}',
    '{"device_id": "D", "temp_c": ' + "9" * 400 + "}",
    '{"device_id": "", "temp_c": ' + "9" * 30 + ', "x": ' + "[" * 3000 + "]" * 3000 + "}",
    '{"device_id": 5, "temp_c": 1}',
    '{"Device_id": "d"}',
    '{"device_id": "d"} x',
    '["device_id"]',
    "null",
    "",
]


def plain_metrics(messages):
    """Figures per subscription, device and hour, one message at a time."""
    def numbers(values):
        out = []
        for v in values:
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                try:
                    out += [float(v)] if math.isfinite(float(v)) else []
                except OverflowError:
                    pass
        return out

    groups = defaultdict(lambda: ([], [], []))
    for m in messages:
        try:
            value = json.loads(m.data)
        except (TypeError, ValueError):
            continue
        if not isinstance(value, dict) or not isinstance(value.get("device_id"), str):
            continue
        temps, samples, faults = groups[m.subscription_id, value["device_id"], m.publish_time.replace(minute=0, second=0, microsecond=0)]
        temps.append(numbers([value.get("temp_c")]))
        samples += numbers(value["samples"]) if isinstance(value.get("samples"), list) else []
        faults.append(isinstance(value.get("fault"), dict) and isinstance(value["fault"].get("code"), str))
    found = {}
    for key, (temps, samples, faults) in groups.items():
        flat = sum(temps, [])
        figures = (min(flat), max(flat), pytest.approx(sum(flat) / len(flat))) if flat else (None,) * 3
        found[key] = (len(temps), *figures, len(samples), max(samples, default=None), sum(faults))
    return found


def metrics(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_hourly_figures_equal_a_plain_version(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    rows = accepted(spark, root).where("topic_id = 'device-telemetry'").withColumn("data", R.F.col("text"))
    messages = audit.drop_redeliveries(rows, keep=["publish_time", "data"]).collect()
    assert metrics(devices.device_hourly_metrics(spark, root)) == plain_metrics(messages)


def test_later_runs_correct_past_hours(spark, scratch):
    row = lambda i, text, day: (f"a{i}", f"m{i}", "table-sub", ts(2, i % 2, i), ts(day), 1, None, None, text.encode())
    write_tables(spark, scratch, delivery_rows=[row(i, text, 3) for i, text in enumerate(ODD[::2])])
    subscriptions = spark.createDataFrame(
        [("table-sub", "p", devices.DEVICES_TOPIC, False, "json", 1, 1, 1, None, "/f", ts(1))], schemas.SUBSCRIPTION
    )
    subscriptions.write.mode("overwrite").parquet(f"{scratch}/subscriptions.parquet")
    folder = f"{scratch}/devices"
    first = metrics(devices.device_hourly_metrics(spark, scratch, folder))
    assert metrics(devices.device_hourly_metrics(spark, scratch, folder)) == first
    later = [row(i + 20, text, 4) for i, text in enumerate(ODD[1::2])] + [row(0, ODD[0], 5)]
    spark.createDataFrame(later, schemas.DELIVERY).write.mode("append").parquet(f"{scratch}/broker_messages.parquet")
    spark.catalog.refreshByPath(scratch)
    rows = accepted(spark, scratch).withColumn("data", R.F.col("text"))
    messages = audit.drop_redeliveries(rows, keep=["publish_time", "data"]).collect()
    assert metrics(devices.device_hourly_metrics(spark, scratch, folder)) == plain_metrics(messages) != first


def test_payloads_are_restated_as_strict_json():
    assert codec.strict_json('{"a": 1, "a": [NaN, -Infinity, 1e999, 2]}') == '{"a": [null, null, null, 2]}'
    deep = json.loads(codec.strict_json('{"a": 1, "b": ' + "[" * 3000 + "]" * 3000 + "}"))
    assert deep["a"] == 1 and deep["b"]
    assert codec.strict_json('{"a": 1} x') is None and codec.strict_json(None) is None and codec.strict_json("") is None
    assert codec.strict_json('"\\ud800"') == '"�"'


@pytest.mark.parametrize("tables,gap_hours", [("sf0.01", 24), ("sf0.01", 2.5), ("odd", 24)])
def test_outages_equal_a_plain_version(spark, data_root, tables, gap_hours):
    root = os.path.join(data_root, tables)
    taken = routed(spark, root).where("topic_id = 'device-telemetry' and route <> 'drop' and publish_time is not null")
    times, latest = defaultdict(set), {}
    for r in taken.select("subscription_id", "ordering_key", "publish_time").collect():
        latest[r.subscription_id] = max(latest.get(r.subscription_id, r.publish_time), r.publish_time)
        if r.ordering_key:
            times[r.subscription_id, r.ordering_key].add(r.publish_time)
    want = set()
    for (subscription, device), seen in times.items():
        seen = sorted(seen)
        for last, back in zip(seen, [*seen[1:], None]):
            silent = ((back or latest[subscription]) - last).total_seconds()
            if silent > gap_hours * 3600:
                want.add((subscription, device, last, back, silent))
    got = devices.device_outages(spark, root, gap_hours).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_devices_of_a_subscription_do_not_meet_in_one_task(spark):
    seen = spark.createDataFrame([("s", "d", ts(2)), ("s", "d", ts(5)), ("s", "e", ts(5))], "subscription_id string, ordering_key string, publish_time timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        found = outages(seen, 24)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [(r.ordering_key, r.silent_seconds) for r in found.collect()] == [("d", 3 * 86400.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
