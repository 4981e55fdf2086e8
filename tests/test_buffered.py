"""Files written when a buffer reaches its bytes, rows or age, or when its input ends."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bronzeflow import schemas
from bronzeflow.functions import columns as C
from bronzeflow.plans import landing
from bronzeflow.plans.routing import routed
from bronzeflow.streaming import buffered
from bronzeflow.streaming import ingest as I
from tests.helpers import bag
from tests.tables import write_tables


def batch(rows):
    """Deliveries (subscription, accepted, size), with limits of 100 bytes, 5 rows and 60 seconds."""
    schema = to_arrow_schema(schemas.RECORD)
    fixed = [pa.array([None if f.name != "subscription_id" else r[0] for r in rows], f.type) for f in schema]
    limits = [pa.array([limit] * len(rows)) for limit in (100, 5, 60)]
    names = [*schema.names, "accepted", "size", "memory_quota", "flow_control", "patrol_interval"]
    return pa.RecordBatch.from_arrays([*fixed, pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows]), *limits], names)


def files(batches, clock=lambda: 0.0):
    """(subscription, reason, rows taken, records) of each file, in the order they are written."""
    found = {}
    for part in buffered.cut_buffers(iter(batches), clock):
        for r in part.to_pylist():
            key = r["buffer"], r["subscription_id"], r["reason"], r["messages"]
            found[key] = found.get(key, 0) + 1
    return [(*key[1:], n) for key, n in found.items()]


def plain(rows):
    """The same rule, one delivery at a time."""
    held, out = {}, []

    def write(s, reason):
        taken, _, records = held.pop(s)
        out.extend([(s, reason, taken, records)] if records else [])

    for s, accepted, size in rows:
        if s in held and (held[s][1] >= 100 or held[s][0] >= 5):
            write(s, "quota" if held[s][1] >= 100 else "count")
        taken, total, records = held.get(s, (0, 0, 0))
        held[s] = taken + 1, total + size, records + accepted
    for s in list(held):
        write(s, "end")
    return out


@pytest.mark.parametrize("seed", range(30))
def test_files_follow_the_rule_row_by_row(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(rng.randrange(80)):
        accepted = rng.random() < 0.7
        rows.append((rng.choice("ab"), accepted, rng.choice([0, 10, 40, 150]) if accepted else 0))
    cuts = sorted(rng.randrange(len(rows) + 1) for _ in range(4))
    parts = [batch(rows[a:b]) for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True)]
    assert sorted(files(parts)) == sorted(plain(rows))


def test_an_old_buffer_is_written():
    now = iter([0.0, 30.0, 61.0, 61.0, 62.0, 62.0])
    found = files([batch([("a", True, 1)]), batch([("a", True, 1)]), batch([("a", True, 1)])], lambda: next(now))
    assert found == [("a", "age", 2, 2), ("a", "end", 1, 1)]


def test_runs_on_one_checkpoint_land_everything_once(spark, scratch):
    write_tables(spark, scratch, files=6)
    sink = I.Landing.below(os.path.join(scratch, "landed"))
    runs = 1
    while buffered.run_once(spark, scratch, sink, 2, max_files_per_trigger=1):
        runs += 1
    assert runs > 1
    accepted = routed(spark, scratch).where("route = 'accept'")
    size = C.record_size("text", "message_id", "attributes")
    want = accepted.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("records"), F.sum(size).alias("bytes"))
    found = buffered.written_files(spark, sink)
    assert {r.reason for r in found.collect()} == {"end"}
    totals = found.groupBy("subscription_id").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
    assert bag(totals) == bag(want)


def test_limits_of_the_settings_close_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = landing.buffered_ingest(spark, folder, seconds=3).collect()
    limits = {r.subscription_id: r for r in spark.read.parquet(f"{folder}/subscriptions.parquet").collect()}
    assert {"count", "end"} <= {r.reason for r in found} and len({r.file_path for r in found}) == len(found)
    for r in found:
        own = limits[r.subscription_id]
        assert r.records <= r.messages <= own.flow_control
        assert r.reason != "quota" or r.bytes >= own.memory_quota
        assert r.reason != "count" or (r.messages == own.flow_control and r.bytes < own.memory_quota)
    accepted = routed(spark, folder).where("route = 'accept'").groupBy("subscription_id").count()
    totals = {}
    for r in found:
        totals[r.subscription_id] = totals.get(r.subscription_id, 0) + r.records
    assert totals == {r.subscription_id: r["count"] for r in accepted.collect()}
