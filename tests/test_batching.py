"""Batch cutting against a straightforward sequential model of the ingest buffer."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bronzeflow.operators import batching


def sequential_batches(rows, quota, limit):
    """The buffer rule, row by row: rows are (size, kind) with kind 'a', 'd' or 'x'."""
    out, nbytes, count, batch = [], 0, 0, 0
    for size, kind in rows:
        if kind == "x":
            out.append(None)
            continue
        if nbytes >= quota or count >= limit:
            batch += 1
            nbytes, count = 0, 0
        out.append(batch)
        count += 1
        if kind == "a":
            nbytes += size
    return out


GOLDEN = [
    (100, 10, [(50, "a"), (50, "a"), (1, "a")], [0, 0, 1]),
    (100, 10, [(60, "a"), (60, "a"), (60, "a")], [0, 0, 1]),
    (100, 10, [(90, "a")] * 5, [0, 0, 1, 1, 2]),
    (100, 10, [(500, "a"), (1, "a"), (1, "a")], [0, 1, 1]),
    (100, 2, [(1, "a")] * 5, [0, 0, 1, 1, 2]),
    (100, 2, [(1, "a"), (0, "d"), (1, "a")], [0, 0, 1]),
    (100, 2, [(1, "a"), (0, "x"), (1, "a"), (1, "a")], [0, None, 0, 1]),
]


def test_sequential_model_matches_golden_cases():
    for quota, limit, rows, expected in GOLDEN:
        assert sequential_batches(rows, quota, limit) == expected


def _frame(spark, shards):
    """shards: list of (quota, limit, rows); one shard per entry, rows in order."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = []
    for s, (quota, limit, rows) in enumerate(shards):
        for i, (size, kind) in enumerate(rows):
            if kind == "x":
                continue
            data.append(
                ("t", f"s{s}", dt.date(2026, 3, 2), base + dt.timedelta(seconds=i), f"{i:06d}", base,
                 f"a{s}-{i:06d}", "accept" if kind == "a" else "drop", int(size) if kind == "a" else 0, quota, limit)
            )
    schema = ("topic_id string, subscription_id string, publish_date date, publish_time timestamp, message_id string, "
              "received_at timestamp, ack_id string, route string, size long, quota long, limit long")
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("chunk_rows,chain_group", [(3, 1), (3, 2), (7, 3), (7, 256), (1000, 256)])
def test_quota_batches_match_sequential_model(spark, chunk_rows, chain_group):
    rng = random.Random(7)
    shards = [(q, l, r) for q, l, r, _ in GOLDEN]
    for _ in range(6):
        quota = rng.choice([50, 100, 300])
        limit = rng.choice([1, 2, 3, 5])
        rows = [(rng.choice([0, 1, 20, 60, 99, 100, 250]), rng.choice("aaad")) for _ in range(rng.randint(1, 60))]
        shards.append((quota, limit, rows))
    df = _frame(spark, shards)
    ranked = batching.rank_sequence(df)
    got = batching.assign_quota_batches(ranked, batching.SHARD, chunk_rows=chunk_rows, chain_group=chain_group)
    by_shard = {}
    for r in got.select("subscription_id", "ack_id", "batch_no").collect():
        by_shard.setdefault(r.subscription_id, {})[r.ack_id] = r.batch_no
    for s, (quota, limit, rows) in enumerate(shards):
        expected = sequential_batches(rows, quota, limit)
        assigned = by_shard.get(f"s{s}", {})
        actual = [None if kind == "x" else assigned[f"a{s}-{i:06d}"] for i, (_, kind) in enumerate(rows)]
        assert actual == expected, (s, quota, limit, rows)


def test_rank_is_position_in_shard(spark):
    shards = [(100, 3, [(1, "a")] * 25), (100, 3, [(2, "d")] * 4)]
    df = _frame(spark, shards)
    ranked = batching.rank_sequence(df).select("subscription_id", "ack_id", "rank").collect()
    for r in ranked:
        assert r.rank == int(r.ack_id.split("-")[1]) + 1
    assert len(ranked) == 29


def test_python_gets_no_column_that_batches_do_not_depend_on(spark):
    ranked = batching.rank_sequence(_frame(spark, [(100, 3, [(60, "a")] * 9)]))
    plan = batching.assign_quota_batches(ranked)._jdf.queryExecution().executedPlan().toString()
    in_python = [line for line in plan.splitlines() if "FlatMapGroupsInPandas" in line]
    assert in_python and not any("ack_id" in line for line in in_python)
