"""Dead-letter replay: held deliveries routed again from their raw bytes after a change."""

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.operators import routing as R
from bronzeflow.plans import routing as plans
from bronzeflow.sinks import files as S
from bronzeflow.sources import Tables
from tests.helpers import bag
from tests.tables import ALLOWLIST, SUBSCRIPTIONS, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


def _held(t):
    return R.bronze_records(R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist))


def _labels(df):
    return {r.ack_id: (r.route, r.reason) for r in df.select("ack_id", "route", "reason").collect()}


# zip-sub loses its allow-list, plain-sub turns on unzipping and csv-sub is removed.
OPENED = (
    [s if s[0] != "plain-sub" else s[:3] + (True,) + s[4:] for s in SUBSCRIPTIONS if s[0] != "csv-sub"],
    [a for a in ALLOWLIST if a[0] != "zip-sub"],
    {
        "a04": ("accept", None),
        "a06": ("deadletter", "bad_zip"),
        "a07": ("deadletter", "bad_json"),
        "b02": ("deadletter", "bad_zip"),
        "c03": ("deadletter", "bad_utf8"),
    },
)
# zip-sub now admits only t-2: its listed-tenant dead letters are dropped.
NARROWED = (
    SUBSCRIPTIONS,
    [("zip-sub", "t-2", a[2]) if a[0] == "zip-sub" else a for a in ALLOWLIST],
    {
        "a04": ("deadletter", "missing_tenant"),
        "a06": ("drop", None),
        "a07": ("drop", None),
        "b02": ("deadletter", "bad_utf8"),
        "c03": ("deadletter", "bad_utf8"),
    },
)


@pytest.mark.parametrize("change", [OPENED, NARROWED], ids=["opened", "narrowed"])
def test_replay_matches_routing_the_originals_under_new_settings(spark, root, change):
    subs_rows, allow_rows, expected = change
    t = Tables(spark, root)
    subs = spark.createDataFrame(subs_rows, schemas.SUBSCRIPTION)
    allow = spark.createDataFrame(allow_rows, schemas.ALLOWLIST)
    replayed = R.replay_deadletters(_held(t), subs, allow)
    got = _labels(replayed)
    assert got == expected
    # every routable held delivery gets exactly what routing the original would give it
    fresh = _labels(R.route_deliveries(t.deliveries, subs, allow))
    for ack, label in got.items():
        if ack in fresh:
            assert fresh[ack] == label
    prev = {r.ack_id: r.previous_reason for r in R.replay_labels(replayed).collect()}
    assert prev == {"a04": "missing_tenant", "a06": "bad_zip", "a07": "bad_json", "b02": "bad_utf8", "c03": "bad_utf8"}


def test_replayed_records_carry_the_decoded_payload(spark, root):
    subs_rows, allow_rows, _ = OPENED
    t = Tables(spark, root)
    subs = spark.createDataFrame(subs_rows, schemas.SUBSCRIPTION)
    allow = spark.createDataFrame(allow_rows, schemas.ALLOWLIST)
    out = R.bronze_records(R.replay_deadletters(_held(t), subs, allow))
    want = R.bronze_records(R.route_deliveries(t.deliveries, subs, allow)).where(F.col("ack_id") == "a04")
    got = out.where(F.col("ack_id") == "a04")
    assert got.select(*schemas.ROUTED_COLUMNS).collect() == want.select(*schemas.ROUTED_COLUMNS).collect()
    assert got.first().data == '{"k": 1, "name": "café"}'


def test_replay_from_a_landed_json_sink(spark, root, tmp_path):
    t = Tables(spark, root)
    path = str(tmp_path / "routed")
    S.write_json(_held(t).select(*schemas.ROUTED_COLUMNS), path)
    landed = S.read_json(spark, path, schemas.ROUTED_RECORD)
    got = plans.replay_landed_deadletters(spark, root, landed)
    want = R.bronze_records(R.replay_deadletters(_held(t), t.subscriptions, t.allowlist))
    key = ["message_id", "route", "reason", "raw_data"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_under_unchanged_settings_holds_every_dead_letter_again(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    labels = plans.deadletter_replay(spark, root)
    routed = plans.route_messages(spark, root).where(F.col("route") == R.DEADLETTER)
    assert labels.count() == routed.count()
    assert labels.where((F.col("route") != R.DEADLETTER) | ~F.col("reason").eqNullSafe(F.col("previous_reason"))).count() == 0
    by_reason = {r.reason: r["count"] for r in labels.groupBy("reason").count().collect()}
    want = {r.reason: r["count"] for r in routed.groupBy("reason").count().collect()}
    assert by_reason == want


def test_a_replay_after_changed_settings_lands_both_kinds(spark, data_root, scratch):
    sink = f"{scratch}/replayed"
    found = plans.deadletter_replay_after_change(spark, f"{data_root}/sf0.01", sink)
    landed = S.read_delivered(spark, sink)
    labels = ["ack_id", "route", "reason", "data"]
    assert bag(landed, labels) == bag(found.where("route <> 'drop'"), labels)
    assert not landed.where("route = 'deadletter' and (reason is null or data is not null)").count()
    held = spark.read.parquet(f"{data_root}/sf0.01/broker_messages.parquet")
    dead = landed.where("route = 'deadletter'").join(held.select("ack_id", F.col("data").alias("original")), "ack_id")
    assert dead.count() and not dead.where("not raw_data <=> original").count()
