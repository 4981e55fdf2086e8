"""Landing and stream jobs over the sample tables against the batch jobs they must equal."""

import os

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.operators import routing as R
from bronzeflow.plans import landing, streams
from bronzeflow.plans.routing import routed
from bronzeflow.sinks import files as S
from tests.helpers import bag


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def records(spark, folder, fmt=None):
    acc = R.accepted_records(routed(spark, folder), "output_format")
    if fmt is not None:
        acc = acc.where(F.coalesce("output_format", F.lit("json")) == fmt)
    return acc.drop("output_format")


def test_routed_ingest_equals_batch_routing(spark, folder):
    want = R.bronze_records(routed(spark, folder)).select(*schemas.ROUTED_COLUMNS)
    assert bag(landing.ingest_routed_landing(spark, folder)) == bag(want)


def test_json_ingest_and_backfill(spark, folder, scratch):
    assert bag(landing.ingest_json_landing(spark, folder)) == bag(records(spark, folder, "json"))
    path = os.path.join(scratch, "backfill")
    once = bag(landing.backfill_bronze(spark, folder, path))
    twice = bag(landing.backfill_bronze(spark, folder, path))
    assert once == twice == bag(records(spark, folder))


def test_all_subscriptions(spark, folder, scratch):
    got = landing.ingest_all_subscriptions(spark, folder, landing_root=scratch)
    want = R.accepted_records(routed(spark, folder), "output_format").withColumn(
        "output_format", F.coalesce("output_format", F.lit("json"))
    )
    assert bag(got) == bag(want, got.columns)


def test_stream_counts_equal_batch_counts(spark, folder):
    r = routed(spark, folder)
    acc = r.where(F.col("route") == R.ACCEPT)
    want = acc.groupBy("subscription_id", F.col("tenant").alias("tenant_id")).agg(
        F.count(F.lit(1)).alias("accepted"), F.countDistinct("message_id").alias("messages")
    )
    assert bag(streams.stream_tenant_counts(spark, folder)) == bag(want)
    hours = r.groupBy("subscription_id", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum((F.col("route") == R.DEADLETTER).cast("long")).alias("dead_letters"),
    )
    alerts = hours.withColumn("alert", F.col("dead_letters") / F.col("deliveries") > 0.01)
    assert bag(streams.stream_deadletter_alerts(spark, folder)) == bag(alerts.select("subscription_id", "hour", "deliveries", "dead_letters", "alert"))


def test_late_rows_all_landed(spark, folder):
    rows = streams.stream_late_rows_landed(spark, folder).collect()
    assert rows and all(r.late_accepted == r.late_landed for r in rows)


def test_two_jobs_union(spark, folder):
    rows = streams.stream_two_jobs_union(spark, folder).collect()
    acc = records(spark, folder)
    distinct = {r.subscription_id: r.n for r in acc.groupBy("subscription_id").agg(F.countDistinct("message_id").alias("n")).collect()}
    assert rows
    for r in rows:
        assert r.after_dedupe == r.distinct_keys == distinct[r.subscription_id]
        assert r.union_rows >= r.distinct_keys and r.overlap_rows > 0


def test_dedupe_ingest_keeps_every_message(spark, folder):
    got = streams.stream_dedupe_ingest(spark, folder)
    keys = got.groupBy("topic_id", "subscription_id", "message_id").count()
    assert keys.where("count > 1").count() == 0  # one micro-batch: one row per key
    assert keys.count() == records(spark, folder).select("topic_id", "subscription_id", "message_id").distinct().count()


def test_only_dropped_lands_nothing(spark, folder):
    assert streams.stream_only_dropped(spark, folder).count() == 0


def test_layout_manifest_and_cap(spark, folder):
    acc = records(spark, folder)
    want = {(r.topic_id, r.subscription_id, r.publish_date): r["count"] for r in acc.groupBy(*S.LAYOUT).count().collect()}
    layout = {(r.topic_id, r.subscription_id, r.publish_date): r.records for r in landing.partitioned_layout(spark, folder).collect()}
    assert layout == want
    manifest = landing.output_manifest(spark, folder).collect()
    per_folder = {}
    for r in manifest:
        assert f"topic_id={r.topic_id}/subscription_id={r.subscription_id}/publish_date={r.publish_date}/" in r.file_path
        per_folder[(r.topic_id, r.subscription_id, r.publish_date)] = per_folder.get((r.topic_id, r.subscription_id, r.publish_date), 0) + r.records
    assert per_folder == want and len({r.file_path for r in manifest}) == len(manifest)
    capped = landing.bounded_files(spark, folder, max_records=7).collect()
    assert all(1 <= r.records <= 7 for r in capped)
    assert sum(r.records for r in capped) == acc.count()


def test_batch_writers(spark, folder):
    acc = records(spark, folder)
    assert bag(landing.write_json(spark, folder)) == bag(acc)
    table = landing.append_table(spark, folder)
    plain = R.accepted_records(routed(spark, folder).where(~F.col("decompress")))
    assert bag(table.drop("data_map")) == bag(plain)
    decoded = landing.append_decoded_table(spark, folder)
    zipped = R.accepted_records(routed(spark, folder).where(F.col("decompress")))
    assert bag(decoded.drop("data_map")) == bag(zipped)
    csv = landing.write_csv(spark, folder)
    routed_csv = R.bronze_records(routed(spark, folder).where(F.col("output_format") == "csv"))
    expected = routed_csv.select(
        "data", "message_id", F.to_json("meta_data").alias("meta_data_json"), "topic_id", "subscription_id",
        "publish_time", "publish_date", "route", "reason", F.base64("raw_data").alias("raw_base64"),
    )
    assert bag(csv) == bag(expected)


def test_union_keeps_both_sources(spark, folder):
    got = landing.union_outputs(spark, folder)
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    legacy = spark.read.parquet(os.path.join(folder, "landed_records.parquet")).where("message_id is not null")
    assert counts["current"] == records(spark, folder, "json").count()
    assert counts["legacy"] == legacy.count()
    assert got.where("source = 'current' and (file_path is not null or error is not null)").count() == 0
