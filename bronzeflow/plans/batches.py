"""Batch plans: how the ingest buffer would cut and name each shard's writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.functions import columns as C
from bronzeflow.operators import audit, batching
from bronzeflow.operators import routing as R
from bronzeflow.plans.routing import routed
from bronzeflow.sources import Tables

# Memory quotas compared by the what-if sweep.
DEFAULT_SWEEP_QUOTAS = [262144, 1048576, 4194304]


def batch_by_quota(spark: SparkSession, root: str, chunk_rows: int = batching.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Batch number of every delivery under its subscription's byte quota and row limit."""
    return batching.batch_by_quota(routed(spark, root), chunk_rows)


def batch_by_count(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Consecutive chunks of at most n accepted records per shard (default: flow_control)."""
    return batching.batch_by_count(routed(spark, root), n)


def batch_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Event-time windows as long as each subscription's patrol interval."""
    return batching.batch_by_time(routed(spark, root))


def batch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: messages, records, bytes and publish-time span."""
    return batching.batch_stats(batching.batches_of(routed(spark, root)))


def flush_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each batch closed: quota, count, or the end of its shard."""
    return batching.flush_reasons(batching.batches_of(routed(spark, root)))


def pack_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's accepted records folded into one JSON array, in order."""
    batched = batching.batches_with(routed(spark, root), R.record_json(), "json")
    return batching.pack_batches(batched)


def quota_sweep(spark: SparkSession, root: str, quotas: list[int] | None = None) -> DataFrame:
    """What-if: batches and fill per subscription for several memory quotas."""
    return batching.quota_sweep(routed(spark, root), quotas or DEFAULT_SWEEP_QUOTAS)


def oversized_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records that alone reach their subscription's memory quota."""
    acc = routed(spark, root).where(F.col("route") == R.ACCEPT)
    size = C.record_size(F.col("text"), F.col("message_id"), F.col("attributes"))
    return acc.select(
        "ack_id", "message_id", "subscription_id", size.alias("size_bytes"),
        F.col("memory_quota").cast("long").alias("quota"),
    ).where(F.col("size_bytes") >= F.col("quota"))


def batch_label(spark: SparkSession, root: str, prefix: str | None = None, default_job: str = "bronze_ingest") -> DataFrame:
    """The file label each batch is named by: [prefix_]job_YYYY-MM-DD_HH-MM-SS.json."""
    t = Tables(spark, root)
    r = R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist)
    labels = batching.batch_labels(batching.batches_of(r), t.subscriptions, prefix, default_job)
    return labels.select(*batching.SHARD, "batch_no", "label")


def batch_file_plan(spark: SparkSession, root: str, default_job: str = "bronze_ingest") -> DataFrame:
    """Planned output files of the JSON sink: one per batch with records."""
    t = Tables(spark, root)
    subs = audit.json_sink_subscriptions(t.subscriptions)
    deliveries = t.deliveries.join(subs.select("subscription_id"), "subscription_id", "left_semi")
    r = R.route_deliveries(deliveries, t.subscriptions, t.allowlist)
    labels = batching.batch_labels(batching.batches_of(r), t.subscriptions, None, default_job)
    folder = F.concat_ws("/", F.col("folder_path"), F.col("topic_id"), F.col("subscription_id"))
    return labels.where(F.col("n_records") > 0).select(
        *batching.SHARD, "batch_no", folder.alias("folder"), "label", "n_records", "n_bytes"
    )
