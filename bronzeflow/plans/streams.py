"""Stream jobs: running counts, alerts, deduplicating ingest and landing checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeflow import schemas
from bronzeflow.functions import columns as C
from bronzeflow.operators import audit
from bronzeflow.operators import routing as R
from bronzeflow.plans.routing import routed
from bronzeflow.sinks import files as S
from bronzeflow.streaming import aggregates as A
from bronzeflow.streaming import ingest as I
from bronzeflow.streaming import once

KEY = ["topic_id", "subscription_id", "message_id"]

# Dead-letter share above which an hour is flagged.
DEFAULT_ALERT_THRESHOLD = 0.01

# Seconds from publishing to receipt above which a delivery counts as late.
DEFAULT_LATE_S = 3600

# Redeliveries ingested within this delay of the first are dropped by the dedupe ingest.
DEFAULT_DEDUPE_DELAY = "1 hour"

# Publish-time bounds of the two overlapping ingest jobs: A takes rows before its end,
# B rows from its start on; the two days in between are read by both.
DEFAULT_JOB_A_END = "2026-03-10 00:00:00"
DEFAULT_JOB_B_START = "2026-03-08 00:00:00"

# The subscription and allow-list-omitted tenant of the dropped-only stream.
DROPPED_SUBSCRIPTION = "billing-bronze"
DROPPED_TENANT = "t-0042"


def _utc(ts: str):
    """A 'YYYY-MM-DD HH:MM:SS' text read as a UTC instant, whatever the session time zone."""
    stamp = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(stamp.timestamp()) * 1_000_000))


def stream_tenant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running accepted deliveries and distinct messages per subscription and tenant."""
    return A.run_tenant_counts(spark, root, I.Landing.fresh(spark, "tenant_counts"))


def subscription_hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, bytes and deliveries per second per subscription and receipt hour."""
    totals = A.run_hourly(spark, root, I.Landing.fresh(spark, "hourly"), routed=False)
    return A.throughput(totals)


def stream_deadletter_alerts(spark: SparkSession, root: str, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Per subscription and receipt hour: deliveries, dead letters and an alert flag."""
    totals = A.run_hourly(spark, root, I.Landing.fresh(spark, "deadletter_alerts"), routed=True)
    return A.deadletter_alerts(totals, threshold)


def stream_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest accepted message of every ordering key, whatever order deliveries come in."""
    state = A.run_current_state(spark, root, I.Landing.fresh(spark, "current_state"))
    return state.select("subscription_id", "ordering_key", "message_id", "publish_time", "data")


DEDUPED_RECORD = T.StructType([*schemas.RECORD.fields, T.StructField("received_at", T.TimestampType())])


def stream_dedupe_ingest(spark: SparkSession, root: str, delay: str = DEFAULT_DEDUPE_DELAY) -> DataFrame:
    """The accepted-record ingest, dropping redeliveries ingested within ``delay``.

    The watermark is on ingest time (when the micro-batch runs), never on publish time,
    so no message is ever late; the dedupe state of a key expires ``delay`` after it was
    first ingested, which bounds the state by ingest rate, not by history.
    """
    landing = I.Landing.fresh(spark, "dedupe")
    stream = I.accepted_stream_records(I.routed_stream(spark, root), "received_at")
    deduped = (
        stream.withColumn("_ingested_at", F.current_timestamp())
        .withWatermark("_ingested_at", delay)
        .dropDuplicatesWithinWatermark(KEY)
        .drop("_ingested_at")
    )
    I.drain(I.start_file_sink(deduped, landing, S.LAYOUT))
    if not I.path_exists(spark, landing.sink):
        return spark.createDataFrame([], DEDUPED_RECORD)
    return S.read_json(spark, landing.sink, DEDUPED_RECORD)


def stream_land_once(spark: SparkSession, root: str, landing: I.Landing | None = None) -> DataFrame:
    """One accepted delivery of every message, landed once however late its copies come."""
    landing = landing or I.Landing.fresh(spark, "once")
    I.drain(once.land_once(spark, root, landing))
    columns = [*KEY, "ack_id", "received_at", "data", "meta_data", "publish_time", "publish_date"]
    return once.read_landed_once(spark, landing).select(*columns)


def stream_late_rows_landed(spark: SparkSession, root: str, threshold_s: float = DEFAULT_LATE_S) -> DataFrame:
    """Late accepted deliveries per subscription, in the input and in the routed sink."""
    landing = I.Landing.fresh(spark, "late_rows")
    stream = I.routed_stream(spark, root, max_files_per_trigger=1)
    I.drain(I.start_file_sink(I.accepted_stream_records(stream, *RECEIPT), landing, S.LAYOUT))
    return late_rows(routed(spark, root).where(F.col("route") == R.ACCEPT), _read_receipts(spark, landing), threshold_s)


RECEIPT = ("ack_id", "received_at")
RECEIPT_RECORD = T.StructType(
    [*schemas.RECORD.fields, T.StructField("ack_id", T.StringType()), T.StructField("received_at", T.TimestampType())]
)


def _read_receipts(spark: SparkSession, landing: I.Landing) -> DataFrame:
    if not I.path_exists(spark, landing.sink):
        return spark.createDataFrame([], RECEIPT_RECORD)
    return S.read_json(spark, landing.sink, RECEIPT_RECORD)


def late_rows(accepted: DataFrame, landed: DataFrame, threshold_s: float = DEFAULT_LATE_S) -> DataFrame:
    """Late deliveries per subscription among the accepted and the landed rows.

    Both sides are judged by their own receipt time, so a late row that is missing, or
    landed twice, makes the counts differ.
    """
    late = C.seconds_between(F.col("received_at"), F.col("publish_time")) > F.lit(float(threshold_s))
    count = lambda df, name: df.where(late).groupBy("subscription_id").agg(F.count(F.lit(1)).alias(name))
    both = count(accepted, "late_accepted").join(count(landed, "late_landed"), "subscription_id", "left")
    return both.fillna(0, ["late_landed"])


def stream_two_jobs_union(
    spark: SparkSession, root: str, job_a_end: str = DEFAULT_JOB_A_END, job_b_start: str = DEFAULT_JOB_B_START
) -> DataFrame:
    """Two overlapping ingest jobs, their sinks unioned, and the effect of deduplication."""
    a_end, b_start = _utc(job_a_end), _utc(job_b_start)
    landing_a = I.Landing.fresh(spark, "job_a")
    landing_b = I.Landing.fresh(spark, "job_b")
    qa = I.land_accepted(spark, root, landing_a, where=F.col("publish_time") < a_end)
    qb = I.land_accepted(spark, root, landing_b, where=F.col("publish_time") >= b_start)
    for q in I.wait_all([qa, qb]):
        raise q
    union = I.read_landing(spark, landing_a).unionByName(I.read_landing(spark, landing_b))
    overlap = (F.col("publish_time") >= b_start) & (F.col("publish_time") < a_end)
    kept = audit.drop_redeliveries(union, order_cols=("publish_time",))
    counts = union.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("union_rows"),
        F.sum(overlap.cast("long")).cast("long").alias("overlap_rows"),
    )
    distinct = union.select(*KEY).distinct().groupBy("subscription_id").agg(F.count(F.lit(1)).alias("distinct_keys"))
    after = kept.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("after_dedupe"))
    return counts.join(distinct, "subscription_id").join(after, "subscription_id")


def stream_only_dropped(spark: SparkSession, root: str) -> DataFrame:
    """A stream of dropped tenants only: lands nothing, yet its input is consumed."""
    landing = I.Landing.fresh(spark, "only_dropped")
    only = (F.col("subscription_id") == DROPPED_SUBSCRIPTION) & (C.tenant("attributes") == DROPPED_TENANT)
    I.drain(I.land_routed(spark, root, landing, where=only))
    I.drain(I.land_routed(spark, root, landing, where=only))
    return I.read_routed(spark, landing)


# Reference SQL (DuckDB dialect) of the final hourly throughput, whatever the stream split.
SUBSCRIPTION_HOURLY_THROUGHPUT_SQL = """
SELECT subscription_id, date_trunc('hour', timezone('UTC', received_at)) AS hour, COUNT(*) AS deliveries,
       SUM(COALESCE(octet_length(data), 0)) AS bytes, COUNT(*) / 3600.0 AS per_second
FROM broker_messages GROUP BY ALL
"""


BATCH_METRICS_SCHEMA = (
    "batch_id bigint, input_rows bigint, landed bigint, accepted bigint, dead_letters bigint, "
    "data_bytes bigint, duration_ms bigint"
)


def stream_batch_metrics(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """What each micro-batch of the routed ingest took and landed, as the ingest reports it.

    Per batch: input rows, landed rows (accept and dead letters), accepted rows, dead
    letters, payload bytes landed and the batch's run time. The counts come from the
    write itself; the table has one row per micro-batch.
    """
    landing = I.Landing.fresh(spark, "batch_metrics")
    metrics = I.BatchMetrics()
    spark.streams.addListener(metrics)
    try:
        q = I.land_routed(spark, root, landing, max_files_per_trigger=max_files)
        I.drain(q)
        return spark.createDataFrame(metrics.of(q), BATCH_METRICS_SCHEMA)
    finally:
        spark.streams.removeListener(metrics)
