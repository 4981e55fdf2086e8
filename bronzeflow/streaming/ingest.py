"""Structured Streaming ingest: deliveries in, routed bronze records out, exactly once.

Every job here is ``readStream`` over the delivery table (schema declared, never
inferred) -> tenant routing and payload decoding (stream-static joins against the
settings and allow-list) -> a checkpointed file sink partitioned by
topic, subscription and publish date.

Exactly-once landing comes from Spark itself: the checkpoint records which input files
each micro-batch took, and the file sink's ``_spark_metadata`` log records which output
files each committed batch wrote. A batch that dies half way (a lost executor, a stopped
query) is replayed from the same input on restart; files of the failed attempt are not
in the log, so readers of the sink root never see them. Nothing is dropped by age:
no watermark is set on event time anywhere in the landing path.
"""

from __future__ import annotations

import logging
import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from bronzeflow import schemas
from bronzeflow.functions import columns as C
from bronzeflow.operators import routing as R
from bronzeflow.session import list_files, path_exists, run_folder
from bronzeflow.sinks import files as S
from bronzeflow.sinks.runs import RUN
from bronzeflow.sources import Tables

log = logging.getLogger(__name__)


# Folder of one micro-batch's partial totals below the sink of a running aggregate.
BATCH_COLUMN = "batch_id"

# Tasks that decode and write a bounded micro-batch; a few for each core even out large folders.
TASKS_PER_CORE = 2


class SinkInUse(RuntimeError):
    """A sink already written by another checkpoint; a new one would land rows twice."""


@dataclass
class Landing:
    """Where one ingest lands: its sink folder, checkpoint folder and format."""

    sink: str
    checkpoint: str
    fmt: str = "json"

    @classmethod
    def below(cls, folder: str, fmt: str = "json") -> "Landing":
        return cls(f"{folder}/data", f"{folder}/_checkpoint", fmt)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, fmt: str = "json") -> "Landing":
        """A new landing below the session's shared checkpoint root."""
        return cls.below(run_folder(spark, name), fmt)


def guard_sink(spark: SparkSession, landing: Landing) -> None:
    """Refuse to start a new checkpoint on a sink that already holds committed batches.

    The sink's log folder appears when a query starts; only entries in it mean batches
    were committed. Transaction-logged tables and partial totals are known by their folders. Offsets are logged before a batch writes, so any checkpoint that
    wrote to this sink has offsets of its own.
    """
    used = bool(_log_entries(spark, f"{landing.sink}/_spark_metadata")) or any(
        name == "_delta_log" or name.startswith((f"{BATCH_COLUMN}=", RUN)) for name in list_files(spark, landing.sink)
    )
    resumed = bool(_log_entries(spark, f"{landing.checkpoint}/offsets"))
    if used and not resumed:
        raise SinkInUse(
            f"{landing.sink} already holds batches of another checkpoint; "
            f"resume with its checkpoint instead of {landing.checkpoint}"
        )


def _log_entries(spark: SparkSession, folder: str) -> list[str]:
    """Batch entries of a streaming log folder (names like ``0`` or ``9.compact``)."""
    return [n for n in list_files(spark, folder) if n.split(".")[0].isdigit()]


# ---------------------------------------------------------------- the routed stream


def routed_stream(
    spark: SparkSession,
    root: str,
    subscription_ids: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    where=None,
) -> DataFrame:
    """Deliveries read as a stream and routed; optionally only some subscriptions.

    ``where`` is an extra filter on the raw deliveries (a Column), applied before routing
    so that it reaches the file scan.
    """
    t = Tables(spark, root)
    single = subscription_ids[0] if subscription_ids is not None and len(subscription_ids) == 1 else None
    stream = t.delivery_stream(
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
        subscription_id=single,
    )
    subs = t.subscriptions
    if subscription_ids is not None:
        stream = stream.where(F.col("subscription_id").isin(list(subscription_ids)))
        subs = subs.where(F.col("subscription_id").isin(list(subscription_ids)))
    if where is not None:
        stream = stream.where(where)
    if max_files_per_trigger is not None or max_bytes_per_trigger is not None:
        # A bounded batch may be a single file, which one task would decode and write alone. By folder
        # the work is spread over the cluster, and each folder still gets one file. One subscription may
        # have few rows in a batch; Spark then joins small parts, as every task reports to the driver.
        tasks = [] if single is not None else [TASKS_PER_CORE * spark.sparkContext.defaultParallelism]
        stream = stream.repartition(*tasks, "subscription_id", C.utc_date("publish_time"))
    return R.route_deliveries(stream, subs, t.allowlist)


def accepted_stream_records(routed: DataFrame, *extra: str) -> DataFrame:
    return R.accepted_records(routed, *extra)


def routed_stream_records(routed: DataFrame) -> DataFrame:
    """Accept rows and dead letters with route, reason and raw bytes; drops are not landed."""
    return R.bronze_records(routed).select(*schemas.ROUTED_COLUMNS)


# ---------------------------------------------------------------- starting and draining


def start_file_sink(
    records: DataFrame,
    landing: Landing,
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    max_records_per_file: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed, append-only file sink for ``records``.

    ``trigger`` defaults to ``availableNow``: take everything present at start, in as
    many micro-batches as the reader's per-trigger bound allows, then stop.
    """
    spark = records.sparkSession
    guard_sink(spark, landing)
    fmt = landing.fmt
    if fmt == "csv":
        out, options, source = S.csv_records(records), S.CSV_OPTIONS, "csv"
    elif fmt == "delta":
        out, options, source = S.table_records(records), {}, S.table_format(spark)
    elif fmt == "json":
        out, options, source = records, S.JSON_OPTIONS, "json"
    else:
        raise S.UnknownOutputFormat(fmt)
    w = (
        out.writeStream.format(source)
        .outputMode("append")
        .options(**options)
        .option("checkpointLocation", landing.checkpoint)
        .partitionBy(*(partition_by or S.LAYOUT))
        .trigger(**(trigger or {"availableNow": True}))
    )
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if query_name:
        w = w.queryName(query_name)
    return w.start(landing.sink)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to stop by itself; re-raise its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let a continuously triggered query run for ``seconds``, land what it has taken, and stop it.

    The micro-batch that is running when time is up is committed first, however long it
    takes. One that starts after it may be cut off; it is not in the commit log, and the
    next run on the same checkpoint takes its input again.
    """
    if not query.awaitTermination(seconds):
        landed = _last_batch(query)
        while query.isActive and query.status["isTriggerActive"] and _last_batch(query) == landed:
            query.awaitTermination(0.1)
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _last_batch(query: StreamingQuery) -> int | None:
    """Number of the last micro-batch that was committed."""
    progress = query.lastProgress
    return None if progress is None else progress["batchId"]


def read_landing(spark: SparkSession, landing: Landing) -> DataFrame:
    """A sink of accepted records read back through its commit log, in its format's shape.

    A sink that never received a row has no folder; it reads as an empty table.
    """
    if not path_exists(spark, landing.sink):
        empty = {"json": schemas.RECORD, "csv": schemas.CSV_RECORD, "delta": schemas.TABLE_RECORD}[landing.fmt]
        return spark.createDataFrame([], empty)
    return S.read_sink(spark, landing.sink, landing.fmt)


# ---------------------------------------------------------------- landing jobs


ROUTED_PARTITIONS = ["route", *S.LAYOUT]


BATCH_METRICS = "batch_metrics"


def observed(records: DataFrame) -> DataFrame:
    """Count each micro-batch's landed rows by route as it is written.

    The counts are computed on the executors with the write itself (``observe``) and
    reported with the batch's progress under :data:`BATCH_METRICS`.
    """
    route = F.col("route")
    return records.observe(
        BATCH_METRICS,
        F.count(F.lit(1)).alias("landed"),
        F.sum((route == R.ACCEPT).cast("long")).alias("accepted"),
        F.sum((route == R.DEADLETTER).cast("long")).alias("dead_letters"),
        F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).alias("data_bytes"),
    )


def land_routed(
    spark: SparkSession,
    root: str,
    landing: Landing,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    where=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Accepted records and dead letters of all subscriptions into one sink.

    Partitioned by route first, so dead letters sit in their own quarantine folders, yet
    both routes of a micro-batch are committed by the same log entry. Each batch's
    landed rows are counted by route (:func:`observed`).
    """
    routed = routed_stream(spark, root, None, max_files_per_trigger, max_bytes_per_trigger, where)
    return start_file_sink(observed(routed_stream_records(routed)), landing, ROUTED_PARTITIONS, trigger)


class BatchMetrics(StreamingQueryListener):
    """Keeps one entry per micro-batch of every query that runs while it listens.

    A query itself remembers only its latest batches.
    """

    def __init__(self):
        self._batches: dict[str, list[dict]] = {}
        self._ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event) -> None:
        p = event.progress
        m = p.observedMetrics.get(BATCH_METRICS)
        counts = {name: None if m is None else m[name] for name in ("landed", "accepted", "dead_letters", "data_bytes")}
        entry = {"batch_id": p.batchId, "input_rows": p.numInputRows, **counts}
        entry["duration_ms"] = p.durationMs.get("triggerExecution")
        self._batches.setdefault(str(p.runId), []).append(entry)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def of(self, query: StreamingQuery, timeout_s: float = 60) -> list[dict]:
        """All batches of a query that has ended; its last reports may still be on their way."""
        run = str(query.runId)
        if not self._ended.setdefault(run, threading.Event()).wait(timeout_s):
            raise TimeoutError(f"the end of stream {run} was not reported within {timeout_s}s")
        return self._batches.get(run, [])


def read_routed(spark: SparkSession, landing: Landing) -> DataFrame:
    if not path_exists(spark, landing.sink):
        return spark.createDataFrame([], schemas.ROUTED_RECORD)
    return S.read_json(spark, landing.sink, schemas.ROUTED_RECORD).select(*schemas.ROUTED_COLUMNS)


def subscriptions_with_format(spark: SparkSession, root: str, fmt: str) -> list[str]:
    """Ids of subscriptions whose settings name ``fmt`` (null counting as json).

    The settings table is a small dimension table; its ids are read on the driver.
    """
    subs = Tables(spark, root).subscriptions
    named = F.coalesce(F.col("output_format"), F.lit("json"))
    return [r.subscription_id for r in subs.where(named == fmt).select("subscription_id").collect()]


def land_format(
    spark: SparkSession,
    root: str,
    landing: Landing,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Accepted records of the subscriptions whose output format is ``landing.fmt``."""
    ids = subscriptions_with_format(spark, root, landing.fmt)
    routed = routed_stream(spark, root, ids, max_files_per_trigger)
    return start_file_sink(accepted_stream_records(routed), landing, S.LAYOUT)


def land_accepted(
    spark: SparkSession,
    root: str,
    landing: Landing,
    subscription_ids: list[str] | None = None,
    where=None,
    max_records_per_file: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Accepted records of the given subscriptions (all when None), as JSON files."""
    routed = routed_stream(spark, root, subscription_ids, max_files_per_trigger, where=where)
    return start_file_sink(
        accepted_stream_records(routed), landing, S.LAYOUT, max_records_per_file=max_records_per_file
    )


# ---------------------------------------------------------------- settings-driven ingest


@dataclass
class SubscriptionIngest:
    """One subscription's settings row, turned into a landing."""

    subscription_id: str
    topic_id: str
    fmt: str
    folder_path: str
    memory_quota: int | None = None
    flow_control: int | None = None
    patrol_interval: int | None = None

    def landing(self, landing_root: str | None) -> Landing:
        base = self.folder_path.rstrip("/")
        if landing_root is not None:
            base = f"{landing_root.rstrip('/')}/{base.lstrip('/')}"
        return Landing.below(f"{base}/{self.topic_id}/{self.subscription_id}", self.fmt)


def subscription_ingests(spark: SparkSession, root: str, only: str | None = None) -> list[tuple[object, Exception | None]]:
    """Settings rows as ingests; a row naming an unknown format carries its error instead."""
    subs = Tables(spark, root).subscriptions
    if only is not None:
        subs = subs.where(F.col("subscription_id") == only)
    out = []
    for r in subs.collect():
        try:
            fmt = S.output_format(r.output_format)
        except S.UnknownOutputFormat as e:
            out.append((r.subscription_id, e))
            continue
        batching = (r.memory_quota, r.flow_control, r.patrol_interval)
        out.append((SubscriptionIngest(r.subscription_id, r.topic_id, fmt, r.folder_path, *batching), None))
    return out


def start_subscription(
    spark: SparkSession, root: str, ing: SubscriptionIngest, landing: Landing, continuous: bool = False
) -> StreamingQuery:
    """Start one subscription's ingest with the options of its settings row.

    ``memory_quota`` bounds the input bytes that one core takes in a micro-batch, and
    ``flow_control`` the records of a landed file. A ``continuous`` ingest looks for new
    input every ``patrol_interval`` seconds; any other drains what is there and stops.
    """
    quota = ing.memory_quota and ing.memory_quota * spark.sparkContext.defaultParallelism
    routed = routed_stream(spark, root, [ing.subscription_id], max_bytes_per_trigger=quota)
    return start_file_sink(
        accepted_stream_records(routed),
        landing,
        S.LAYOUT,
        trigger={"processingTime": f"{ing.patrol_interval or 0} seconds"} if continuous else None,
        max_records_per_file=ing.flow_control,
        query_name=f"ingest_{_safe(ing.subscription_id)}",
    )


def _safe(name: str) -> str:
    return "".join(c if c.isalnum() else "_" for c in name)


def wait_all(queries: list[StreamingQuery]) -> list[Exception]:
    """Drain every query; collect failures instead of stopping at the first."""
    errors = []
    for q in queries:
        try:
            drain(q)
        except Exception as e:
            errors.append(e)
    return errors


def stop_soon(query: StreamingQuery, after_s: float) -> None:
    """Stop a running query after ``after_s`` seconds, whatever it is doing."""
    deadline = time.monotonic() + after_s
    while query.isActive and time.monotonic() < deadline:
        time.sleep(0.05)
    query.stop()
