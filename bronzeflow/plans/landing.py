"""Landing jobs: batch sinks, checkpointed stream ingests and what they wrote.

Each job writes below a fresh folder of the session's shared checkpoint root (or a
landing root given by the caller), then returns what it landed, read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.functions import columns as C
from bronzeflow.operators import audit
from bronzeflow.operators import routing as R
from bronzeflow.plans.routing import routed
from bronzeflow.session import path_exists, run_folder
from bronzeflow.sinks import files as S
from bronzeflow.sinks import manifest
from bronzeflow.sources import Tables, read_later_allowlist, read_later_subscriptions
from bronzeflow.sources import read_messages as _read_messages
from bronzeflow.sources.mapped import MappedFiles
from bronzeflow.streaming import buffered
from bronzeflow.streaming import ingest as I

# Records per landed file when the cap is not given.
DEFAULT_MAX_RECORDS_PER_FILE = 1000

# Input files per micro-batch of the rate-limited ingest when no bound is given.
DEFAULT_MAX_FILES_PER_TRIGGER = 1

# Run time of the timed ingest, and its trigger interval.
DEFAULT_TIMED_SECONDS = 20
TIMED_TRIGGER = "2 seconds"

# Run time of one buffered ingest; the next one goes on from there.
DEFAULT_BUFFERED_SECONDS = 10

# Input files per micro-batch of the timed ingest, so that the last one ends soon after time is up.
TIMED_FILES_PER_TRIGGER = 100


def _accepted_of(spark: SparkSession, root: str, where=None) -> DataFrame:
    r = routed(spark, root)
    if where is not None:
        r = r.where(where)
    return R.accepted_records(r)


def _subs_where(spark: SparkSession, root: str, cond) -> DataFrame:
    subs = Tables(spark, root).subscriptions.where(cond).select("subscription_id")
    return subs


# ---------------------------------------------------------------- reads


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries available now, as a bounded table with the declared schema."""
    return _read_messages(spark, root)


def read_message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The delivery table read as a stream and landed unchanged, read back whole."""
    landing = I.Landing.fresh(spark, "message_stream")
    stream = Tables(spark, root).delivery_stream()
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", landing.checkpoint)
        .trigger(availableNow=True)
        .start(landing.sink)
    )
    I.drain(q)
    return spark.read.schema(schemas.DELIVERY).parquet(landing.sink)


# ---------------------------------------------------------------- batch sinks


def write_json(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records written as JSON files and read back."""
    path = f"{run_folder(spark, 'write_json')}/data"
    S.write_json(_accepted_of(spark, root), path)
    return S.read_json(spark, path)


def append_table(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records of plain subscriptions appended to a table, with ``data_map``."""
    path = f"{run_folder(spark, 'append_table')}/table"
    records = _accepted_of(spark, root, ~F.col("decompress"))
    S.append_table(records, path)
    return S.read_table(spark, path)


def append_decoded_table(spark: SparkSession, root: str) -> DataFrame:
    """Zipped subscriptions' accepted records, unzipped, appended to a table.

    Payloads that fail to unzip are routed as dead letters before the write, so they
    never fail it.
    """
    path = f"{run_folder(spark, 'append_decoded_table')}/table"
    records = _accepted_of(spark, root, F.col("decompress"))
    S.append_table(records, path)
    return S.read_table(spark, path)


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Routed records of CSV-format subscriptions written as CSV and read back."""
    path = f"{run_folder(spark, 'write_csv')}/data"
    csv_subs = _subs_where(spark, root, F.col("output_format") == "csv")
    records = R.bronze_records(routed(spark, root)).join(csv_subs, "subscription_id", "left_semi")
    S.write_csv(records.select(*schemas.ROUTED_COLUMNS), path)
    return S.read_csv(spark, path, schemas.CSV_ROUTED_RECORD).select(*schemas.CSV_ROUTED_RECORD.fieldNames())


def backfill_bronze(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """All accepted records, replacing only the date folders written; reruns are idempotent."""
    path = path or f"{run_folder(spark, 'backfill')}/data"
    S.replace_partitions(_accepted_of(spark, root), path)
    return S.read_json(spark, path)


def backfill_admitted_tenants(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Past deliveries of tenants that the later allow-lists admit, landed beside the rest.

    ``path`` is the table of routed records that the ingest keeps; without it, one is landed
    first. Deliveries that the table holds already are not landed again, so the job can be
    repeated, also after it died half way.
    """
    t = Tables(spark, root)
    if path is None:
        path = f"{run_folder(spark, 'admitted')}/table"
        S.append_delivered(R.bronze_records(routed(spark, root)), path)
    later = read_later_subscriptions(spark, root), read_later_allowlist(spark, root)
    admitted = R.newly_admitted(t.deliveries, (t.subscriptions, t.allowlist), later)
    missing = admitted.join(S.read_delivered(spark, path).select("ack_id"), "ack_id", "left_anti")
    S.append_delivered(R.bronze_records(R.route_deliveries(missing, *later)), path)
    return S.read_delivered(spark, path).join(admitted.select("ack_id"), "ack_id", "left_semi")


# ---------------------------------------------------------------- layout and manifests


def _land_all_accepted(spark: SparkSession, root: str, name: str, max_records_per_file: int | None = None) -> I.Landing:
    landing = I.Landing.fresh(spark, name)
    I.drain(I.land_accepted(spark, root, landing, max_records_per_file=max_records_per_file))
    return landing


def partitioned_layout(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic/subscription/date folder of a stream-landed sink."""
    landing = _land_all_accepted(spark, root, "layout")
    return S.folder_counts(I.read_landing(spark, landing))


def output_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Files the sink committed, with folder values and record counts."""
    landing = _land_all_accepted(spark, root, "manifest")
    return S.file_manifest(I.read_landing(spark, landing)).select("file_path", *S.LAYOUT, "records")


def run_manifest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every file that the daily ingest runs wrote, by run, with its records and time span.

    Each UTC day of receipt is one run. With ``table``, days that it holds already are not
    ingested again, so a stopped job goes on from the day it had reached.
    """
    table = table or run_folder(spark, "daily")
    t = Tables(spark, root)
    day = C.utc_date("received_at")
    days = t.deliveries.where("received_at is not null").select(day.cast("string").alias("day")).distinct()
    for run in sorted(r.day for r in days.collect()):
        start = F.lit(f"{run} 00:00:00+00:00").cast("timestamp")
        received = (F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("interval 24 hours"))
        taken = R.route_deliveries(t.deliveries.where(received), t.subscriptions, t.allowlist)
        manifest.land_run(R.accepted_records(taken), table, run)
    return manifest.landed_files(spark, table)


def bounded_files(spark: SparkSession, root: str, max_records: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Landed files with at most ``max_records`` records each."""
    landing = _land_all_accepted(spark, root, "bounded", max_records_per_file=max_records)
    return S.file_manifest(I.read_landing(spark, landing)).select("file_path", "records")


# ---------------------------------------------------------------- stream ingests


def _land_format(spark: SparkSession, root: str, fmt: str) -> I.Landing:
    landing = I.Landing.fresh(spark, f"ingest_{fmt}", fmt)
    I.drain(I.land_format(spark, root, landing))
    return landing


def ingest_json_landing(spark: SparkSession, root: str) -> DataFrame:
    """JSON-format subscriptions streamed, routed and landed as JSON; read back."""
    return I.read_landing(spark, _land_format(spark, root, "json"))


def ingest_table_landing(spark: SparkSession, root: str) -> DataFrame:
    """Table-format subscriptions streamed and appended to a table; read back."""
    return I.read_landing(spark, _land_format(spark, root, "delta"))


def ingest_csv_landing(spark: SparkSession, root: str) -> DataFrame:
    """CSV-format subscriptions streamed and landed as CSV; read back."""
    return I.read_landing(spark, _land_format(spark, root, "csv")).select(*schemas.CSV_RECORD.fieldNames())


def ingest_routed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records and dead letters of all subscriptions in one sink; read back."""
    landing = I.Landing.fresh(spark, "routed")
    I.drain(I.land_routed(spark, root, landing))
    return I.read_routed(spark, landing)


def rate_limited_ingest(
    spark: SparkSession,
    root: str,
    max_files: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    max_bytes: int | None = None,
) -> DataFrame:
    """The routed ingest with a bound on input files (or bytes) per micro-batch."""
    landing = I.Landing.fresh(spark, "rate_limited")
    files = None if max_bytes is not None else max_files
    I.drain(I.land_routed(spark, root, landing, max_files_per_trigger=files, max_bytes_per_trigger=max_bytes))
    return I.read_routed(spark, landing)


def drain_backlog(spark: SparkSession, root: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Everything present at start, landed in bounded micro-batches; stops by itself."""
    return rate_limited_ingest(spark, root, max_files=max_files)


def timed_ingest(spark: SparkSession, root: str, seconds: float = DEFAULT_TIMED_SECONDS) -> DataFrame:
    """The routed ingest run on a processing-time trigger for ``seconds``, then stopped
    once the micro-batch in flight has landed."""
    landing = I.Landing.fresh(spark, "timed")
    q = I.land_routed(
        spark, root, landing, max_files_per_trigger=TIMED_FILES_PER_TRIGGER, trigger={"processingTime": TIMED_TRIGGER}
    )
    I.run_for(q, seconds)
    return I.read_routed(spark, landing)


def buffered_ingest(spark: SparkSession, root: str, seconds: float = DEFAULT_BUFFERED_SECONDS) -> DataFrame:
    """Timed runs on one checkpoint until all deliveries are taken; the files they wrote, and why."""
    landing = I.Landing.fresh(spark, "buffered")
    while buffered.run_once(spark, root, landing, seconds):
        pass
    return buffered.written_files(spark, landing)


def ingest_mapped(spark: SparkSession, source: MappedFiles, root: str, landing: I.Landing | None = None) -> DataFrame:
    """The routed ingest of deliveries stored elsewhere; ``root`` holds settings and allow-lists.

    A mapping that doesn't fit the files is refused before anything lands.
    """
    t = Tables(spark, root)
    landing = landing or I.Landing.fresh(spark, "mapped")
    routed = R.bronze_records(R.route_deliveries(source.stream(spark), t.subscriptions, t.allowlist))
    I.drain(I.start_file_sink(routed, landing, I.ROUTED_PARTITIONS))
    if not path_exists(spark, landing.sink):
        return spark.createDataFrame([], schemas.DELIVERED_RECORD)
    return S.read_json(spark, landing.sink, schemas.DELIVERED_RECORD)


def resume_after_stop(spark: SparkSession, root: str, stop_after_s: float = 1.0, landing_folder: str | None = None) -> DataFrame:
    """The routed ingest stopped early, restarted on its checkpoint until drained, then
    restarted once more with no new input; the sink equals one uninterrupted run."""
    landing = I.Landing.below(landing_folder) if landing_folder else I.Landing.fresh(spark, "resume")
    first = I.land_routed(spark, root, landing, max_files_per_trigger=1)
    I.stop_soon(first, stop_after_s)
    I.drain(I.land_routed(spark, root, landing, max_files_per_trigger=1))
    I.drain(I.land_routed(spark, root, landing, max_files_per_trigger=1))
    return I.read_routed(spark, landing)


# Subscriptions ingested at the same time; each is a stream of its own on Spark's driver.
STREAMS_AT_ONCE = 8


def ingest_all_subscriptions(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """One ingest per settings row, each into its own sink and checkpoint, in its format.

    ``landing_root`` prefixes every row's ``folder_path`` (a bucket, a mount); by default
    a fresh folder of the shared checkpoint root. Rows naming an unknown format fail
    their own ingest (logged) and land nothing. When an ingest fails, the others still land
    theirs before its error is raised.
    """
    landing_root = landing_root or run_folder(spark, "all_subscriptions")
    ingests = []
    for ing, err in I.subscription_ingests(spark, root):
        if err is not None:
            I.log.error("ingest of %s refused: %s", ing, err)
        else:
            ingests.append((ing, ing.landing(landing_root)))
    errors = []
    for first in range(0, len(ingests), STREAMS_AT_ONCE):
        running = []
        for ing, landing in ingests[first : first + STREAMS_AT_ONCE]:
            try:
                running.append(I.start_subscription(spark, root, ing, landing))
            except Exception as error:
                errors.append(error)
        errors += I.wait_all(running)
    if errors:
        raise errors[0]
    parts = [
        S.as_records(I.read_landing(spark, landing), ing.fmt).withColumn("output_format", F.lit(ing.fmt))
        for ing, landing in ingests
    ]
    if not parts:
        return spark.createDataFrame([], schemas.RECORD).withColumn("output_format", F.lit(None).cast("string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DEFAULT_SUBSCRIPTION = "telemetry-bronze"


def ingest(spark: SparkSession, root: str, subscription: str = DEFAULT_SUBSCRIPTION, landing_root: str | None = None) -> DataFrame:
    """Ingest one named subscription with the options of its settings row, drain, stop."""
    rows = I.subscription_ingests(spark, root, only=subscription)
    if not rows:
        raise KeyError(f"no settings row for subscription {subscription!r}")
    ing, err = rows[0]
    if err is not None:
        raise err
    landing = ing.landing(landing_root or run_folder(spark, "ingest"))
    I.drain(I.start_subscription(spark, root, ing, landing))
    return S.as_records(I.read_landing(spark, landing), ing.fmt)


def union_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Older sink's restated records and current JSON landing as one table, by name."""
    t = Tables(spark, root)
    legacy = audit.legacy_landing_repair(t.legacy_records, t.subscriptions).withColumn("source", F.lit("legacy"))
    current = ingest_json_landing(spark, root).withColumn("source", F.lit("current"))
    cols = [
        "source", "file_path", "message_id", "subscription_id", "topic_id", "data", "error",
        "meta_data", "publish_time", "publish_date",
    ]
    return legacy.unionByName(current, allowMissingColumns=True).select(*cols)


# Reference SQL (DuckDB dialect): the bounded read returns every stored row unchanged.
READ_MESSAGES_SQL = """
SELECT ack_id, message_id, subscription_id, publish_time, received_at, delivery_attempt, ordering_key,
       attributes, data
FROM broker_messages
"""
