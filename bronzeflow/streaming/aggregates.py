"""Running aggregates over the delivery stream, exact whatever the micro-batch split.

Each micro-batch is aggregated on its own (a map-side combined ``groupBy``) and its
partial totals are written to ``<state>/batch_id=<n>``. A replayed batch, after a failure
between the write and the checkpoint commit, takes the same input and overwrites the
same folder, so every batch counts exactly once. The current totals are a second,
small aggregation over the partials, available at any time while the stream runs.

Partials are merged as they are written: every second batch takes in the one before it,
every fourth the three before it, and so on. After n batches about log2(n) folders hold
everything, and a row was written again at most as often. Which folders a batch takes in
follows from its number alone, so a replayed batch writes the same again.

Why not Spark's stateful streaming aggregation: deliveries arrive in any publish and
receipt order, so any watermark would drop late rows, and without one the state store
keeps every group forever inside the checkpoint. Here the state is an ordinary table
of partials, and nothing is ever late.

Distinct counts stay exact by keeping the partials at key level (one row per group and
distinct key per batch); the final step counts keys after summing them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bronzeflow.functions import columns as C
from bronzeflow.operators import routing as R
from bronzeflow.session import list_files, path_exists
from bronzeflow.streaming.ingest import BATCH_COLUMN, Landing, drain, guard_sink, routed_stream


def _taken_in(batch_id: int) -> list[int]:
    """Earlier batches whose folders the folder of ``batch_id`` takes in."""
    n, earlier, step = batch_id + 1, [], 1
    while n % (2 * step) == 0:
        earlier.append(batch_id - step)
        step *= 2
    return earlier


def _holding_all(last: int) -> list[int]:
    """Batches whose folders together hold every batch up to ``last``."""
    n, holding = last + 1, []
    while n > 0:
        holding.append(n - 1)
        n &= n - 1
    return holding


def _folder(landing: Landing, batch_id: int) -> str:
    return f"{landing.sink}/{BATCH_COLUMN}={batch_id}"


def start_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    landing: Landing,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to its own folder below the sink.

    ``merge`` reduces the rows of several partials to one partial of the same columns.
    """
    guard_sink(stream.sparkSession, landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = partial(batch)
        earlier = [_folder(landing, b) for b in _taken_in(batch_id)]
        if earlier:
            rows = merge(rows.unionByName(batch.sparkSession.read.schema(rows.schema).parquet(*earlier)))
        rows.write.mode("overwrite").parquet(_folder(landing, batch_id))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", landing.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_partials(spark: SparkSession, landing: Landing, schema) -> DataFrame:
    """The partials that hold all batches written so far (empty before the first)."""
    ids = [int(name.partition("=")[2]) for name in list_files(spark, landing.sink) if name.startswith(f"{BATCH_COLUMN}=")]
    written = [b for b in ids if path_exists(spark, f"{_folder(landing, b)}/_SUCCESS")]
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(_folder(landing, b) for b in _holding_all(max(written))))


# ---------------------------------------------------------------- per-tenant counts


TENANT_KEYS = ["subscription_id", "tenant_id"]


def tenant_partials(batch: DataFrame) -> DataFrame:
    """Accepted deliveries per subscription, tenant and message in one micro-batch."""
    acc = batch.where(F.col("route") == R.ACCEPT)
    return acc.groupBy("subscription_id", F.col("tenant").alias("tenant_id"), "message_id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )


TENANT_PARTIAL_SCHEMA = "subscription_id string, tenant_id string, message_id string, deliveries bigint"


def tenant_messages(partials: DataFrame) -> DataFrame:
    """Accepted deliveries per subscription, tenant and message over several partials."""
    return partials.groupBy(*TENANT_KEYS, "message_id").agg(F.sum("deliveries").alias("deliveries"))


def tenant_totals(partials: DataFrame) -> DataFrame:
    """Accepted deliveries and distinct messages per subscription and tenant."""
    return tenant_messages(partials).groupBy(*TENANT_KEYS).agg(
        F.sum("deliveries").cast("long").alias("accepted"), F.count(F.lit(1)).alias("messages")
    )


# ---------------------------------------------------------------- hourly counts


HOUR_KEYS = ["subscription_id", "hour"]


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Deliveries, payload bytes and dead letters per subscription and receipt hour."""
    dead = (F.col("route") == R.DEADLETTER) if "route" in batch.columns else F.lit(False)
    return batch.groupBy("subscription_id", C.utc_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).cast("long").alias("bytes"),
        F.sum(dead.cast("long")).cast("long").alias("dead_letters"),
    )


HOURLY_PARTIAL_SCHEMA = "subscription_id string, hour timestamp, deliveries bigint, bytes bigint, dead_letters bigint"


def hourly_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*HOUR_KEYS).agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum("dead_letters").cast("long").alias("dead_letters"),
    )


def throughput(totals: DataFrame) -> DataFrame:
    """Deliveries, bytes and mean deliveries per second of each subscription hour."""
    return totals.select(*HOUR_KEYS, "deliveries", "bytes", (F.col("deliveries") / F.lit(3600.0)).alias("per_second"))


def deadletter_alerts(totals: DataFrame, threshold: float) -> DataFrame:
    """Hours whose dead-letter share passes ``threshold`` are flagged."""
    share: Column = F.col("dead_letters") / F.col("deliveries")
    return totals.select(*HOUR_KEYS, "deliveries", "dead_letters", (share > F.lit(float(threshold))).alias("alert"))


# ---------------------------------------------------------------- current state


STATE_KEYS = ["subscription_id", "ordering_key"]

STATE_SCHEMA = (
    "subscription_id string, ordering_key string, message_id string, publish_time timestamp, "
    "received_at timestamp, ack_id string, data string"
)


def _descending(text: str) -> Column:
    """A text that sorts the other way round, by code point."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("~"))


def latest_states(rows: DataFrame) -> DataFrame:
    """Per subscription and ordering key the delivery published last.

    Of those published together the greatest message id counts, received first, with the
    smallest ack id. Each task keeps one row per key before the shuffle.
    """
    order = F.struct("publish_time", "message_id", -F.unix_micros("received_at"), _descending("ack_id"))
    newest = F.max_by(F.struct("message_id", "publish_time", "received_at", "ack_id", "data"), order)
    return rows.groupBy(*STATE_KEYS).agg(newest.alias("newest")).select(*STATE_KEYS, "newest.*")


def state_partials(batch: DataFrame) -> DataFrame:
    """Latest accepted delivery of every ordering key in one micro-batch."""
    keyed = batch.where((F.col("route") == R.ACCEPT) & (F.col("ordering_key") != ""))
    return latest_states(keyed.withColumn("data", F.col("text")))


# ---------------------------------------------------------------- jobs


def run_current_state(spark: SparkSession, root: str, landing: Landing, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the deliveries through routing, keep each ordering key's latest, return them."""
    stream = routed_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    drain(start_partials(stream, state_partials, latest_states, landing))
    return latest_states(read_partials(spark, landing, STATE_SCHEMA))


def run_tenant_counts(spark: SparkSession, root: str, landing: Landing, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the deliveries through routing, keep per-tenant partials, return the totals."""
    stream = routed_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    drain(start_partials(stream, tenant_partials, tenant_messages, landing))
    return tenant_totals(read_partials(spark, landing, TENANT_PARTIAL_SCHEMA))


def run_hourly(
    spark: SparkSession, root: str, landing: Landing, routed: bool, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the deliveries (routed or raw), keep hourly partials, return the totals."""
    if routed:
        stream = routed_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    else:
        from bronzeflow.sources import Tables

        stream = Tables(spark, root).delivery_stream(max_files_per_trigger=max_files_per_trigger)
    drain(start_partials(stream, hourly_partials, hourly_totals, landing))
    return hourly_totals(read_partials(spark, landing, HOURLY_PARTIAL_SCHEMA))
