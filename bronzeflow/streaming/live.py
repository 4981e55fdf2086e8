"""An ingest that takes up changed settings and allow-lists while it runs.

Settings and allow-lists are published together, as one run of a table. Every micro-batch reads
what was published last when it starts, so both change at once and no batch sees half of a
change. A batch that was written before its stream was stopped keeps the routes it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bronzeflow import schemas
from bronzeflow.operators import routing as R
from bronzeflow.sinks import runs
from bronzeflow.sinks.files import LAYOUT
from bronzeflow.sources import Tables
from bronzeflow.streaming.ingest import Landing, guard_sink

# A row is either a subscription's settings or an entry of an allow-list.
PUBLISHED = T.StructType([T.StructField("subscription", schemas.SUBSCRIPTION), T.StructField("entry", schemas.ALLOWLIST)])


def publish_settings(subscriptions: DataFrame, allowlist: DataFrame, table: str) -> None:
    """Put settings and allow-lists in force, in place of those published before."""
    row = lambda schema: F.struct(*schema.fieldNames())
    settings = subscriptions.select(row(schemas.SUBSCRIPTION).alias("subscription"), F.lit(None).cast(schemas.ALLOWLIST).alias("entry"))
    entries = allowlist.select(F.lit(None).cast(schemas.SUBSCRIPTION).alias("subscription"), row(schemas.ALLOWLIST).alias("entry"))
    last = max(runs.run_folders(subscriptions.sparkSession, table), default="0")
    runs.write_run(settings.unionAll(entries), table, f"{int(last) + 1:09d}")


def settings_in_force(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """The settings and allow-lists published last."""
    published = runs.run_folders(spark, table)
    if not published:
        raise FileNotFoundError(f"no settings were published in {table}")
    rows = spark.read.schema(PUBLISHED).parquet(published[max(published)])
    return rows.where("subscription is not null").select("subscription.*"), rows.where("entry is not null").select("entry.*")


def start_live(
    spark: SparkSession, root: str, settings: str, landing: Landing, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start landing accepted records and dead letters of the deliveries below ``root``.

    ``settings`` is the table of :func:`publish_settings`. By default the stream goes on until
    it is stopped.
    """
    guard_sink(spark, landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = R.bronze_records(R.route_deliveries(batch, *settings_in_force(batch.sparkSession, settings)))
        runs.write_run(records, landing.sink, f"{batch_id:012d}", LAYOUT)

    stream = Tables(spark, root).delivery_stream(max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", landing.checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def read_live(spark: SparkSession, landing: Landing) -> DataFrame:
    """Everything landed so far."""
    return runs.read_runs(spark, landing.sink, schemas.DELIVERED_RECORD).select(*schemas.DELIVERED_RECORD.fieldNames())
