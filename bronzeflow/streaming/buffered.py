"""An ingest that writes a file whenever a subscription's buffer is full or old.

Each task of a micro-batch keeps one buffer per subscription. Before a delivery enters, the
buffer is written if its bytes have reached ``memory_quota`` or its rows ``flow_control``. It
is also written once it is ``patrol_interval`` seconds old, and when the task's input ends.
Deliveries of unlisted tenants count as rows but are not written.

A task holds no more than one quota per subscription. Every buffer has a folder of its own, so
Spark's file sink writes it as one file and commits it with the micro-batch: input counts as
taken only once its files are in the commit log, and no file is ever written over.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bronzeflow import schemas
from bronzeflow.functions import columns as C
from bronzeflow.operators import routing as R
from bronzeflow.session import path_exists
from bronzeflow.sinks import files as S
from bronzeflow.streaming import ingest as I

# Folder levels: why the buffer was written, the rows it had taken, and its name.
BUFFER_COLUMNS = ["reason", "messages", "buffer"]
LAYOUT = ["topic_id", "subscription_id", *BUFFER_COLUMNS]
BUFFERED_RECORD = T.StructType(
    [
        *schemas.RECORD.fields,
        T.StructField("reason", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("buffer", T.StringType()),
    ]
)
WRITTEN_FILE = "file_path string, subscription_id string, messages long, records long, bytes long, reason string"
_LIMITS = ["memory_quota", "flow_control", "patrol_interval"]


@dataclass
class Buffer:
    """What a task holds of one subscription; a limit that is null never closes it."""

    quota: float
    limit: float
    seconds: float
    opened: float
    taken: int = 0
    bytes: int = 0
    parts: list[pa.RecordBatch] = field(default_factory=list)

    def full(self) -> str | None:
        """The limit that the buffer has reached, bytes first."""
        return "quota" if self.bytes >= self.quota else "count" if self.taken >= self.limit else None

    def room(self, sizes: np.ndarray) -> int:
        """How many rows of these sizes enter before a limit is reached."""
        by_bytes = int(np.searchsorted(self.bytes + np.cumsum(sizes), self.quota)) + 1
        return int(min(len(sizes), by_bytes, self.limit - self.taken))


def cut_buffers(batches: Iterator[pa.RecordBatch], clock: Callable[[], float] = time.monotonic) -> Iterator[pa.RecordBatch]:
    """Hold deliveries back in buffers, and return each buffer's records when it is written.

    Incoming rows have the columns of a record, ``accepted``, ``size`` and the subscription's
    limits. Outgoing ones are the accepted records with the columns of :data:`BUFFER_COLUMNS`.
    """
    schema = to_arrow_schema(BUFFERED_RECORD)
    held: dict[str, Buffer] = {}

    def write(subscription: str, reason: str) -> Iterator[pa.RecordBatch]:
        buffer = held.pop(subscription)
        name = uuid.uuid4().hex
        for part in buffer.parts:
            labels = [pa.repeat(value, part.num_rows) for value in (reason, buffer.taken, name)]
            columns = [part.column(c).cast(schema.field(c).type) for c in schemas.RECORD_COLUMNS]
            yield pa.RecordBatch.from_arrays([*columns, *labels], schema=schema)

    for batch in batches:
        for old in [s for s, b in held.items() if clock() - b.opened >= b.seconds]:
            yield from write(old, "age")
        ids = batch.column("subscription_id").dictionary_encode()
        codes = ids.indices.to_numpy(zero_copy_only=False)
        for code, subscription in enumerate(ids.dictionary.to_pylist()):
            own = batch.take(pa.array(np.flatnonzero(codes == code)))
            limits = [float("inf") if (value := own.column(c)[0].as_py()) is None else value for c in _LIMITS]
            sizes, done = own.column("size").to_numpy(), 0
            while done < own.num_rows:
                if subscription in held and (reason := held[subscription].full()):
                    yield from write(subscription, reason)
                buffer = held.setdefault(subscription, Buffer(*limits, clock()))
                n = max(buffer.room(sizes[done:]), 1)
                part = own.slice(done, n)
                buffer.taken += n
                buffer.bytes += int(sizes[done : done + n].sum())
                accepted = part.filter(part.column("accepted"))
                if accepted.num_rows:
                    buffer.parts.append(accepted)
                done += n
    for subscription in list(held):
        yield from write(subscription, "end")


def buffered_records(routed: DataFrame) -> DataFrame:
    """Accepted records of a routed stream, each with the buffer that it is written with."""
    accepted = F.col("route") == R.ACCEPT
    size = F.when(accepted, C.record_size("text", "message_id", "attributes")).otherwise(F.lit(0).cast("long"))
    held = routed.where(F.col("route") != R.DEADLETTER).select(
        F.when(accepted, F.col("text")).alias("data"),
        "message_id",
        F.when(accepted, F.col("attributes")).alias("meta_data"),
        "topic_id",
        "subscription_id",
        "publish_time",
        C.utc_date("publish_time").alias("publish_date"),
        accepted.alias("accepted"),
        size.alias("size"),
        *_LIMITS,
    )
    return held.mapInArrow(lambda batches: cut_buffers(batches), BUFFERED_RECORD)


def run_once(spark: SparkSession, root: str, landing: I.Landing, seconds: float, max_files_per_trigger: int | None = None) -> bool:
    """Ingest for ``seconds``, land what was taken, and say whether there was anything to take."""
    records = buffered_records(I.routed_stream(spark, root, max_files_per_trigger=max_files_per_trigger))
    query = I.start_file_sink(records, landing, LAYOUT, trigger={"processingTime": "0 seconds"})
    I.run_for(query, seconds)
    return any(p["numInputRows"] for p in query.recentProgress)


def written_files(spark: SparkSession, landing: I.Landing) -> DataFrame:
    """One row per file: its subscription, rows buffered, records and bytes, and why it was written."""
    if not path_exists(spark, landing.sink):
        return spark.createDataFrame([], WRITTEN_FILE)
    landed = S.read_json(spark, landing.sink, BUFFERED_RECORD)
    size = C.record_size("data", "message_id", "meta_data")
    files = landed.select(F.col("_metadata.file_path").alias("file_path"), "subscription_id", "messages", "reason", size.alias("size"))
    totals = files.groupBy("file_path", "subscription_id", "messages", "reason")
    totals = totals.agg(F.count(F.lit(1)).alias("records"), F.sum("size").alias("bytes"))
    return totals.select("file_path", "subscription_id", "messages", "records", "bytes", "reason")
