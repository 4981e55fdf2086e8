"""An ingest that lands every message once, however far apart its copies arrive.

The keys landed so far are Spark's own streaming state. It is spread over the executors by a
hash of the key, kept on disk by RocksDB, and saved to the checkpoint as changes, so it may grow
with the whole history: no delay ends it, and a restart goes on from the last committed batch.
The number of its parts is fixed by ``spark.sql.shuffle.partitions`` when the ingest first starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bronzeflow import schemas
from bronzeflow.operators.audit import KEY
from bronzeflow.session import path_exists
from bronzeflow.sinks import files as S
from bronzeflow.streaming import ingest as I

RECEIVED_RECORD = T.StructType([*schemas.RECORD.fields, schemas.DELIVERY["ack_id"], schemas.DELIVERY["received_at"]])

_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def land_once(spark: SparkSession, root: str, landing: I.Landing, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing one accepted delivery of every message of all subscriptions."""
    routed = I.routed_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    records = I.accepted_stream_records(routed, "ack_id", "received_at").dropDuplicates(KEY)
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        return I.start_file_sink(records, landing)  # the query keeps the settings that it starts with
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_landed_once(spark: SparkSession, landing: I.Landing) -> DataFrame:
    """The messages landed so far, each with the delivery that it came by."""
    if not path_exists(spark, landing.sink):
        return spark.createDataFrame([], RECEIVED_RECORD)
    return S.read_json(spark, landing.sink, RECEIVED_RECORD)
