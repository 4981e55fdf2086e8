"""Bounded and unbounded reads of the input tables, always with a declared schema."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeflow import schemas
from bronzeflow.session import is_dir, ship_package

DELIVERIES_TABLE = "broker_messages"
SUBSCRIPTIONS_TABLE = "subscriptions"
ALLOWLIST_TABLE = "tenant_allowlist"
LEGACY_TABLE = "landed_records"

# A restored backlog keeps its old modification times; by default a stream skips files older than a week.
ANY_AGE = "36500d"


def _table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries available now, as a bounded table with the declared schema."""
    return spark.read.schema(schemas.DELIVERY).parquet(_table_path(root, DELIVERIES_TABLE))


def read_message_stream(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    subscription_id: str | None = None,
) -> DataFrame:
    """The delivery table as an unbounded stream.

    The schema is declared, so an empty source still starts. New files dropped into the
    table's folder are picked up by later micro-batches. ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` bound the input of one micro-batch (whole files are taken).
    The table may be a folder of files (as written by Spark) or a single file in ``root``.

    With ``subscription_id``, only that subscription's deliveries are returned. When the
    table is laid out in ``subscription_id=<id>`` folders, the stream lists and reads that
    folder alone, so one ingest per subscription does not scan the whole table each.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    table = _table_path(root, DELIVERIES_TABLE)
    if subscription_id is not None:
        own = f"{table}/subscription_id={escape_path_name(subscription_id)}"
        if is_dir(spark, own):
            in_folder = T.StructType([f for f in schemas.DELIVERY.fields if f.name != "subscription_id"])
            stream = reader.schema(in_folder).parquet(own).withColumn("subscription_id", F.lit(subscription_id))
            return stream.select(*schemas.DELIVERY.fieldNames())
    reader = reader.schema(schemas.DELIVERY)
    if is_dir(spark, table):
        stream = reader.parquet(table)
    else:
        stream = reader.option("pathGlobFilter", f"{DELIVERIES_TABLE}.parquet").parquet(root)
    if subscription_id is not None:
        stream = stream.where(F.col("subscription_id") == subscription_id)
    return stream


def escape_path_name(value: str) -> str:
    """A partition value as Spark writes it in a folder name (Hive-style escaping)."""
    special = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in special else ch for ch in value)


def read_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.SUBSCRIPTION).parquet(_table_path(root, SUBSCRIPTIONS_TABLE))


def read_allowlist(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.ALLOWLIST).parquet(_table_path(root, ALLOWLIST_TABLE))


def read_later_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.SUBSCRIPTION).parquet(_table_path(root, f"{SUBSCRIPTIONS_TABLE}_later"))


def read_later_allowlist(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.ALLOWLIST).parquet(_table_path(root, f"{ALLOWLIST_TABLE}_later"))


def read_legacy_records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.LEGACY_RECORD).parquet(_table_path(root, LEGACY_TABLE))


@dataclass
class Tables:
    """The input tables of one deployment, found below ``root``."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        ship_package(self.spark)

    @property
    def deliveries(self) -> DataFrame:
        return read_messages(self.spark, self.root)

    @property
    def subscriptions(self) -> DataFrame:
        return read_subscriptions(self.spark, self.root)

    @property
    def allowlist(self) -> DataFrame:
        return read_allowlist(self.spark, self.root)

    @property
    def legacy_records(self) -> DataFrame:
        return read_legacy_records(self.spark, self.root)

    def delivery_stream(self, **options) -> DataFrame:
        return read_message_stream(self.spark, self.root, **options)
