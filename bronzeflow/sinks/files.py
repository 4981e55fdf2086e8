"""File and table sinks for bronze records, batch and streaming alike.

Every sink lays its files out in folders by ``topic_id``, ``subscription_id`` and
``publish_date`` (Hive style, ``topic_id=T/...``). Writing through that layout has two
useful side effects: a file only ever holds records of one folder, and an empty input
creates no data file at all, since the dynamic partition writer opens a file only for
the first row of a folder.

Streaming writes go through Spark's file sink, whose ``_spark_metadata`` commit log
lists the files of every committed micro-batch; readers of the sink root see exactly
those files, never leftovers of an attempt that failed half way.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bronzeflow import schemas
from bronzeflow.functions import udfs

log = logging.getLogger(__name__)

LAYOUT = schemas.LAYOUT_COLUMNS

# Table format asked for by ``output_format = 'delta'``, and the format used when the
# Delta Lake data source is not on the cluster.
TABLE_FORMAT = "delta"
TABLE_FALLBACK_FORMAT = "parquet"

# Timestamps as text with all six fraction digits and the offset; the writers' default
# keeps milliseconds only, which would change publish times on the way through a file.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# JSON writer options: keep null fields as ``null``, plain UTF-8 (non-ASCII unescaped).
JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "timestampFormat": TIMESTAMP_FORMAT}

# CSV options: header row, RFC 4180 quoting (a quote inside a value is doubled), and
# multi-line values, so commas, quotes and line breaks read back unchanged. The writer
# trims white space around values unless told not to; payloads keep theirs.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading: a null is written as an empty unquoted field and an empty string as "". The
# reader maps unquoted empties to its null value and quoted ones to "", then turns
# anything equal to the null value into null; a null value no text can hold keeps ""
# an empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000null\u0000"}


class UnknownOutputFormat(ValueError):
    """A subscription names an output format no sink writes."""


def output_format(value: str | None) -> str:
    """The sink format a settings row names: null means json; unknown values are refused."""
    fmt = "json" if value is None else value
    if fmt not in schemas.OUTPUT_FORMATS:
        raise UnknownOutputFormat(f"unknown output format {value!r}; expected one of {schemas.OUTPUT_FORMATS}")
    return fmt


def table_format(spark: SparkSession) -> str:
    """``delta`` when its data source is installed, else the parquet fallback (logged)."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("io.delta.sql.DeltaSparkSessionExtension")
        return TABLE_FORMAT
    except Exception:
        log.warning("Delta Lake is not installed; table sinks append %s files instead (delta untested)", TABLE_FALLBACK_FORMAT)
        return TABLE_FALLBACK_FORMAT


# ---------------------------------------------------------------- record shapes


def data_map(text: Column) -> Column:
    """Top-level members of a JSON object payload as a string map; null for anything else."""
    return udfs.json_shape(text)["members"]


def table_records(records: DataFrame) -> DataFrame:
    """Bronze records plus ``data_map``, in table column order."""
    return records.select(
        "data", data_map(F.col("data")).alias("data_map"), *schemas.RECORD_COLUMNS[1:]
    )


def csv_records(records: DataFrame) -> DataFrame:
    """Records in CSV shape: attributes as JSON object text, raw bytes as padded base64."""
    cols = [
        F.col(c) if c != "meta_data" else F.to_json("meta_data").alias("meta_data_json")
        for c in schemas.RECORD_COLUMNS
    ]
    if "route" in records.columns:
        cols += [F.col("route"), F.col("reason"), F.base64("raw_data").alias("raw_base64")]
    return records.select(*cols)


# ---------------------------------------------------------------- batch writers


def _writer(df: DataFrame, mode: str, max_records_per_file: int | None):
    # Gather each folder's rows, else every task writes a small file into every folder. Folders
    # with many rows are still split by size.
    w = df.hint("rebalance", *map(F.col, LAYOUT)).write.mode(mode).partitionBy(*LAYOUT)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    return w


def write_json(records: DataFrame, path: str, mode: str = "append", max_records_per_file: int | None = None) -> None:
    """Compact UTF-8 JSON, one object per record, in the topic/subscription/date layout."""
    _writer(records, mode, max_records_per_file).options(**JSON_OPTIONS).json(path)


def write_csv(records: DataFrame, path: str, mode: str = "append", max_records_per_file: int | None = None) -> None:
    """CSV with a header row; maps as JSON text, raw bytes as base64."""
    _writer(csv_records(records), mode, max_records_per_file).options(**CSV_OPTIONS).csv(path)


def append_table(records: DataFrame, path: str, fmt: str | None = None) -> None:
    """Append records, with ``data_map``, to the table at ``path``. Never overwrites."""
    fmt = fmt or table_format(records.sparkSession)
    _writer(table_records(records), "append", None).format(fmt).save(path)


def append_delivered(records: DataFrame, path: str) -> None:
    """Append routed records that keep their ``ack_id`` to the parquet table at ``path``."""
    _writer(records.select(*schemas.DELIVERED_RECORD.fieldNames()), "append", None).parquet(path)


def replace_partitions(records: DataFrame, path: str) -> None:
    """Write JSON records, replacing only the layout folders the input touches.

    Folders the input has no rows for are left alone, so rerunning a backfill over the
    same input gives the same table.
    """
    (
        _writer(records, "overwrite", None)
        .option("partitionOverwriteMode", "dynamic")
        .options(**JSON_OPTIONS)
        .json(path)
    )


# ---------------------------------------------------------------- readers


def _in_order(df: DataFrame, schema) -> DataFrame:
    """Folder values come back as the last columns; restore the declared order."""
    return df.select(*schema.fieldNames())


def read_json(spark: SparkSession, path: str, schema=schemas.RECORD) -> DataFrame:
    """A JSON sink read back with its declared schema (through the commit log, if any)."""
    return _in_order(spark.read.schema(schema).options(**JSON_OPTIONS).json(path), schema)


def read_csv(spark: SparkSession, path: str, schema=schemas.CSV_RECORD) -> DataFrame:
    """A CSV sink read back. CSV columns are matched by position, so the schema given to
    the reader lists the file's columns first and the folder columns after them."""
    in_file = [f for f in schema.fields if f.name not in LAYOUT]
    folders = [f for f in schema.fields if f.name in LAYOUT]
    read_schema = StructType(in_file + folders)
    return _in_order(spark.read.schema(read_schema).options(**CSV_READ_OPTIONS).csv(path), schema)


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    fmt = fmt or table_format(spark)
    reader = spark.read.format(fmt)
    if fmt != TABLE_FORMAT:  # a Delta table has its own schema and accepts no other
        reader = reader.schema(schemas.TABLE_RECORD)
    return _in_order(reader.load(path), schemas.TABLE_RECORD)


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    return _in_order(spark.read.schema(schemas.DELIVERED_RECORD).parquet(path), schemas.DELIVERED_RECORD)


def read_sink(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Records of a sink in the shape of its format."""
    if fmt == "json":
        return read_json(spark, path)
    if fmt == "csv":
        return read_csv(spark, path)
    if fmt == "delta":
        return read_table(spark, path)
    raise UnknownOutputFormat(fmt)


def as_records(df: DataFrame, fmt: str) -> DataFrame:
    """Any sink's rows as the seven-field bronze record (CSV's JSON text back to a map)."""
    if fmt == "csv":
        df = df.withColumn("meta_data", F.from_json("meta_data_json", schemas.RECORD["meta_data"].dataType))
    return df.select(*schemas.RECORD_COLUMNS)


# ---------------------------------------------------------------- manifests


def file_manifest(landed: DataFrame) -> DataFrame:
    """One row per data file of a read-back sink: its path, folder values and records.

    ``landed`` must be a file sink read back through its root, so the files listed are
    those of committed writes only.
    """
    return landed.select("_metadata.file_path", *LAYOUT).groupBy("file_path", *LAYOUT).agg(
        F.count(F.lit(1)).alias("records")
    )


def folder_counts(landed: DataFrame) -> DataFrame:
    """Records per layout folder."""
    return landed.groupBy(*LAYOUT).agg(F.count(F.lit(1)).alias("records"))
