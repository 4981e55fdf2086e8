"""Records landed run by run, with a table that tells what each file holds.

The figures of a run's files are taken when the run has written them, from the one column they
need. Listing files, or handing a run's files to the next job, then reads no data file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.sinks.runs import read_runs, write_run

_FIGURES = (
    "run_date date, file_path string, topic_id string, subscription_id string, publish_date date, "
    "records long, first_publish timestamp, last_publish timestamp"
)


def land_run(records: DataFrame, table: str, run_date: str) -> None:
    """Land the records of one day's run, and then the figures of its files.

    A run that is complete is left as it is; one that was stopped between the two steps only
    gets its figures.
    """
    spark = records.sparkSession
    folder = write_run(records, f"{table}/records", run_date, schemas.LAYOUT_COLUMNS)
    landed = spark.read.schema(schemas.RECORD).parquet(folder)
    files = landed.select("_metadata.file_path", *schemas.LAYOUT_COLUMNS, "publish_time")
    figures = files.groupBy("file_path", *schemas.LAYOUT_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )
    write_run(figures.select(F.lit(run_date).cast("date").alias("run_date"), "*"), f"{table}/files", run_date)


def landed_files(spark: SparkSession, table: str, run_date: str | None = None) -> DataFrame:
    """Files of all runs, or of one, with their folder, number of records and time span."""
    return read_runs(spark, f"{table}/files", _FIGURES, None if run_date is None else [run_date])
