"""Tables that grow by whole runs, each landed once.

Every attempt of a run writes into a folder of its own, ``run=<name>/attempt=<id>``. It counts
once Spark has marked it as complete, so a failed attempt is never read, and a run that is
complete is not written again. Nothing is replaced or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.session import list_files, path_exists

RUN = "run="


def run_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of every complete run by the run's name, in the order of names."""
    found = {}
    for run in sorted(name for name in list_files(spark, table) if name.startswith(RUN)):
        attempts = [f"{table}/{run}/{name}" for name in sorted(list_files(spark, f"{table}/{run}"))]
        complete = [folder for folder in attempts if path_exists(spark, f"{folder}/_SUCCESS")]
        if complete:
            found[run.removeprefix(RUN)] = complete[0]
    return found


def write_run(rows: DataFrame, table: str, run: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``rows`` as the run's share of the table unless it is there already; its folder."""
    written = run_folders(rows.sparkSession, table).get(run)
    if written is None:
        written = f"{table}/{RUN}{run}/attempt={uuid.uuid4().hex}"
        if partition_by:  # else every task writes a small file into every folder
            rows = rows.hint("rebalance", *map(F.col, partition_by))
        rows.write.partitionBy(*partition_by).parquet(written)
    return written


def read_runs(spark: SparkSession, table: str, schema, runs: list[str] | None = None) -> DataFrame:
    """Rows of all complete runs, or of some of them."""
    folders = [folder for run, folder in run_folders(spark, table).items() if runs is None or run in runs]
    none = spark.createDataFrame([], schema)
    if not folders:
        return none
    return spark.read.schema(none.schema).option("basePath", table).parquet(*folders).select(*none.columns)
