"""Deliveries that another system stored, in any format Spark reads and under other names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bronzeflow import schemas
from bronzeflow.session import ship_package
from bronzeflow.sources.tables import ANY_AGE

# What routing and landing read; the other delivery columns are null when not mapped.
NEEDED = ("ack_id", "message_id", "subscription_id", "publish_time", "attributes", "data")
# Files opened at the start to see which columns they have.
FILES_LOOKED_AT = 8


class IncompleteMapping(ValueError):
    """A mapping lacks a needed column, or names one that the files don't have."""


@dataclass(frozen=True)
class MappedFiles:
    """A folder of deliveries and how to read them.

    ``fields`` declares the files' own columns that are used, as in a table definition.
    ``columns`` gives each delivery column as SQL over them, such as ``unbase64(body)``.
    """

    path: str
    format: str
    fields: str
    columns: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)

    def _mapped(self, rows: DataFrame) -> DataFrame:
        null = F.lit(None)
        each = [F.expr(self.columns[f.name]) if f.name in self.columns else null for f in schemas.DELIVERY]
        return rows.select(*(c.cast(f.dataType).alias(f.name) for c, f in zip(each, schemas.DELIVERY, strict=True)))

    def _names(self, spark: SparkSession, files: list[str]) -> list[str]:
        """Columns of some of the files."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.format.lower() != "json":
            return reader.load(files).columns
        # Only the outer members count: those of attribute maps may differ in case alone, which no schema can hold.
        rows = reader.option("singleVariantColumn", "row").load(files)
        names = rows.select(F.explode(F.expr("map_keys(cast(row as map<string,variant>))")).alias("name"))
        return [r.name for r in names.distinct().collect()]

    def read(self, spark: SparkSession) -> DataFrame:
        """The deliveries there are now, once the mapping is known to fit the files."""
        if missing := [c for c in NEEDED if c not in self.columns]:
            raise IncompleteMapping(f"no mapping for {missing}")
        if unknown := set(self.columns) - set(schemas.DELIVERY.fieldNames()):
            raise IncompleteMapping(f"deliveries have no columns {sorted(unknown)}")
        reader = spark.read.format(self.format).options(**self.options)
        rows = reader.schema(self.fields).load(self.path)
        if files := sorted(rows.inputFiles())[:FILES_LOOKED_AT]:
            there = {c.lower() for c in self._names(spark, files)}
            if absent := [c for c in StructType.fromDDL(self.fields).fieldNames() if c.lower() not in there]:
                raise IncompleteMapping(f"files below {self.path} have no columns {absent}")
        return self._mapped(rows)

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The same deliveries as an unbounded stream."""
        self.read(spark)
        ship_package(spark)
        reader = spark.readStream.format(self.format).options(**self.options).option("maxFileAge", ANY_AGE)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return self._mapped(reader.schema(self.fields).load(self.path))
