"""Hourly figures of devices from readings that are kept as typed, nested values.

A reading's payload is a variant. Its members are read by path on the JVM, and one that has
another type than asked for is ignored without losing the reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bronzeflow.functions import columns as C
from bronzeflow.functions import udfs

READING = "subscription_id string, message_id string, publish_time timestamp, device_id string, payload variant"
HOURLY_KEY = ["subscription_id", "device_id", "hour"]
HOURLY_PARTIAL = (
    "subscription_id string, device_id string, hour timestamp, messages long, temps long, temp_sum double, "
    "temp_min double, temp_max double, samples long, sample_max double, faults long"
)


def member(payload, path: str, kind: str) -> Column:
    """The member at ``path`` when it is stored as ``kind`` (as ``schema_of_variant`` names it)."""
    stored = F.schema_of_variant(F.try_variant_get(payload, path, "variant"))
    return F.when(stored == kind, F.try_variant_get(payload, path, "string"))


def number(payload, path: str = "$") -> Column:
    """The member at ``path`` as a double when it is a number that fits one; numbers in texts are none."""
    stored = F.schema_of_variant(F.try_variant_get(payload, path, "variant"))
    value = F.try_variant_get(payload, path, "double")
    return F.when(stored.rlike("^(BIGINT|DOUBLE|DECIMAL)") & (F.abs(value) < float("inf")), value)


def read_readings(messages: DataFrame) -> DataFrame:
    """Messages (subscription_id, message_id, publish_time, data) of objects that name a device."""
    typed = messages.withColumn("payload", udfs.typed_payload("data")).withColumn("device_id", member("payload", "$.device_id", "STRING"))
    return typed.where("device_id is not null").select("subscription_id", "message_id", "publish_time", "device_id", "payload")


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Figures per device and hour of publishing that can be added to those of other readings."""
    samples = F.filter(F.transform(F.try_variant_get("payload", "$.samples", "array<variant>"), lambda x: number(x)), lambda x: x.isNotNull())
    values = readings.select(
        "subscription_id",
        "device_id",
        C.utc_hour("publish_time").alias("hour"),
        number("payload", "$.temp_c").alias("temp"),
        F.coalesce(samples, F.array().cast("array<double>")).alias("samples"),
        member("payload", "$.fault.code", "STRING").alias("fault"),
    )
    return values.groupBy(*HOURLY_KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("temp").alias("temps"),
        F.sum("temp").alias("temp_sum"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.sum(F.size("samples")).alias("samples"),
        F.max(F.array_max("samples")).alias("sample_max"),
        F.count("fault").alias("faults"),
    )


def hourly_metrics(partials: DataFrame) -> DataFrame:
    """Figures per device and hour over all partials."""
    total = lambda name: F.sum(name).alias(name)
    return partials.groupBy(*HOURLY_KEY).agg(
        total("messages"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        (F.sum("temp_sum") / F.nullif(F.sum("temps"), F.lit(0))).alias("temp_avg"),
        total("samples"),
        F.max("sample_max").alias("sample_max"),
        total("faults"),
    )


def outages(seen: DataFrame, gap_hours: float) -> DataFrame:
    """Times over which a device sent nothing for more than ``gap_hours``.

    ``seen`` has subscription_id, ordering_key (the device) and publish_time, in any order and
    with repeats. A device still silent at its subscription's latest time has no ``back_at``.

    No two times within a stretch as long as the gap can be further apart than that, so only the
    first and the last of each stretch are compared: a busy device leaves as few rows as a quiet one.
    """
    stretch = C.utc_floor("publish_time", max(int(gap_hours * 3600), 1))
    ends = seen.groupBy("subscription_id", "ordering_key", stretch.alias("stretch")).agg(
        F.min("publish_time").alias("first"), F.max("publish_time").alias("last")
    )
    # One row per subscription: joined by shuffle, all devices of a subscription would meet in one task.
    latest = F.broadcast(ends.groupBy("subscription_id").agg(F.max("last").alias("latest")))
    in_order = Window.partitionBy("subscription_id", "ordering_key").orderBy("stretch")
    silences = (
        ends.where("ordering_key <> ''")
        .withColumn("back_at", F.lead("first").over(in_order))
        .join(latest, "subscription_id")
        .withColumn("silent_seconds", C.seconds_between(F.coalesce("back_at", "latest"), F.col("last")))
    )
    long = silences.where(F.col("silent_seconds") > gap_hours * 3600)
    return long.select("subscription_id", "ordering_key", F.col("last").alias("last_seen"), "back_at", "silent_seconds")
