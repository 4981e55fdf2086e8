"""Audits of what was landed: gaps, unexpected and duplicated keys, legacy repair.

A landed message is identified by its message key ``(topic_id, subscription_id,
message_id)``. Both sides of every comparison are reduced to one row per key before
they meet, so the joins shuffle distinct keys, not deliveries, and a key held by many
rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.functions import columns as C
from bronzeflow.functions import udfs
from bronzeflow.operators.routing import ACCEPT
KEY = ["topic_id", "subscription_id", "message_id"]


def json_sink_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions landed by the JSON file sink: output_format 'json' or null."""
    fmt = F.col("output_format")
    return subscriptions.where(fmt.isNull() | (fmt == "json"))


def expected_keys(routed: DataFrame) -> DataFrame:
    """Message keys that should have landed: one row per key with accepted deliveries."""
    return (
        routed.where(F.col("route") == ACCEPT)
        .groupBy(*KEY)
        .agg(F.min("publish_time").alias("publish_time"), F.count(F.lit(1)).alias("deliveries"))
    )


def landed_keys(legacy: DataFrame) -> DataFrame:
    """Message keys the landed files hold, with their row count and publish date."""
    return (
        legacy.where(F.col("message_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(C.parse_publish_text("publish_time")).alias("landed_publish_time"),
        )
    )


def unlanded_messages(expected: DataFrame, landed: DataFrame) -> DataFrame:
    return expected.join(landed.select(*KEY), KEY, "left_anti").select(*KEY, "publish_time", "deliveries")


def landed_not_expected(landed: DataFrame, routed: DataFrame) -> DataFrame:
    """Landed keys current routing would not accept, with the route it gives them."""
    routes = routed.groupBy(*KEY).agg(
        F.max(F.col("route") == F.lit(ACCEPT)).alias("_accepted"),
        F.min_by(F.struct("route", "reason"), F.col("ack_id")).alias("_r"),
    )
    extra = landed.join(routes, KEY, "left").where(~F.coalesce("_accepted", F.lit(False)))
    return extra.select(
        *KEY,
        F.coalesce(F.col("_r.route"), F.lit("no_delivery")).alias("route"),
        F.col("_r.reason").alias("reason"),
        "rows",
    )


RECONCILED = ("expected", "landed", "missing", "unexpected", "duplicated", "landed_rows")


def landing_reconciliation(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Expected and landed keys meet in one full outer join on the message key; each joined
    row then counts for its expected and for its landed day, so the input is routed once."""
    exp = expected.select(*KEY, C.utc_date("publish_time").alias("publish_date"), F.lit(True).alias("_exp"))
    lan = landed.select(
        *KEY, C.utc_date("landed_publish_time").alias("_landed_date"), "rows", F.lit(True).alias("_lan")
    )
    is_exp, is_lan = F.col("_exp").isNotNull(), F.col("_lan").isNotNull()
    of_day = lambda date, **counts: F.struct(
        F.col(date).alias("publish_date"), *(F.lit(counts.get(c, 0)).cast("long").alias(c) for c in RECONCILED)
    )
    parts = F.array(
        F.when(is_exp, of_day("publish_date", expected=1, missing=(~is_lan).cast("long"))),
        F.when(
            is_lan,
            of_day(
                "_landed_date",
                landed=1,
                unexpected=(~is_exp).cast("long"),
                duplicated=(F.col("rows") >= 2).cast("long"),
                landed_rows=F.col("rows"),
            ),
        ),
    )
    days = exp.join(lan, KEY, "full").select("subscription_id", F.explode(parts).alias("_day")).where("_day is not null")
    return days.groupBy("subscription_id", F.col("_day.publish_date").alias("publish_date")).agg(
        *(F.sum(F.col("_day")[c]).alias(c) for c in RECONCILED)
    )


def unlanded_by_hour(expected: DataFrame, landed: DataFrame) -> DataFrame:
    exp = expected.select(*KEY, C.utc_hour("publish_time").alias("hour"))
    flagged = exp.join(landed.select(*KEY, F.lit(True).alias("_lan")), KEY, "left")
    return (
        flagged.groupBy("subscription_id", "hour")
        .agg(
            F.sum(F.when(F.col("_lan").isNull(), 1).otherwise(0)).cast("long").alias("missing"),
            F.count(F.lit(1)).alias("expected"),
        )
        .where(F.col("missing") >= 1)
        .select("subscription_id", "hour", "missing", "expected", (F.col("missing") / F.col("expected")).alias("share"))
    )


def duplicate_landings(legacy: DataFrame) -> DataFrame:
    d = F.col("data")
    return (
        legacy.where(F.col("message_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_path").alias("files"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
            F.count(d).alias("_nonnull"),
            F.min(d).alias("_min"),
            F.max(d).alias("_max"),
        )
        .where(F.col("copies") >= 2)
        .select(
            *KEY,
            "copies",
            "files",
            "first_file",
            "last_file",
            (
                (F.col("_nonnull") == 0)
                | ((F.col("_nonnull") == F.col("copies")) & (F.col("_min") == F.col("_max")))
            ).alias("same_data"),
        )
    )


_LEGACY_FIELDS = ["data", "message_id", "meta_data", "topic_id", "subscription_id", "publish_time", "publish_date"]


def legacy_null_records(legacy: DataFrame) -> DataFrame:
    is_null = F.lit(True)
    for c in _LEGACY_FIELDS:
        is_null = is_null & F.col(c).isNull()
    return (
        legacy.groupBy("file_path")
        .agg(
            F.sum(F.when(is_null, 1).otherwise(0)).cast("long").alias("null_records"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("null_records") >= 1)
    )


def dedupe_landed(legacy: DataFrame) -> DataFrame:
    """One legacy record per key: least file_path, then least data (nulls last)."""
    cols = ["file_path", *_LEGACY_FIELDS]
    order = F.struct(F.col("file_path"), F.col("data").isNull(), F.col("data"))
    return (
        legacy.where(F.col("message_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.min_by(F.struct(*cols), order).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def legacy_landing_repair(legacy: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Restate legacy records: Python-literal payload to JSON text, text times to timestamps."""
    flags = subscriptions.select("subscription_id", F.col("decompress").alias("_dec"))
    rows = legacy.where(F.col("message_id").isNotNull()).join(flags, "subscription_id", "left")
    rows = rows.withColumn("_p", udfs.literal_payload(F.col("data"), F.coalesce(F.col("_dec"), F.lit(False))))
    ts = C.parse_publish_text("publish_time")
    return rows.select(
        "file_path",
        "message_id",
        "subscription_id",
        "topic_id",
        F.col("_p.text").alias("data"),
        F.col("_p.error").alias("error"),
        "meta_data",
        ts.alias("publish_time"),
        C.utc_date(ts).alias("publish_date"),
    )


def complete_landing(legacy: DataFrame, accepted: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One record for every message that the older sink landed or should have landed.

    The first landed copy whose payload can be read is kept (``landed``). A message without
    one is ``restored`` from its first accepted delivery; if there is none either, its record
    is ``damaged`` and has no data. Copies and deliveries meet in one aggregate per message.
    """
    subs = json_sink_subscriptions(subscriptions).select(
        "subscription_id", "topic_id", F.coalesce("decompress", F.lit(False)).alias("_zipped")
    )
    copies = legacy.where(F.col("message_id").isNotNull()).drop("topic_id").join(subs, "subscription_id")
    copies = copies.withColumn("_text", udfs.literal_payload(F.col("data"), F.col("_zipped"))["text"])
    no_text, no_time = F.lit(None).cast("string"), F.lit(None).cast("timestamp")

    def candidate(source, text, meta, file, at, tie, landed_time, delivered_time):
        order = F.struct(source.alias("source"), file.alias("file"), at.alias("at"), tie.alias("tie"))
        record = F.struct(text.alias("data"), meta.alias("meta_data"))
        times = landed_time.alias("landed_time"), delivered_time.alias("delivered_time")
        return ["topic_id", "subscription_id", "message_id", order.alias("order"), record.alias("record"), *times]

    c = F.col
    landed = copies.select(
        *candidate(
            F.when(c("_text").isNotNull(), 1).otherwise(3), c("_text"), c("meta_data"), c("file_path"), no_time, c("data"),
            C.parse_publish_text("publish_time"), no_time,
        )
    )
    delivered = accepted.join(subs.select("subscription_id"), "subscription_id", "left_semi").select(
        *candidate(F.lit(2), c("text"), c("attributes"), no_text, c("received_at"), c("ack_id"), no_time, c("publish_time"))
    )
    first_delivery = F.when(c("order.source") == 2, c("order"))
    messages = landed.unionByName(delivered).groupBy(*KEY).agg(
        F.min("order.source").alias("source"),
        F.min_by("record", "order").alias("record"),
        F.coalesce(F.min("landed_time"), F.min_by("delivered_time", first_delivery)).alias("publish_time"),
    )
    return messages.select(
        "topic_id",
        "subscription_id",
        "message_id",
        F.element_at(F.array(*map(F.lit, ("landed", "restored", "damaged"))), c("source")).alias("source"),
        "record.data",
        "record.meta_data",
        "publish_time",
        C.utc_date("publish_time").alias("publish_date"),
    )


def drop_redeliveries(records: DataFrame, order_cols=("received_at", "ack_id"), keep=None) -> DataFrame:
    """One row per message key: the delivery first in ``order_cols`` (an aggregate, not a window)."""
    keep = keep or [c for c in records.columns if c not in KEY]
    return (
        records.groupBy(*KEY)
        .agg(F.min_by(F.struct(*keep), F.struct(*order_cols)).alias("_r"))
        .select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in keep])
    )
