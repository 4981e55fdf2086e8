"""Tenant routing, payload decoding and the bronze envelope.

Every delivery is labelled ``accept``, ``drop`` or ``deadletter``; the first rule that
matches wins:

1. the subscription has an allow-list and the delivery has no tenant -> deadletter,
   ``missing_tenant``;
2. the subscription has an allow-list that does not hold the tenant -> drop, without
   looking at the payload (so a corrupt payload of an unlisted tenant is dropped);
3. the payload fails to decode -> deadletter, with the decode error (``bad_zip``,
   ``too_large``, ``bad_utf8`` or ``bad_json`` for zipped subscriptions, ``bad_utf8``
   for plain ones);
4. anything else, a null payload included -> accept.

The tenant is ``attributes['tenantId']`` matched exactly (case, white space and Unicode
count; ``''`` is a tenant). Settings and allow-lists are small tables, which Spark broadcasts, so routing adds no shuffle of the deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.functions import columns as C
from bronzeflow.functions import udfs
ACCEPT = "accept"
DROP = "drop"
DEADLETTER = "deadletter"
MISSING_TENANT = "missing_tenant"

SETTINGS_COLUMNS = [
    "subscription_id",
    "topic_id",
    "decompress",
    "output_format",
    "memory_quota",
    "flow_control",
    "patrol_interval",
    "job_name",
    "folder_path",
]


def allowlist_entries(allowlist: DataFrame) -> DataFrame:
    """Distinct ``(subscription_id, tenant_id)`` pairs; an entry listed twice counts once."""
    return allowlist.select("subscription_id", "tenant_id").where(F.col("tenant_id").isNotNull()).distinct()


def subscription_settings(subscriptions: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Settings per subscription plus ``filtered``: whether it has any allow-list entry."""
    listed = allowlist.select("subscription_id").distinct().withColumn("filtered", F.lit(True))
    return (
        subscriptions.select(*SETTINGS_COLUMNS)
        .join(listed, "subscription_id", "left")
        .withColumn("filtered", F.coalesce(F.col("filtered"), F.lit(False)))
    )


def with_settings(
    deliveries: DataFrame, settings: DataFrame, bound: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Deliveries of known subscriptions, with their settings columns.

    ``how="left"`` keeps deliveries of unknown subscriptions with null settings. Settings are the
    side to broadcast: left to size estimates, a micro-batch of deliveries looks smaller than they do.
    """
    return deliveries.join(F.broadcast(settings), "subscription_id", how)


def mark_listed(df: DataFrame, allowlist: DataFrame, tenant_col: str = "tenant") -> DataFrame:
    """Add ``listed``: the subscription's allow-list holds the delivery's tenant."""
    entries = allowlist_entries(allowlist).select(
        F.col("subscription_id").alias("_al_sub"),
        F.col("tenant_id").alias("_al_tenant"),
        F.lit(True).alias("_al_listed"),
    )
    joined = df.join(
        entries,
        (F.col("subscription_id") == F.col("_al_sub")) & (F.col(tenant_col) == F.col("_al_tenant")),
        "left",
    )
    return joined.withColumn("listed", F.coalesce(F.col("_al_listed"), F.lit(False))).drop(
        "_al_sub", "_al_tenant", "_al_listed"
    )


def decode_columns(df: DataFrame, skip: Column | None = None, unzip=None) -> DataFrame:
    """Add ``text`` (decoded payload) and ``error`` (decode error name) from ``data``.

    Zipped subscriptions are unzipped by an Arrow UDF, plain ones are checked as strict
    UTF-8 on the JVM. Rows where ``skip`` holds are passed to the UDF as null.
    """
    unzip = unzip or udfs.unzip_payload
    zipped = F.col("decompress")
    if skip is not None:
        zipped = zipped & ~skip
    plain_text = C.payload_text("data")
    out = df.withColumn("_unzipped", unzip(F.when(zipped, F.col("data"))))
    return (
        out.withColumn(
            "text", F.when(F.col("decompress"), F.col("_unzipped.text")).otherwise(plain_text)
        )
        .withColumn(
            "error",
            F.when(F.col("decompress"), F.col("_unzipped.error")).otherwise(
                F.when(F.col("data").isNotNull() & plain_text.isNull(), F.lit("bad_utf8"))
            ),
        )
        .drop("_unzipped")
    )


def route_deliveries(
    deliveries: DataFrame,
    subscriptions: DataFrame,
    allowlist: DataFrame,
    max_member_bytes: int | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Route every delivery of a known subscription.

    Returns the delivery columns plus the subscription's settings, ``tenant``, ``route``,
    ``reason`` (dead letters only) and ``text``, the decoded payload. Works on batch and
    streaming inputs alike. With ``keep_unknown`` deliveries of unknown subscriptions are
    kept too, undecoded, with ``known`` false and null settings, route and reason.
    """
    settings = subscription_settings(subscriptions, allowlist)
    if keep_unknown:
        settings = settings.withColumn("known", F.lit(True))
        df = with_settings(deliveries, settings, bound=subscriptions, how="left")
        df = df.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
    else:
        df = with_settings(deliveries, settings, bound=subscriptions)
    df = df.withColumn("tenant", C.tenant("attributes"))
    df = mark_listed(df, allowlist)
    no_tenant = F.col("filtered") & F.col("tenant").isNull()
    unlisted = F.col("filtered") & ~F.col("listed")
    unzip = None if max_member_bytes is None else udfs.unzip_payload_limited(max_member_bytes)
    df = decode_columns(df, skip=no_tenant | unlisted, unzip=unzip)
    route = (
        F.when(no_tenant, F.lit(DEADLETTER))
        .when(unlisted, F.lit(DROP))
        .when(F.col("error").isNotNull(), F.lit(DEADLETTER))
        .otherwise(F.lit(ACCEPT))
    )
    reason = (
        F.when(no_tenant, F.lit(MISSING_TENANT))
        .when(unlisted, F.lit(None).cast("string"))
        .otherwise(F.col("error"))
    )
    if keep_unknown:
        route = F.when(F.col("known"), route)
        reason = F.when(F.col("known"), reason)
    return df.withColumn("route", route).withColumn("reason", reason).drop("error", "listed")


def mark_dropped(deliveries: DataFrame, subscriptions: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Deliveries of known subscriptions with ``dropped``: routing drops them for their tenant.

    No payload is looked at.
    """
    settings = subscription_settings(subscriptions, allowlist).select("subscription_id", "filtered")
    df = deliveries.join(settings, "subscription_id").withColumn("tenant", C.tenant("attributes"))
    dropped = F.col("filtered") & F.col("tenant").isNotNull() & ~F.col("listed")
    return mark_listed(df, allowlist).select(*deliveries.columns, dropped.alias("dropped"))


def newly_admitted(
    deliveries: DataFrame, before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Deliveries that the settings and allow-list ``before`` drop, and those ``after`` do not."""
    held_back = mark_dropped(deliveries, *before).where("dropped").drop("dropped")
    return mark_dropped(held_back, *after).where("not dropped").drop("dropped")


def route_labels(routed: DataFrame) -> DataFrame:
    return routed.select("ack_id", "message_id", "subscription_id", "route", "reason")


def bronze_records(routed: DataFrame) -> DataFrame:
    """Routed records for every delivery that is not dropped.

    Accepted rows carry the decoded payload text; dead letters carry null data, their
    reason and the original bytes in ``raw_data`` so they can be replayed.
    """
    accept = F.col("route") == F.lit(ACCEPT)
    return routed.where(F.col("route") != F.lit(DROP)).select(
        "ack_id",
        F.when(accept, F.col("text")).alias("data"),
        "message_id",
        F.col("attributes").alias("meta_data"),
        "topic_id",
        "subscription_id",
        "publish_time",
        C.utc_date("publish_time").alias("publish_date"),
        "route",
        "reason",
        F.when(~accept, F.col("data")).alias("raw_data"),
    )


def held_deliveries(records: DataFrame) -> DataFrame:
    """The dead letters among routed records, rebuilt as deliveries from their raw bytes.

    A routed sink keeps only the record, so receipt time, attempt and ordering key come
    back null (routing reads none of them); ``previous_reason`` is why each was held.
    """
    ack = F.col("ack_id") if "ack_id" in records.columns else F.lit(None).cast("string")
    return records.where(F.col("route") == F.lit(DEADLETTER)).select(
        ack.alias("ack_id"),
        "message_id",
        "subscription_id",
        "publish_time",
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("int").alias("delivery_attempt"),
        F.lit(None).cast("string").alias("ordering_key"),
        F.col("meta_data").alias("attributes"),
        F.col("raw_data").alias("data"),
        F.col("reason").alias("previous_reason"),
    )


def replay_deadletters(
    records: DataFrame,
    subscriptions: DataFrame,
    allowlist: DataFrame,
    max_member_bytes: int | None = None,
) -> DataFrame:
    """Route the dead letters of routed records again under the given settings.

    Run after a subscription's settings or allow-list change: each held delivery gets the
    route and reason it would get today, so the ones now accepted can be landed and the
    rest stay held. Dead letters of a subscription that is no longer configured cannot
    be routed; they are kept as dead letters with their previous reason, never dropped.
    Only the held rows are decoded again; no shuffle is added.
    """
    replayed = route_deliveries(held_deliveries(records), subscriptions, allowlist, max_member_bytes, keep_unknown=True)
    known = F.col("known")
    return (
        replayed.withColumn("route", F.when(known, F.col("route")).otherwise(F.lit(DEADLETTER)))
        .withColumn("reason", F.when(known, F.col("reason")).otherwise(F.col("previous_reason")))
        .drop("known")
    )


def replay_labels(replayed: DataFrame) -> DataFrame:
    """Per replayed dead letter: its key, why it was held and its route now."""
    return replayed.select(
        "ack_id", "message_id", "subscription_id", "publish_time", "previous_reason", "route", "reason"
    )


def accepted_records(routed: DataFrame, *extra: str) -> DataFrame:
    """The seven-field bronze record of every accepted delivery (plus ``extra`` columns)."""
    return routed.where(F.col("route") == F.lit(ACCEPT)).select(
        F.col("text").alias("data"),
        "message_id",
        F.col("attributes").alias("meta_data"),
        "topic_id",
        "subscription_id",
        "publish_time",
        C.utc_date("publish_time").alias("publish_date"),
        *extra,
    )


def envelope(deliveries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Wrap every delivery of a known subscription in the bronze record; no routing, no unzip."""
    subs = subscriptions.select("subscription_id", "topic_id")
    return deliveries.join(subs, "subscription_id", "inner").select(
        "ack_id",
        C.payload_text("data").alias("data"),
        "message_id",
        F.col("attributes").alias("meta_data"),
        "topic_id",
        "subscription_id",
        "publish_time",
        C.utc_date("publish_time").alias("publish_date"),
    )


def filter_tenants(deliveries: DataFrame, ids: list[str] | None) -> DataFrame:
    """Deliveries whose ``tenantId`` is one of ``ids`` exactly; an empty list keeps all."""
    out = deliveries.withColumn("tenant_id", C.tenant("attributes"))
    if ids:
        if not all(isinstance(i, str) for i in ids):
            raise TypeError("tenant ids must be strings")
        out = out.where(F.col("tenant_id").isin(list(ids)))
    return out


def filter_tenants_by_table(deliveries: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Deliveries whose tenant is listed for their subscription (a semi join)."""
    entries = allowlist_entries(allowlist).withColumnRenamed("tenant_id", "_al_tenant")
    d = deliveries.withColumn("tenant_id", C.tenant("attributes"))
    cond = (d["subscription_id"] == entries["subscription_id"]) & (d["tenant_id"] == entries["_al_tenant"])
    return d.join(entries, cond, "left_semi")


RECORD_COLUMNS = schemas.RECORD_COLUMNS


def record_json() -> Column:
    """The bronze record of a routed row as one JSON object text, nulls kept.

    ``data`` is the payload text as a JSON string, ``meta_data`` an object of the
    attributes, ``publish_time`` the UTC text with offset and ``publish_date`` the day.
    """
    return F.to_json(
        F.struct(
            F.col("text").alias("data"),
            F.col("message_id"),
            F.col("attributes").alias("meta_data"),
            F.col("topic_id"),
            F.col("subscription_id"),
            C.publish_text("publish_time").alias("publish_time"),
            F.date_format(C.utc_date("publish_time"), "yyyy-MM-dd").alias("publish_date"),
        ),
        {"ignoreNullFields": "false"},
    )
