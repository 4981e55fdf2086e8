"""Delivery-level reports: volumes, latency, redelivery, attributes and payload shape.

All are plain aggregations. Distinct counts over message ids are planned by Spark as a
two-level aggregation (partial per key first), and message-level measures are reduced
per message before the report grouping, so a hot tenant or subscription is combined
map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzeflow.functions import columns as C
from bronzeflow.functions import udfs
from bronzeflow.operators.routing import ACCEPT, DEADLETTER

# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def tenant_daily_volume(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.select(
            "subscription_id",
            C.utc_date("publish_time").alias("publish_date"),
            C.tenant("attributes").alias("tenant_id"),
            "message_id",
            F.coalesce(F.octet_length("data"), F.lit(0)).cast("long").alias("size"),
        )
        .groupBy("subscription_id", "publish_date", "tenant_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("message_id").alias("messages"),
            F.sum("size").cast("long").alias("bytes"),
        )
    )


def deadletter_daily(routed: DataFrame) -> DataFrame:
    day = routed.select(
        "subscription_id", C.utc_date("publish_time").alias("publish_date"), "message_id", "route", "reason"
    )
    totals = day.groupBy("subscription_id", "publish_date").agg(F.count(F.lit(1)).alias("_all"))
    dead = (
        day.where(F.col("route") == DEADLETTER)
        .groupBy("subscription_id", "publish_date", "reason")
        .agg(F.count(F.lit(1)).alias("dead_letters"), F.countDistinct("message_id").alias("messages"))
    )
    return dead.join(totals, ["subscription_id", "publish_date"]).select(
        "subscription_id",
        "publish_date",
        "reason",
        "dead_letters",
        "messages",
        (F.col("dead_letters") / F.col("_all")).alias("share"),
    )


def publish_latency_quantiles(deliveries: DataFrame) -> DataFrame:
    per_message = deliveries.groupBy("subscription_id", "message_id").agg(
        C.seconds_between(F.min("received_at"), F.min("publish_time")).alias("latency")
    )
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        per_message.groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("subscription_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def late_deliveries(deliveries: DataFrame, threshold_s: float) -> DataFrame:
    delay = C.seconds_between("received_at", "publish_time")
    return deliveries.withColumn("delay_s", delay).where(F.col("delay_s") > F.lit(float(threshold_s)))


def late_arrivals(deliveries: DataFrame, threshold_s: float = 3600) -> DataFrame:
    return (
        late_deliveries(deliveries, threshold_s)
        .groupBy("subscription_id", C.utc_date("publish_time").alias("publish_date"))
        .agg(
            F.count(F.lit(1)).alias("late"),
            F.countDistinct("message_id").alias("late_messages"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def hot_ordering_keys(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The k ordering keys with most deliveries: a top-k over per-key counts.

    The total is a scalar subquery, and the top-k is taken per partition before one
    small merge (Spark's TakeOrderedAndProject), so no task sees more than k rows per
    partition.
    """
    total = deliveries.agg(F.count(F.lit(1)).cast("double")).scalar()
    keyed = deliveries.where(F.col("ordering_key").isNotNull() & (F.col("ordering_key") != ""))
    top = (
        keyed.groupBy("ordering_key")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .orderBy(F.col("deliveries").desc(), F.col("ordering_key").asc())
        .limit(int(k))
    )
    w = Window.orderBy(F.col("deliveries").desc(), F.col("ordering_key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "ordering_key",
        "deliveries",
        (F.col("deliveries") / total).alias("share"),
    )


def approx_distinct_tenants(deliveries: DataFrame) -> DataFrame:
    """Deliveries and distinct tenant values per subscription and day.

    Counted exactly in two map-side combined steps: distinct (subscription, day, tenant)
    first, then one count per subscription and day. A sketch (HyperLogLog) misses its
    relative error bound on small groups, where register collisions cost a whole
    tenant; the distinct triples are few next to the deliveries, so the exact count
    shuffles little more than a sketch would.
    """
    per_tenant = deliveries.groupBy(
        "subscription_id", C.utc_date("publish_time").alias("publish_date"), C.tenant("attributes").alias("_tenant")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_tenant.groupBy("subscription_id", "publish_date").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count("_tenant").cast("double").alias("tenants_est"),
    )


def payload_size_quantiles(deliveries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    topics = subscriptions.select("subscription_id", "topic_id")
    per_message = (
        deliveries.where(F.col("data").isNotNull())
        .join(topics, "subscription_id")
        .groupBy("topic_id", "message_id")
        .agg(F.max(F.octet_length("data")).cast("long").alias("size"))
    )
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        per_message.groupBy("topic_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("max_bytes"), q.alias("_q"))
        .select(
            "topic_id",
            "n",
            "max_bytes",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def event_type_mix(deliveries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct messages per topic and event type, and their share of the topic.

    Each message key counts once; when its deliveries disagree on the event type (one of
    them without attributes, say), the greatest non-null value is taken.
    """
    topics = subscriptions.select("subscription_id", "topic_id")
    per_message = (
        deliveries.join(topics, "subscription_id")
        .groupBy("topic_id", "message_id")
        .agg(F.max(C.attribute("attributes", "eventType")).alias("event_type"))
    )
    mix = per_message.groupBy("topic_id", "event_type").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("topic_id")
    return mix.select(
        "topic_id", "event_type", "messages", (F.col("messages") / F.sum("messages").over(w)).alias("share")
    )


def attribute_key_profile(deliveries: DataFrame) -> DataFrame:
    pairs = deliveries.where(F.col("attributes").isNotNull()).select(
        "subscription_id", F.explode("attributes").alias("attr_key", "value")
    )
    return pairs.groupBy("subscription_id", "attr_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("null_values"),
        F.countDistinct("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
    )


def redelivery_stats(deliveries: DataFrame) -> DataFrame:
    per_message = deliveries.groupBy("subscription_id", "message_id").agg(
        F.count(F.lit(1)).alias("n"),
        C.seconds_between(F.max("received_at"), F.min("received_at")).alias("gap"),
        F.max("delivery_attempt").alias("attempt"),
    )
    return per_message.groupBy("subscription_id").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("long").alias("redelivered"),
        F.max("n").cast("long").alias("max_deliveries"),
        F.max("attempt").cast("int").alias("max_attempt"),
        F.avg(F.when(F.col("n") >= 2, F.col("gap"))).alias("mean_gap_s"),
    )


def route_summary(routed: DataFrame) -> DataFrame:
    return routed.groupBy("subscription_id", "route", "reason").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("message_id").alias("messages")
    )


def decode_error_summary(decoded: DataFrame) -> DataFrame:
    """Per subscription and decode error: deliveries, messages, raw bytes and an example."""
    return (
        decoded.where(F.col("error").isNotNull())
        .groupBy("subscription_id", "error")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("message_id").alias("messages"),
            F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).cast("long").alias("raw_bytes"),
            F.min("message_id").alias("example_message_id"),
        )
    )


def payload_shapes(accepted: DataFrame) -> DataFrame:
    """Accepted rows with ``json_type``, ``members`` and ``member_types`` of their payload."""
    return accepted.withColumn("_shape", udfs.json_shape(F.col("text"))).select(
        "*",
        F.col("_shape.json_type").alias("json_type"),
        F.col("_shape.members").alias("members"),
        F.col("_shape.member_types").alias("member_types"),
    ).drop("_shape")


def payload_key_profile(shaped: DataFrame) -> DataFrame:
    """Members of each topic's payload objects; every object also adds a row without a member,
    so objects are counted in the same pass."""
    objects = shaped.where(F.col("json_type") == "object")
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    members = F.concat(F.map_entries("member_types"), whole)
    prof = objects.select("topic_id", F.inline(members).alias("member", "type")).groupBy("topic_id", "member").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("type") == "null", 1).otherwise(0)).cast("long").alias("null_records"),
        F.array_sort(F.collect_set("type")).alias("types"),
    )
    in_topic = F.max(F.when(F.col("member").isNull(), F.col("records"))).over(Window.partitionBy("topic_id"))
    return prof.withColumn("share", F.col("records") / in_topic).where(F.col("member").isNotNull()).select(
        "topic_id", "member", "records", "null_records", "types", "share"
    )


def payload_field(accepted: DataFrame, field: str = "k") -> DataFrame:
    """Accepted rows with ``value`` and ``status`` of one integral payload field."""
    return accepted.withColumn("_f", udfs.int_field(F.col("text"), field)).select(
        "*", F.col("_f.value").alias("value"), F.col("_f.status").alias("status")
    ).drop("_f")


def tenant_key_anomalies(deliveries: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Deliveries that miss their allow-list only by key case, value case/space, or ''."""
    from bronzeflow.operators.routing import allowlist_entries
    entries = allowlist_entries(allowlist)
    listed_subs = entries.select("subscription_id").distinct()
    exact = entries.select(
        F.col("subscription_id").alias("_x_sub"), F.col("tenant_id").alias("_x_tenant"), F.lit(True).alias("_exact")
    )
    norm = (
        entries.select("subscription_id", _normalize(F.col("tenant_id")).alias("_n_tenant"))
        .distinct()
        .select(F.col("subscription_id").alias("_n_sub"), "_n_tenant", F.lit(True).alias("_loose"))
    )
    d = deliveries.join(listed_subs, "subscription_id", "left_semi")
    d = d.select(
        "subscription_id",
        "attributes",
        C.tenant("attributes").alias("tenant"),
        F.filter(F.map_keys("attributes"), lambda k: (F.lower(k) == "tenantid") & (k != "tenantId")).alias("_variants"),
    )
    d = d.join(
        exact,
        (F.col("subscription_id") == F.col("_x_sub")) & (F.col("tenant") == F.col("_x_tenant")),
        "left",
    ).join(
        norm,
        (F.col("subscription_id") == F.col("_n_sub")) & (_normalize(F.col("tenant")) == F.col("_n_tenant")),
        "left",
    )
    has_key = C.has_attribute("attributes", "tenantId")
    key_case = ~has_key & (F.coalesce(F.size("_variants"), F.lit(0)) > 0)
    variant_value = F.array_min(F.transform("_variants", lambda k: F.col("attributes")[k]))
    kind = (
        F.when(key_case, F.lit("key_case"))
        .when(F.col("tenant") == "", F.lit("empty"))
        .when(F.col("tenant").isNotNull() & F.col("_exact").isNull() & F.col("_loose").isNotNull(), F.lit("value_variant"))
    )
    example = F.when(key_case, variant_value).otherwise(F.col("tenant"))
    return (
        d.select("subscription_id", kind.alias("kind"), example.alias("example"))
        .where(F.col("kind").isNotNull())
        .groupBy("subscription_id", "kind")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("example").alias("example"))
    )


def _normalize(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
