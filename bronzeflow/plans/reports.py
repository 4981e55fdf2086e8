"""Operational reports over deliveries and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.functions import columns as C
from bronzeflow.operators import audit, profiles
from bronzeflow.operators import routing as R
from bronzeflow.operators.sequence import max_before, sort_globally
from bronzeflow.plans.routing import routed
from bronzeflow.sources import Tables


def tenant_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription, day and tenant value: deliveries, distinct messages and bytes."""
    return profiles.tenant_daily_volume(Tables(spark, root).deliveries)


def deadletter_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription, day and reason: dead letters, their messages and their share."""
    return profiles.deadletter_daily(routed(spark, root))


def publish_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency quantiles from publishing to first delivery, per subscription."""
    return profiles.publish_latency_quantiles(Tables(spark, root).deliveries)


def late_arrivals(spark: SparkSession, root: str, threshold_s: float = 3600) -> DataFrame:
    """Per subscription and day: deliveries that arrived long after publishing."""
    return profiles.late_arrivals(Tables(spark, root).deliveries, threshold_s)


def hot_ordering_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest ordering keys and their share of all deliveries."""
    return profiles.hot_ordering_keys(Tables(spark, root).deliveries, k)


def approx_distinct_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription and day: deliveries and an estimate of distinct tenant values."""
    return profiles.approx_distinct_tenants(Tables(spark, root).deliveries)


def payload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: approximate payload size quantiles and the exact maximum."""
    t = Tables(spark, root)
    return profiles.payload_size_quantiles(t.deliveries, t.subscriptions)


def event_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and eventType attribute: distinct messages and their share."""
    t = Tables(spark, root)
    return profiles.event_type_mix(t.deliveries, t.subscriptions)


def attribute_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription and attribute key: presence, null values, distinct values, longest value."""
    return profiles.attribute_key_profile(Tables(spark, root).deliveries)


def redelivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription: how much at-least-once delivery repeated itself."""
    return profiles.redelivery_stats(Tables(spark, root).deliveries)


def route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and distinct messages per subscription, route and reason."""
    return profiles.route_summary(routed(spark, root))


def decode_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription and decode error, without tenant routing."""
    t = Tables(spark, root)
    settings = t.subscriptions.select("subscription_id", "decompress")
    decoded = R.decode_columns(R.with_settings(t.deliveries, settings))
    return profiles.decode_error_summary(decoded)


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and top-level payload member: records, nulls, JSON types and share."""
    acc = routed(spark, root).where(F.col("route") == R.ACCEPT)
    return profiles.payload_key_profile(profiles.payload_shapes(acc))


def tenant_key_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that miss their allow-list only by case, white space or an empty tenant."""
    t = Tables(spark, root)
    return profiles.tenant_key_anomalies(t.deliveries, t.allowlist)


def ordering_key_order_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription and ordering key: deliveries received after a later-published one.

    The running maximum of publish time is computed over a global sort, so a hot
    ordering key is spread over many tasks instead of one window partition.
    """
    d = Tables(spark, root).deliveries.where(
        F.col("ordering_key").isNotNull() & (F.col("ordering_key") != "")
    ).select("subscription_id", "ordering_key", "received_at", "ack_id", "publish_time")
    group = ["subscription_id", "ordering_key"]
    s = sort_globally(d, group, ["received_at", "ack_id"])
    flagged = max_before(s, group, "publish_time", "_prev_max")
    is_break = F.when(F.col("_prev_max") > F.col("publish_time"), 1).otherwise(0)
    return flagged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(is_break).cast("long").alias("breaks")
    )


def daily_tenant_payload_totals(spark: SparkSession, root: str, field: str = "k") -> DataFrame:
    """For zipped, allow-listed subscriptions: accepted messages and the sum of a payload field.

    Per subscription, day and admitted tenant, one message per message key (the first
    delivery, as redelivery removal keeps it).
    """
    t = Tables(spark, root)
    zipped_listed = (
        t.subscriptions.where(F.col("decompress"))
        .select("subscription_id")
        .join(t.allowlist.select("subscription_id").distinct(), "subscription_id")
    )
    deliveries = t.deliveries.join(zipped_listed, "subscription_id", "left_semi")
    r = R.route_deliveries(deliveries, t.subscriptions, t.allowlist).where(F.col("route") == R.ACCEPT)
    # The field is read before redeliveries are removed, so the dedupe shuffles a number
    # per delivery instead of the payload text.
    valued = profiles.payload_field(r, field).select(*audit.KEY, "received_at", "ack_id", "publish_time", "tenant", "value")
    valued = audit.drop_redeliveries(valued, keep=["publish_time", "tenant", "value"])
    return valued.groupBy(
        "subscription_id", C.utc_date("publish_time").alias("publish_date"), F.col("tenant").alias("tenant_id")
    ).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("value").cast("long").alias("sum_k"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_without_k"),
    )


# Reference SQL (DuckDB dialect) stating what some of these reports return, over views
# named after the input tables. Tests compare the Spark jobs with them.

TENANT_DAILY_VOLUME_SQL = """
SELECT subscription_id,
       CAST(timezone('UTC', publish_time) AS DATE) AS publish_date,
       attributes['tenantId'] AS tenant_id,
       COUNT(*) AS deliveries,
       COUNT(DISTINCT message_id) AS messages,
       SUM(COALESCE(octet_length(data), 0)) AS bytes
FROM broker_messages
GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT subscription_id, message_id,
         CAST(timezone('UTC', publish_time) AS DATE) AS publish_date,
         (epoch_us(received_at) - epoch_us(publish_time)) / 1e6 AS delay_s
  FROM broker_messages
)
SELECT subscription_id, publish_date, COUNT(*) AS late, COUNT(DISTINCT message_id) AS late_messages,
       MAX(delay_s) AS max_delay_s
FROM d WHERE delay_s > 3600
GROUP BY ALL
"""

HOT_ORDERING_KEYS_SQL = """
WITH k AS (
  SELECT ordering_key, COUNT(*) AS deliveries FROM broker_messages
  WHERE ordering_key IS NOT NULL AND ordering_key <> '' GROUP BY ALL
), ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY deliveries DESC, ordering_key ASC) AS INTEGER) AS rank,
         ordering_key, deliveries,
         deliveries / (SELECT COUNT(*) FROM broker_messages) AS share
  FROM k
)
SELECT * FROM ranked WHERE rank <= 10
"""

ATTRIBUTE_KEY_PROFILE_SQL = """
WITH e AS (
  SELECT subscription_id, unnest(map_keys(attributes)) AS attr_key, unnest(map_values(attributes)) AS v
  FROM broker_messages WHERE attributes IS NOT NULL
)
SELECT subscription_id, attr_key, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE v IS NULL) AS null_values,
       COUNT(DISTINCT v) AS distinct_values,
       CAST(MAX(length(v)) AS INTEGER) AS max_chars
FROM e GROUP BY ALL
"""

REDELIVERY_STATS_SQL = """
WITH m AS (
  SELECT subscription_id, message_id, COUNT(*) AS n,
         (epoch_us(MAX(received_at)) - epoch_us(MIN(received_at))) / 1e6 AS gap_s
  FROM broker_messages GROUP BY ALL
), s AS (
  SELECT subscription_id, COUNT(*) AS deliveries, CAST(MAX(delivery_attempt) AS INTEGER) AS max_attempt
  FROM broker_messages GROUP BY ALL
)
SELECT s.subscription_id, s.deliveries, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE n >= 2) AS redelivered,
       MAX(n) AS max_deliveries, s.max_attempt,
       AVG(gap_s) FILTER (WHERE n >= 2) AS mean_gap_s
FROM s JOIN m USING (subscription_id)
GROUP BY s.subscription_id, s.deliveries, s.max_attempt
"""

EVENT_TYPE_MIX_SQL = """
WITH m AS (
  SELECT s.topic_id, d.message_id, MAX(d.attributes['eventType']) AS event_type
  FROM broker_messages d JOIN subscriptions s USING (subscription_id)
  GROUP BY ALL
), t AS (
  SELECT topic_id, COUNT(DISTINCT message_id) AS n FROM m GROUP BY ALL
)
SELECT m.topic_id, m.event_type, COUNT(DISTINCT m.message_id) AS messages,
       COUNT(DISTINCT m.message_id) / ANY_VALUE(t.n) AS share
FROM m JOIN t USING (topic_id)
GROUP BY m.topic_id, m.event_type
"""

ORDERING_KEY_ORDER_BREAKS_SQL = """
WITH d AS (
  SELECT subscription_id, ordering_key, publish_time,
         MAX(publish_time) OVER (PARTITION BY subscription_id, ordering_key ORDER BY received_at, ack_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM broker_messages WHERE ordering_key IS NOT NULL AND ordering_key <> ''
)
SELECT subscription_id, ordering_key, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE earlier_max > publish_time) AS breaks
FROM d GROUP BY ALL
"""
