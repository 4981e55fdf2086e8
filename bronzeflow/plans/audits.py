"""Audits of the older JSON sink's landed records against current routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.operators import audit
from bronzeflow.operators import routing as R
from bronzeflow.sources import Tables


def _json_routed(t: Tables) -> DataFrame:
    subs = audit.json_sink_subscriptions(t.subscriptions).select("subscription_id")
    deliveries = t.deliveries.join(subs, "subscription_id", "left_semi")
    return R.route_deliveries(deliveries, t.subscriptions, t.allowlist)


def _expected_and_landed(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return audit.expected_keys(_json_routed(t)), audit.landed_keys(t.legacy_records), t


def unlanded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted message keys of JSON-sink subscriptions with no landed record."""
    expected, landed, _ = _expected_and_landed(spark, root)
    return audit.unlanded_messages(expected, landed)


def landed_not_expected(spark: SparkSession, root: str) -> DataFrame:
    """Landed keys current routing would not accept, with the route it gives them."""
    t = Tables(spark, root)
    r = _json_routed(t)
    return audit.landed_not_expected(audit.landed_keys(t.legacy_records), r)


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription and day: expected, landed, missing, unexpected and duplicated keys."""
    expected, landed, _ = _expected_and_landed(spark, root)
    return audit.landing_reconciliation(expected, landed)


def unlanded_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per subscription and publish hour: messages that never landed, out of those expected."""
    expected, landed, _ = _expected_and_landed(spark, root)
    return audit.unlanded_by_hour(expected, landed)


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Message keys the older sink landed more than once."""
    return audit.duplicate_landings(Tables(spark, root).legacy_records)


def legacy_null_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed files holding all-null records."""
    return audit.legacy_null_records(Tables(spark, root).legacy_records)


def dedupe_landed(spark: SparkSession, root: str) -> DataFrame:
    """The older sink's records compacted to one per message key."""
    return audit.dedupe_landed(Tables(spark, root).legacy_records)


def legacy_landing_repair(spark: SparkSession, root: str) -> DataFrame:
    """The older sink's records restated with JSON payload text and real timestamps."""
    t = Tables(spark, root)
    return audit.legacy_landing_repair(t.legacy_records, t.subscriptions)


def complete_legacy_landing(spark: SparkSession, root: str) -> DataFrame:
    """The older sink's files as one complete table: repaired, without copies, losses restored."""
    t = Tables(spark, root)
    accepted = _json_routed(t).where(F.col("route") == R.ACCEPT)
    return audit.complete_landing(t.legacy_records, accepted, t.subscriptions)


def drop_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """One accepted record per message key: the earliest delivery (ties: smallest ack id)."""
    t = Tables(spark, root)
    acc = R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist).where(F.col("route") == R.ACCEPT)
    rows = acc.select(*audit.KEY, "ack_id", "received_at", "publish_time", F.col("text").alias("data"))
    return audit.drop_redeliveries(rows, keep=["ack_id", "received_at", "publish_time", "data"])


# Reference SQL (DuckDB dialect) over the older sink's table, as tests of these audits.

DUPLICATE_LANDINGS_SQL = """
SELECT topic_id, subscription_id, message_id, COUNT(*) AS copies, COUNT(DISTINCT file_path) AS files,
       MIN(file_path) AS first_file, MAX(file_path) AS last_file,
       (COUNT(DISTINCT data) = 1 AND COUNT(data) = COUNT(*)) OR COUNT(data) = 0 AS same_data
FROM landed_records WHERE message_id IS NOT NULL
GROUP BY ALL HAVING COUNT(*) >= 2
"""

LEGACY_NULL_RECORDS_SQL = """
SELECT file_path,
       COUNT(*) FILTER (WHERE data IS NULL AND message_id IS NULL AND meta_data IS NULL AND topic_id IS NULL
                        AND subscription_id IS NULL AND publish_time IS NULL AND publish_date IS NULL) AS null_records,
       COUNT(*) AS rows
FROM landed_records GROUP BY ALL HAVING null_records > 0
"""
