"""Routing, envelope and payload jobs over the delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.functions import columns as C
from bronzeflow.functions import udfs
from bronzeflow.operators import profiles
from bronzeflow.operators import routing as R
from bronzeflow.session import cut_lineage, run_folder
from bronzeflow.sinks import files as S
from bronzeflow.sources import Tables, read_later_allowlist, read_later_subscriptions

# Tenant ids kept by default by the list filter.
DEFAULT_TENANT_IDS = ["t-0042", "t-0001", "T-0002", ""]

# Names under which the payload functions are registered for SQL.
SQL_UNZIP = "bronze_unzip"
SQL_ZIP = "bronze_zip"


def routed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist)


def accepted(spark: SparkSession, root: str) -> DataFrame:
    return routed(spark, root).where(F.col("route") == R.ACCEPT)


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery labelled accept, drop or deadletter, with a reason for dead letters."""
    return R.route_labels(routed(spark, root))


def build_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Routed records of every delivery that is not dropped."""
    return R.bronze_records(routed(spark, root))


def deadletter_replay(spark: SparkSession, root: str) -> DataFrame:
    """The dead letters of routing the delivery table, routed again from their raw bytes
    under the current settings and allow-list: why each was held and its route now."""
    t = Tables(spark, root)
    held = R.bronze_records(R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist))
    return R.replay_labels(R.replay_deadletters(held, t.subscriptions, t.allowlist))


def deadletter_replay_after_change(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Dead letters under the first settings, routed again under the later settings and
    allow-list. What is accepted now is landed in ``sink`` with its payload, what stays held
    beside it with its reason and raw bytes; returned is every dead letter with its new route."""
    t = Tables(spark, root)
    held = R.bronze_records(R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist))
    replayed = R.replay_deadletters(held, read_later_subscriptions(spark, root), read_later_allowlist(spark, root))
    replayed = cut_lineage(replayed)
    S.append_delivered(R.bronze_records(replayed), sink or run_folder(spark, "replayed"))
    return replayed.select(
        "ack_id",
        "message_id",
        "subscription_id",
        F.col("previous_reason").alias("reason_before"),
        "route",
        "reason",
        F.when(F.col("route") == R.ACCEPT, F.col("text")).alias("data"),
    )


def replay_landed_deadletters(
    spark: SparkSession, root: str, records: DataFrame, max_member_bytes: int | None = None
) -> DataFrame:
    """Routed records of a landed sink's dead letters under the current settings: the
    accepted ones to land, the rest to keep held."""
    t = Tables(spark, root)
    return R.bronze_records(R.replay_deadletters(records, t.subscriptions, t.allowlist, max_member_bytes))


def to_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery in the seven-field record, without routing or unzipping."""
    t = Tables(spark, root)
    return R.envelope(t.deliveries, t.subscriptions)


def filter_tenants(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """Deliveries whose tenantId is in a list of ids (an empty list keeps all)."""
    ids = DEFAULT_TENANT_IDS if ids is None else ids
    t = Tables(spark, root)
    return R.filter_tenants(t.deliveries, ids).select("ack_id", "message_id", "subscription_id", "tenant_id")


def filter_tenants_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose tenant is listed for their subscription in the allow-list table."""
    t = Tables(spark, root)
    return R.filter_tenants_by_table(t.deliveries, t.allowlist).select(
        "ack_id", "message_id", "subscription_id", "tenant_id"
    )


def extract_attributes(spark: SparkSession, root: str, name: str = "tenantId") -> DataFrame:
    """One attribute of every delivery, whether the key is present, and the key count."""
    d = Tables(spark, root).deliveries
    return d.select(
        "ack_id",
        C.attribute("attributes", name).alias("value"),
        C.has_attribute("attributes", name).alias("present"),
        C.attribute_count("attributes").cast("int").alias("n_attributes"),
    )


def publish_time_fields(spark: SparkSession, root: str) -> DataFrame:
    """Publish time as UTC text with offset, and its UTC date."""
    d = Tables(spark, root).deliveries
    return d.select(
        "ack_id", C.publish_text("publish_time").alias("publish_text"), C.utc_date("publish_time").alias("publish_date")
    )


def payload_text(spark: SparkSession, root: str) -> DataFrame:
    """Payload bytes as strict UTF-8 text, and whether they were valid."""
    d = Tables(spark, root).deliveries
    text = C.payload_text("data")
    return d.select("ack_id", text.alias("text"), F.when(F.col("data").isNotNull(), text.isNotNull()).alias("valid"))


def _zipped_deliveries(t: Tables) -> DataFrame:
    flags = t.subscriptions.where(F.col("decompress")).select("subscription_id")
    return t.deliveries.join(flags, "subscription_id", "left_semi")


def decompress_payloads(spark: SparkSession, root: str, max_member_bytes: int | None = None) -> DataFrame:
    """Every zipped payload unzipped to its first member's JSON text, or a decode error."""
    unzip = udfs.unzip_payload if max_member_bytes is None else udfs.unzip_payload_limited(max_member_bytes)
    d = _zipped_deliveries(Tables(spark, root)).withColumn("_u", unzip(F.col("data")))
    return d.select("ack_id", F.col("_u.text").alias("text"), F.col("_u.error").alias("error"))


def compress_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each valid JSON payload of the plain subscriptions packed into a one-member ZIP."""
    t = Tables(spark, root)
    plain = t.subscriptions.where(~F.col("decompress")).select("subscription_id")
    d = t.deliveries.join(plain, "subscription_id", "left_semi").select(
        "ack_id", C.payload_text("data").alias("text")
    )
    d = d.withColumn("_ok", udfs.is_json_text(F.col("text"))).where(F.col("_ok"))
    z = d.withColumn("zip", udfs.zip_payload(F.col("text")))
    return z.select("ack_id", "zip", F.octet_length("zip").cast("long").alias("zip_bytes"))


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """JSON type and top-level members of each accepted payload."""
    shaped = profiles.payload_shapes(accepted(spark, root))
    return shaped.select("ack_id", "json_type", "members")


def serialize_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted record as one JSON object text with all seven fields."""
    return accepted(spark, root).select("ack_id", R.record_json().alias("json"))


def record_size(spark: SparkSession, root: str) -> DataFrame:
    """Bytes each accepted record counts against a batch's memory quota."""
    return accepted(spark, root).select(
        "ack_id", C.record_size(F.col("text"), F.col("message_id"), F.col("attributes")).alias("size_bytes")
    )


def extract_payload_field(spark: SparkSession, root: str, field: str = "k") -> DataFrame:
    """One integral top-level payload field of each accepted record, with a status."""
    return profiles.payload_field(accepted(spark, root), field).select("ack_id", "value", "status")


def register_sql_functions(spark: SparkSession) -> None:
    """Make the payload unzip and zip callable from SQL as bronze_unzip and bronze_zip."""
    spark.udf.register(SQL_UNZIP, udfs.unzip_payload)
    spark.udf.register(SQL_ZIP, udfs.zip_payload)


def unzip_with_sql(spark: SparkSession, root: str) -> DataFrame:
    """Unzip zipped payloads through the SQL functions, over any table registered as a view."""
    register_sql_functions(spark)
    t = Tables(spark, root)
    t.deliveries.createOrReplaceTempView("bronzeflow_deliveries")
    t.subscriptions.createOrReplaceTempView("bronzeflow_subscriptions")
    return spark.sql(
        f"""
        SELECT ack_id, u.text AS text, u.error AS error
        FROM (
          SELECT d.ack_id, {SQL_UNZIP}(d.data) AS u
          FROM bronzeflow_deliveries d
          JOIN bronzeflow_subscriptions s ON d.subscription_id = s.subscription_id
          WHERE s.decompress
        )
        """
    )


# Reference SQL (DuckDB dialect) of the allow-list filter, as a test of the semi join.
FILTER_TENANTS_BY_TABLE_SQL = """
SELECT ack_id, message_id, subscription_id, attributes['tenantId'] AS tenant_id
FROM broker_messages d
WHERE EXISTS (SELECT 1 FROM tenant_allowlist a
              WHERE a.subscription_id = d.subscription_id AND a.tenant_id = d.attributes['tenantId'])
"""
