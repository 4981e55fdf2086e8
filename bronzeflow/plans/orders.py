"""The typed table of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.operators import audit, orders
from bronzeflow.operators import routing as R
from bronzeflow.session import cut_lineage, run_folder
from bronzeflow.sources import Tables

ORDERS_TOPIC = "order-updates"


def silver_order_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lines of all accepted order messages, written to ``lines`` below ``folder``.

    Messages that do not fit the schema give no line; they go to ``quarantine`` with their text.
    """
    folder = folder or run_folder(spark, "orders")
    t = Tables(spark, root)
    own = t.subscriptions.where(F.col("topic_id") == ORDERS_TOPIC)
    accepted = R.route_deliveries(t.deliveries, own, t.allowlist).where(F.col("route") == R.ACCEPT)
    rows = accepted.select(*audit.KEY, "ack_id", "received_at", "publish_time", F.col("text").alias("data"))
    read = cut_lineage(orders.read_orders(audit.drop_redeliveries(rows, keep=["publish_time", "data"])))
    read.where("order is null").drop("order").write.parquet(f"{folder}/quarantine")
    lines = orders.order_lines(read)
    lines.write.parquet(f"{folder}/lines")
    return spark.read.schema(lines.schema).parquet(f"{folder}/lines")
