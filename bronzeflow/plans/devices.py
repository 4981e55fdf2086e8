"""Device readings as typed values, and the hourly figures kept from them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.operators import audit, devices
from bronzeflow.operators import routing as R
from bronzeflow.session import run_folder
from bronzeflow.sinks import runs
from bronzeflow.sources import Tables

DEVICES_TOPIC = "device-telemetry"

# Hours without a message after which a device counts as silent.
DEFAULT_GAP_HOURS = 24


def device_hourly_metrics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly temperature, sample and fault figures per device.

    Readings that ``folder`` does not hold yet are added to its table ``readings``, and what they
    change in any hour, past ones included, to ``hourly``. Of a message delivered several times
    the delivery received first counts. A run that was stopped is made up for by the next one.
    """
    folder = folder or run_folder(spark, "devices")
    readings, hourly = f"{folder}/readings", f"{folder}/hourly"
    t = Tables(spark, root)
    own = t.subscriptions.where(F.col("topic_id") == DEVICES_TOPIC)
    accepted = R.route_deliveries(t.deliveries, own, t.allowlist).where(F.col("route") == R.ACCEPT)
    rows = accepted.select(*audit.KEY, "ack_id", "received_at", "publish_time", F.col("text").alias("data"))
    key = ["subscription_id", "message_id"]
    landed = runs.read_runs(spark, readings, devices.READING).select(*key)
    new = audit.drop_redeliveries(rows, keep=["publish_time", "data"]).join(landed, key, "left_anti")
    runs.write_run(devices.read_readings(new), readings, uuid.uuid4().hex)
    for run in runs.run_folders(spark, readings).keys() - runs.run_folders(spark, hourly).keys():
        runs.write_run(devices.hourly_partials(runs.read_runs(spark, readings, devices.READING, [run])), hourly, run)
    return devices.hourly_metrics(runs.read_runs(spark, hourly, devices.HOURLY_PARTIAL))


def device_outages(spark: SparkSession, root: str, gap_hours: float = DEFAULT_GAP_HOURS) -> DataFrame:
    """When devices fell silent for longer than ``gap_hours``, and when they came back.

    Messages count when they were published, however late they came. Broken payloads are signs of
    life too, so none is decoded; only deliveries of tenants that are not admitted are left out.
    """
    t = Tables(spark, root)
    own = t.subscriptions.where(F.col("topic_id") == DEVICES_TOPIC)
    return devices.outages(R.mark_dropped(t.deliveries, own, t.allowlist).where("not dropped"), gap_hours)
