"""Ingest of deliveries in other formats and under other column names."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.plans import landing
from bronzeflow.plans.routing import build_bronze
from bronzeflow.sinks.files import JSON_OPTIONS
from bronzeflow.sources.mapped import IncompleteMapping, MappedFiles
from bronzeflow.streaming import ingest as I
from tests.helpers import bag
from tests.tables import deliveries, ts, write_tables

FIELDS = "token string, id string, sub string, at string, attrs map<string,string>, body string"
COLUMNS = {"ack_id": "token", "message_id": "id", "subscription_id": "sub", "publish_time": "at", "attributes": "attrs", "data": "unbase64(body)"}


@pytest.fixture
def foreign(spark, scratch):
    more = ("f01", "r01", "plain-sub", ts(2), ts(2), 1, None, {"tenantId": "a", "tenantid": "b"}, b"{}")  # keys that differ in case alone
    write_tables(spark, scratch, delivery_rows=[*deliveries(), more])
    rows = spark.read.schema(schemas.DELIVERY).parquet(f"{scratch}/broker_messages.parquet")
    named = [F.col(c).alias(n) for c, n in zip(["ack_id", "message_id", "subscription_id", "publish_time", "attributes"], ["token", "id", "sub", "at", "attrs"], strict=True)]
    rows.select(*named, F.base64("data").alias("body"), F.lit(1).alias("more")).write.options(**JSON_OPTIONS).json(f"{scratch}/foreign")
    return scratch


def test_mapped_json_lands_as_the_delivery_table_does(spark, foreign):
    source = MappedFiles(f"{foreign}/foreign", "json", FIELDS, COLUMNS)
    want = bag(build_bronze(spark, foreign))
    assert bag(landing.ingest_mapped(spark, source, foreign)) == want
    same = {c: c for c in schemas.DELIVERY.fieldNames()}
    table = MappedFiles(f"{foreign}/broker_messages.parquet", "parquet", schemas.DELIVERY.toDDL(), same)
    assert bag(landing.ingest_mapped(spark, table, foreign)) == want


@pytest.mark.parametrize(
    ("fields", "columns", "error"),
    [
        (FIELDS, {k: v for k, v in COLUMNS.items() if k != "data"}, IncompleteMapping),
        (FIELDS, COLUMNS | {"nonsense": "id"}, IncompleteMapping),
        (FIELDS + ", absent string", COLUMNS | {"ordering_key": "absent"}, IncompleteMapping),
        (FIELDS, COLUMNS | {"ordering_key": "undeclared"}, AnalysisException),
    ],
)
def test_a_mapping_that_does_not_fit_lands_nothing(spark, foreign, fields, columns, error):
    sink = I.Landing.below(f"{foreign}/landed")
    with pytest.raises(error):
        landing.ingest_mapped(spark, MappedFiles(f"{foreign}/foreign", "json", fields, columns), foreign, sink)
    assert not os.path.exists(sink.sink) and not os.path.exists(sink.checkpoint)
