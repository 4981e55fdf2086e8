"""Sinks: exact round trips through JSON, CSV and table files, layout and file caps."""

import os

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.operators import routing as R
from bronzeflow.plans.routing import routed
from bronzeflow.sinks import files as S
from tests.helpers import bag
from tests.tables import write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


def data_files(folder):
    out = []
    for d, _, names in os.walk(folder):
        out += [os.path.join(d, n) for n in names if n.startswith("part-")]
    return out


def test_json_round_trip_is_exact(spark, root, scratch):
    records = R.accepted_records(routed(spark, root))
    path = os.path.join(scratch, "json")
    S.write_json(records, path)
    back = S.read_json(spark, path)
    assert back.columns == schemas.RECORD_COLUMNS
    assert bag(back) == bag(records)
    text = "".join(open(f, encoding="utf-8").read() for f in data_files(path))
    assert "café" in text  # non-ASCII is not escaped
    assert '"data":null' in text  # nulls are written


def test_empty_input_writes_no_data_file(spark, root, scratch):
    empty = R.accepted_records(routed(spark, root)).where(F.lit(False))
    path = os.path.join(scratch, "empty")
    S.write_json(empty, path)
    assert data_files(path) == []


def test_csv_round_trip_keeps_commas_quotes_and_line_breaks(spark, root, scratch):
    records = R.bronze_records(routed(spark, root)).select(*schemas.ROUTED_COLUMNS)
    path = os.path.join(scratch, "csv")
    S.write_csv(records, path)
    back = S.read_csv(spark, path, schemas.CSV_ROUTED_RECORD)
    expected = records.select(
        "data", "message_id", F.to_json("meta_data").alias("meta_data_json"), "topic_id", "subscription_id",
        "publish_time", "publish_date", "route", "reason", F.base64("raw_data").alias("raw_base64"),
    )
    assert bag(back) == bag(expected)
    header = open(data_files(path)[0], encoding="utf-8").readline().strip()
    assert header.startswith("data,message_id,meta_data_json")


def test_unknown_output_format_is_refused():
    assert S.output_format(None) == "json"
    with pytest.raises(S.UnknownOutputFormat):
        S.output_format("xml")


def test_table_data_map(spark, root, scratch):
    records = R.accepted_records(routed(spark, root)).where(F.col("subscription_id") == "table-sub")
    path = os.path.join(scratch, "table")
    S.append_table(records, path)
    S.append_table(records, path)
    back = S.read_table(spark, path)
    assert back.count() == 4  # append only: two calls, every row twice
    maps = {r.message_id: r.data_map for r in back.collect()}
    assert maps["p01"] == {"a": "5", "a2": None}  # a repeated member: the last wins
    assert maps["p02"] is None  # not an object


def test_layout_and_file_cap(spark, root, scratch):
    records = R.accepted_records(routed(spark, root))
    path = os.path.join(scratch, "capped")
    S.write_json(records, path, max_records_per_file=1)
    back = S.read_json(spark, path)
    manifest = S.file_manifest(spark.read.schema(schemas.RECORD).json(path)).collect()
    assert all(r.records == 1 for r in manifest)
    assert sum(r.records for r in manifest) == records.count() == back.count()
    for r in manifest:
        assert f"topic_id={r.topic_id}/subscription_id={r.subscription_id}/publish_date={r.publish_date}/" in r.file_path
