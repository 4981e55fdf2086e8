"""Hand-made input tables for tests: a few deliveries per routing case, odd rows included."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from bronzeflow import schemas

UTC = dt.timezone.utc


def zipped(text: str, name: str = "data.json") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def ts(day: int, hour: int = 0, minute: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, 0, micro, tzinfo=UTC)


SUBSCRIPTIONS = [
    # subscription_id, project, topic, decompress, output_format, quota, flow_control, patrol, job, folder, created
    ("zip-sub", "p", "topic-z", True, "json", 1048576, 1000, 480, "zip_ingest", "/land/bronze", ts(1)),
    ("plain-sub", "p", "topic-p", False, None, 1048576, 1000, 480, None, "/land/bronze", ts(1)),
    ("csv-sub", "p", "topic-p", False, "csv", 1048576, 1000, 300, "csv_ingest", "/land/audit", ts(1)),
    ("table-sub", "p", "topic-t", False, "delta", 1048576, 1000, 480, "tab_ingest", "/land/bronze", ts(1)),
]

ALLOWLIST = [
    ("zip-sub", "t-1", ts(1)),
    ("zip-sub", "t-1", ts(1)),  # listed twice: counts once
    ("zip-sub", "", ts(1)),  # the empty tenant is a tenant
    ("csv-sub", "t-1", ts(1)),
]

GOOD = '{"k": 1, "name": "café"}'


def deliveries() -> list[tuple]:
    """One or more rows per routing case; payloads and tenants are made up for the test."""
    rows = [
        # zip-sub has an allow-list: listed, unlisted, missing, empty tenant, bad payloads
        ("a01", "m01", "zip-sub", ts(2, 1), ts(2, 1, 5), 1, "ok-1", {"tenantId": "t-1"}, zipped(GOOD)),
        ("a02", "m01", "zip-sub", ts(2, 1), ts(2, 3, 0), 2, "ok-1", {"tenantId": "t-1"}, zipped(GOOD)),
        ("a03", "m02", "zip-sub", ts(2, 2), ts(2, 2, 1), 1, None, {"tenantId": "t-9"}, b"not a zip"),
        ("a04", "m03", "zip-sub", ts(2, 3), ts(2, 3, 1), 1, None, {"other": "x"}, zipped(GOOD)),
        ("a05", "m04", "zip-sub", ts(2, 4), ts(2, 4, 1), 1, None, {"tenantId": ""}, zipped("[1, 2]")),
        ("a06", "m05", "zip-sub", ts(3, 0), ts(3, 0, 1), 1, None, {"tenantId": "t-1"}, b"PK\x03\x04broken"),
        ("a07", "m06", "zip-sub", ts(3, 1), ts(3, 1, 1), 1, None, {"tenantId": "t-1"}, zipped("{nope")),
        ("a08", "m07", "zip-sub", ts(3, 2), ts(3, 2, 1), 1, None, {"tenantId": "T-1"}, zipped(GOOD)),
        ("a09", "m08", "zip-sub", ts(3, 3), ts(3, 3, 1), 1, None, {"tenantId": "t-1"}, None),
        # plain-sub has no allow-list: everything but bad UTF-8 is accepted
        ("b01", "n01", "plain-sub", ts(2, 5, 0, 123456), ts(2, 5, 1), 1, None, {"tenantId": "x"}, GOOD.encode()),
        ("b02", "n02", "plain-sub", ts(2, 6), ts(2, 6, 1), 1, None, None, b"\xff\xfe"),
        ("b03", "n03", "plain-sub", ts(2, 7), ts(4, 7), 1, None, {}, b'a,b "quoted"\nline'),
        ("b04", "n03", "plain-sub", ts(2, 7), ts(4, 8), 2, None, {}, b'a,b "quoted"\nline'),
        ("b05", "n04", "plain-sub", ts(3, 23, 59, 999999), ts(4, 0), 1, None, {"k": None}, b""),
        # csv-sub: commas, quotes and line breaks must survive the file
        ("c01", "o01", "csv-sub", ts(2, 8), ts(2, 8, 1), 1, None, {"tenantId": "t-1", "a": 'x,"y"'}, b'{"v": "1,2\\n3"}'),
        ("c02", "o02", "csv-sub", ts(2, 9), ts(2, 9, 1), 1, None, {"tenantId": "t-2"}, b"{}"),
        ("c04", "o04", "csv-sub", ts(2, 9), ts(2, 9, 3), 1, None, {"tenantId": "t-1"}, b'  {"v": 1}\n'),
        ("c03", "o03", "csv-sub", ts(2, 9), ts(2, 9, 2), 1, None, {"tenantId": "t-1"}, b"\xc3\x28"),
        # table-sub
        ("d01", "p01", "table-sub", ts(2, 10), ts(2, 10, 1), 1, None, {"tenantId": "t-3"}, b'{"a": {"b": [1, null]}, "a2": null, "a": 5}'),
        ("d02", "p02", "table-sub", ts(2, 11), ts(2, 11, 1), 1, None, None, b'"just text"'),
        # a subscription with no settings row is skipped
        ("e01", "q01", "unknown-sub", ts(2, 12), ts(2, 12, 1), 1, None, {"tenantId": "t-1"}, b"{}"),
    ]
    return rows


def write_tables(spark, root: str, files: int = 4, delivery_rows: list[tuple] | None = None) -> str:
    """Write the tables below ``root``; deliveries split over ``files`` files."""
    rows = deliveries() if delivery_rows is None else delivery_rows
    d = spark.createDataFrame(rows, schemas.DELIVERY)
    d.repartition(files).write.parquet(os.path.join(root, "broker_messages.parquet"))
    spark.createDataFrame(SUBSCRIPTIONS, schemas.SUBSCRIPTION).coalesce(1).write.parquet(
        os.path.join(root, "subscriptions.parquet")
    )
    spark.createDataFrame(ALLOWLIST, schemas.ALLOWLIST).coalesce(1).write.parquet(
        os.path.join(root, "tenant_allowlist.parquet")
    )
    return root
