"""Jobs that mend or extend what was landed: admitted tenants, a complete older landing, order lines, current states."""

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.operators import audit, orders
from bronzeflow.operators import routing as R
from bronzeflow.plans import landing
from bronzeflow.sinks import files as S
from bronzeflow.sources import Tables
from bronzeflow.streaming import aggregates as A
from bronzeflow.streaming import ingest as I
from tests.tables import ALLOWLIST, GOOD, SUBSCRIPTIONS, ts, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Later, zip-sub admits two more tenants and csv-sub is gone."""
    root = write_tables(spark, str(tmp_path_factory.mktemp("tables")), files=1)
    later = [s for s in SUBSCRIPTIONS if s[0] != "csv-sub"]
    spark.createDataFrame(later, schemas.SUBSCRIPTION).write.parquet(f"{root}/subscriptions_later.parquet")
    admitted = [*ALLOWLIST, ("zip-sub", "t-9", ts(5)), ("zip-sub", "T-1", ts(5)), ("csv-sub", "t-2", ts(5))]
    spark.createDataFrame(admitted, schemas.ALLOWLIST).write.parquet(f"{root}/tenant_allowlist_later.parquet")
    return root


def test_deliveries_of_admitted_tenants_are_landed_once(spark, root, scratch):
    table = f"{scratch}/table"
    t = Tables(spark, root)
    S.append_delivered(R.bronze_records(R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist)), table)
    before = S.read_delivered(spark, table).count()
    for _ in range(2):
        got = {r.ack_id: (r.route, r.reason, r.data) for r in landing.backfill_admitted_tenants(spark, root, table).collect()}
        assert got == {"a03": ("deadletter", "bad_zip", None), "a08": ("accept", None, GOOD)}
        assert S.read_delivered(spark, table).count() == before + 2


def test_older_landing_is_completed(spark, root):
    copy = lambda file, data, message, sub, time="2026-03-02 01:00:00+00:00": (
        file, data, message, {"from": file}, "old-topic", sub, time, time and time[:10]
    )
    landed = [
        copy("f2", "{'k': 1}", "m01", "zip-sub"),
        copy("f1", "{'k': 2}", "m01", "zip-sub", "2026-03-02 02:00:00+00:00"),
        copy("f0", "not a literal(", "m01", "zip-sub", None),
        copy("f1", "not a literal(", "n01", "plain-sub", None),
        copy("f1", "not a literal(", "gone", "plain-sub"),
        copy("f1", "{'k': 3}", "m02", "zip-sub"),
        copy("f1", "{'k': 4}", "o01", "csv-sub"),
        ("f1", None, None, None, None, None, None, None),
    ]
    t = Tables(spark, root)
    accepted = R.route_deliveries(t.deliveries, t.subscriptions, t.allowlist).where(F.col("route") == R.ACCEPT)
    rows = audit.complete_landing(spark.createDataFrame(landed, schemas.LEGACY_RECORD), accepted, t.subscriptions).collect()
    got = {r.message_id: (r.source, r.data) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        "m01": ("landed", '{"k":2}'),
        "m02": ("landed", '{"k":3}'),
        "gone": ("damaged", None),
        "m04": ("restored", "[1, 2]"),
        "m08": ("restored", None),
        "n01": ("restored", GOOD),
        "n03": ("restored", 'a,b "quoted"\nline'),
        "n04": ("restored", ""),
    }
    by_id = {r.message_id: r for r in rows}
    assert by_id["m01"].meta_data == {"from": "f1"} and by_id["m01"].topic_id == "topic-z"
    times = {r.message_id: r.at for r in spark.createDataFrame(rows).select("message_id", F.date_format("publish_time", "d H").alias("at")).collect()}
    assert times["m01"] == "2 1" and times["n01"] == "2 5"


ORDERS = {
    '{"order_ref": "A", "status": "new", "lines": [{"sku": "x", "qty": 3.0}, {"sku": "x", "qty": 3}]}': [("A", "new", "x", 3), ("A", "new", "x", 3)],
    '{"order_ref": "B", "status": 5, "lines": [{"sku": "y", "qty": "1", "qty": 9223372036854775807}]}': [("B", None, "y", 2**63 - 1)],
    '{"order_ref": "C", "lines": []}': [],
    '{"order_ref": "D", "lines": [{"sku": "x", "qty": 1}, {"sku": "x", "qty": 1.5}]}': None,
    '{"order_ref": "E", "lines": [{"sku": "x", "qty": 9223372036854775808}]}': None,
    '{"order_ref": "F", "lines": [{"sku": "x", "qty": true}]}': None,
    '{"order_ref": "G", "lines": [{"sku": "x", "qty": NaN}]}': None,
    '{"order_ref": "H", "lines": ["x"]}': None,
    '{"order_ref": 1, "lines": []}': None,
    '{"lines": []}': None,
    '{"order_ref": "I", "lines": {}}': None,
    "[]": None,
    "": None,
    "{": None,
    None: None,
}


def test_order_lines_are_typed_and_misfits_set_aside(spark, root):
    Tables(spark, root)
    rows = [("s", str(i), ts(2), text) for i, text in enumerate(ORDERS)]
    messages = spark.createDataFrame(rows, "subscription_id string, message_id string, publish_time timestamp, data string")
    read = orders.read_orders(messages).cache()
    misfits = {int(r.message_id) for r in read.where("order is null").collect()}
    assert misfits == {i for i, lines in enumerate(ORDERS.values()) if lines is None}
    got = sorted((int(r.message_id), r.line_no, r.order_ref, r.status, r.sku, r.qty) for r in orders.order_lines(read).collect())
    assert got == [(i, n, *line) for i, lines in enumerate(ORDERS.values()) for n, line in enumerate(lines or [], 1)]


def test_current_states_do_not_depend_on_the_order_of_deliveries(spark, scratch):
    rows = []
    for i in range(60):
        key = ["dev-1", "dev-2", "DEV-1", "", None][i % 5]
        published, received = ts(2, i * 7 % 4), ts(3, i * 5 % 3)
        data = None if i % 7 == 0 else f"reading {i}".encode()
        rows.append((f"a{i}", f"m{i * 11 % 3}", "plain-sub", published, received, 1, key, {}, data))
    write_tables(spark, scratch, files=5, delivery_rows=rows)
    state = A.run_current_state(spark, scratch, I.Landing.below(f"{scratch}/state"), max_files_per_trigger=1)
    want = {}
    for row in sorted(rows, key=lambda r: r[0], reverse=True):
        ack, message, _, published, received, _, key, _, data = row
        if key and (key not in want or (published, message, -received.timestamp()) >= want[key][0]):
            want[key] = ((published, message, -received.timestamp()), ack, data and data.decode())
    assert {r.ordering_key: (r.ack_id, r.data) for r in state.collect()} == {k: v[1:] for k, v in want.items()}


def test_merged_partials_hold_every_batch_once():
    held = {}
    for batch in range(40):
        held[batch] = [batch, *(b for earlier in A._taken_in(batch) for b in held[earlier])]
        assert sorted(b for folder in A._holding_all(batch) for b in held[folder]) == list(range(batch + 1))
