"""Landing that goes on from run to run: each message once, live settings, and files with their figures."""

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.operators import routing as R
from bronzeflow.plans import landing, streams
from bronzeflow.plans.routing import routed
from bronzeflow.sinks import manifest, runs
from bronzeflow.sources import Tables
from bronzeflow.streaming import ingest as I
from bronzeflow.streaming import live, once
from tests.helpers import bag
from tests.tables import ALLOWLIST, GOOD, SUBSCRIPTIONS, deliveries, ts, write_tables, zipped


def copies():
    """Made-up deliveries of five messages: copies days apart, some refused at first."""
    rows = []
    for i in range(40):
        message, sub = f"m{i % 5}", ("zip-sub", "plain-sub")[i % 2]
        refused = i < 10 and i % 5 == 0
        attributes = {} if refused else {"tenantId": "t-1"}
        data = b"\xff" if refused else zipped(GOOD) if sub == "zip-sub" else GOOD.encode()
        rows.append((f"a{i:02}", message, sub, ts(2), ts(2 + i % 20), 1, None, attributes, data))
    return rows


def test_every_message_lands_once_through_stops_and_restarts(spark, scratch):
    write_tables(spark, scratch, files=6, delivery_rows=copies())
    land = I.Landing.below(f"{scratch}/once")
    for seconds in (0.5, 3.0):
        I.stop_soon(once.land_once(spark, scratch, land, max_files_per_trigger=1), seconds)
    I.drain(once.land_once(spark, scratch, land, max_files_per_trigger=1))
    got = once.read_landed_once(spark, land).collect()
    accepted = {r.ack_id: r for r in routed(spark, scratch).where(F.col("route") == R.ACCEPT).collect()}
    key = lambda r: (r.topic_id, r.subscription_id, r.message_id)
    assert len(got) == len({key(r) for r in got}) and {key(r) for r in got} == {key(r) for r in accepted.values()}
    assert all(key(accepted[r.ack_id]) == key(r) and accepted[r.ack_id].received_at == r.received_at for r in got)

    more = [("late", "m1", "plain-sub", ts(2), ts(30), 9, None, None, b"{}"), ("new", "m9", "plain-sub", ts(2), ts(30), 1, None, None, b"{}")]
    spark.createDataFrame(more, schemas.DELIVERY).write.mode("append").parquet(f"{scratch}/broker_messages.parquet")
    added = {r.ack_id for r in streams.stream_land_once(spark, scratch, land).collect()} - {r.ack_id for r in got}
    assert added == {"new"}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")


def test_settings_change_while_the_ingest_runs(spark, scratch):
    early, late = deliveries()[:12], deliveries()[12:] + [("z1", "z1", "zip-sub", ts(9), ts(9), 1, None, {"tenantId": "t-9"}, zipped(GOOD))]
    write_tables(spark, scratch, delivery_rows=early)
    t, settings, land = Tables(spark, scratch), f"{scratch}/settings", I.Landing.below(f"{scratch}/live")
    before = t.subscriptions, t.allowlist
    after = (
        spark.createDataFrame([s for s in SUBSCRIPTIONS if s[0] != "csv-sub"], schemas.SUBSCRIPTION),
        spark.createDataFrame([*ALLOWLIST, ("zip-sub", "t-9", ts(5)), ("plain-sub", None, ts(5))], schemas.ALLOWLIST),
    )
    with pytest.raises(FileNotFoundError):
        live.settings_in_force(spark, settings)
    live.publish_settings(*before, settings)
    query = live.start_live(spark, scratch, settings, land)
    try:
        query.processAllAvailable()
        live.publish_settings(*after, settings)
        spark.createDataFrame(late, schemas.DELIVERY).write.mode("append").parquet(f"{scratch}/broker_messages.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    routes = lambda rows, tables: R.bronze_records(R.route_deliveries(spark.createDataFrame(rows, schemas.DELIVERY), *tables))
    want = bag(routes(early, before), schemas.DELIVERED_RECORD.fieldNames()) + bag(routes(late, after), schemas.DELIVERED_RECORD.fieldNames())
    assert bag(live.read_live(spark, land)) == want
    assert {"z1"} <= {r.ack_id for r in live.read_live(spark, land).where("route = 'accept'").collect()}
    with pytest.raises(I.SinkInUse):
        live.start_live(spark, scratch, settings, I.Landing(land.sink, f"{scratch}/other"))


def test_files_of_daily_runs_are_listed_with_what_they_hold(spark, scratch):
    write_tables(spark, scratch)
    table = f"{scratch}/daily"
    files = landing.run_manifest(spark, scratch, table)
    listed = bag(files)
    accepted = routed(spark, scratch).where(F.col("route") == R.ACCEPT)
    for run in {r.run_date for r in files.collect()}:
        own = manifest.landed_files(spark, table, str(run)).collect()
        held = spark.read.schema(schemas.RECORD).option("basePath", runs.run_folders(spark, f"{table}/records")[str(run)])
        held = held.parquet(*(r.file_path for r in own)).select(*schemas.RECORD_COLUMNS)
        assert bag(held) == bag(R.accepted_records(accepted.where(F.to_date("received_at") == F.lit(run))))
        assert sum(r.records for r in own) == held.count()
        assert min(r.first_publish for r in own) == held.agg(F.min("publish_time")).first()[0]
    assert files.agg(F.sum("records")).first()[0] == accepted.count()

    next_day = [("n1", "n1", "plain-sub", ts(2), ts(20), 1, None, None, b"{}")]
    spark.createDataFrame(next_day, schemas.DELIVERY).write.mode("append").parquet(f"{scratch}/broker_messages.parquet")
    again = bag(landing.run_manifest(spark, scratch, table))
    assert again - listed and not listed - again and sum((again - listed).values()) == 1


def test_only_complete_attempts_of_a_run_count(spark, scratch):
    one, two = spark.range(1), spark.range(2)
    two.write.parquet(f"{scratch}/run=a/attempt=0")
    spark.createDataFrame([], "id long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/run=b/attempt=0")
    runs.write_run(one, scratch, "a")
    runs.write_run(one, scratch, "b")
    assert runs.read_runs(spark, scratch, "id long").count() == 3
    assert runs.read_runs(spark, scratch, "id long", ["b"]).count() == 1
    assert runs.read_runs(spark, f"{scratch}/none", "id long").count() == 0
