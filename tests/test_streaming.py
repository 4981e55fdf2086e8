"""Stream ingests against the batch jobs over the same tables, split into many files."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bronzeflow import schemas
from bronzeflow.operators import routing as R
from bronzeflow.plans import landing, streams
from bronzeflow.plans.routing import routed
from bronzeflow.streaming import aggregates as A
from bronzeflow.streaming import ingest as I
from tests.helpers import bag
from tests.tables import write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), files=5)


def batch_routed_records(spark, root):
    return R.bronze_records(routed(spark, root)).select(*schemas.ROUTED_COLUMNS)


def test_routed_ingest_in_one_file_batches_equals_batch_job(spark, root, scratch):
    land = I.Landing.below(scratch)
    q = I.land_routed(spark, root, land, max_files_per_trigger=1)
    I.drain(q)
    assert len(q.recentProgress) >= 5  # one micro-batch per input file
    assert bag(I.read_routed(spark, land)) == bag(batch_routed_records(spark, root))


def test_restart_without_new_input_adds_nothing_and_new_checkpoint_is_refused(spark, root, scratch):
    land = I.Landing.below(scratch)
    I.drain(I.land_routed(spark, root, land, max_files_per_trigger=2))
    first = bag(I.read_routed(spark, land))
    I.drain(I.land_routed(spark, root, land))
    assert bag(I.read_routed(spark, land)) == first
    with pytest.raises(I.SinkInUse):
        I.land_routed(spark, root, I.Landing(land.sink, os.path.join(scratch, "other_checkpoint")))


def test_resume_after_stop_equals_one_run(spark, root, scratch):
    for stop_after in (0.0, 1.5):
        folder = os.path.join(scratch, f"resume-{stop_after}")
        got = landing.resume_after_stop(spark, root, stop_after_s=stop_after, landing_folder=folder)
        assert bag(got) == bag(batch_routed_records(spark, root))


def test_format_ingests(spark, root):
    acc = R.accepted_records(routed(spark, root))
    assert bag(landing.ingest_json_landing(spark, root)) == bag(acc.where(F.col("subscription_id").isin("zip-sub", "plain-sub")))
    table = landing.ingest_table_landing(spark, root)
    assert bag(table.drop("data_map")) == bag(acc.where(F.col("subscription_id") == "table-sub"))
    csv = landing.ingest_csv_landing(spark, root)
    expected = acc.where(F.col("subscription_id") == "csv-sub").withColumn("meta_data_json", F.to_json("meta_data"))
    assert bag(csv) == bag(expected, csv.columns)


def test_all_subscriptions_land_each_in_its_format(spark, root, scratch):
    got = landing.ingest_all_subscriptions(spark, root, landing_root=scratch)
    formats = {r.subscription_id: r.output_format for r in got.select("subscription_id", "output_format").distinct().collect()}
    assert formats == {"zip-sub": "json", "plain-sub": "json", "csv-sub": "csv", "table-sub": "delta"}
    assert bag(got.drop("output_format")) == bag(R.accepted_records(routed(spark, root)))
    assert os.path.isdir(os.path.join(scratch, "land/audit/topic-p/csv-sub/_checkpoint"))


def test_stream_tenant_counts_match_brute_force(spark, root):
    got = {(r.subscription_id, r.tenant_id): (r.accepted, r.messages) for r in streams.stream_tenant_counts(spark, root).collect()}
    rows = [r for r in routed(spark, root).collect() if r.route == "accept"]
    want = {}
    for key in {(r.subscription_id, r.tenant) for r in rows}:
        mine = [r for r in rows if (r.subscription_id, r.tenant) == key]
        want[key] = (len(mine), len({r.message_id for r in mine}))
    assert got == want


def test_partials_replayed_batch_counts_once(spark, root, scratch):
    land = I.Landing.below(scratch)
    stream = I.routed_stream(spark, root, max_files_per_trigger=1)
    I.drain(A.start_partials(stream, A.hourly_partials, A.hourly_totals, land))
    before = bag(A.hourly_totals(A.read_partials(spark, land, A.HOURLY_PARTIAL_SCHEMA)))
    # Replaying a batch id overwrites its folder instead of adding to it.
    batch = spark.read.schema(A.HOURLY_PARTIAL_SCHEMA).parquet(os.path.join(land.sink, "batch_id=0"))
    batch.write.mode("overwrite").parquet(os.path.join(scratch, "copy"))
    spark.read.parquet(os.path.join(scratch, "copy")).write.mode("overwrite").parquet(os.path.join(land.sink, "batch_id=0"))
    totals = A.hourly_totals(A.read_partials(spark, land, A.HOURLY_PARTIAL_SCHEMA))
    assert bag(totals) == before
    want = Counter()
    for r in routed(spark, root).collect():
        want[(r.subscription_id, r.received_at.replace(minute=0, second=0, microsecond=0))] += 1
    assert {(r.subscription_id, r.hour): r.deliveries for r in totals.collect()} == dict(want)


def test_dedupe_ingest_one_row_per_key_in_one_batch(spark, root):
    got = streams.stream_dedupe_ingest(spark, root)
    keys = Counter((r.topic_id, r.subscription_id, r.message_id) for r in got.collect())
    acc = R.accepted_records(routed(spark, root))
    assert set(keys) == {(r.topic_id, r.subscription_id, r.message_id) for r in acc.collect()}
    assert set(keys.values()) == {1}


def test_only_dropped_stream_lands_nothing(spark, root, scratch):
    land = I.Landing.below(scratch)
    only = (F.col("subscription_id") == "zip-sub") & (F.col("attributes")["tenantId"] == "t-9")
    q = I.land_routed(spark, root, land, where=only)
    I.drain(q)
    assert I.read_routed(spark, land).count() == 0
    assert os.listdir(os.path.join(land.checkpoint, "commits"))  # input recorded as consumed
    q2 = I.land_routed(spark, root, land, where=only)
    I.drain(q2)
    assert all(p["numInputRows"] == 0 for p in q2.recentProgress)


def test_byte_bound_takes_whole_files(spark, root, scratch):
    land = I.Landing.below(scratch)
    q = I.land_routed(spark, root, land, max_bytes_per_trigger=1)
    I.drain(q)
    taking = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(taking) == 5  # a file larger than the bound is still taken whole, one per batch
    assert bag(I.read_routed(spark, land)) == bag(batch_routed_records(spark, root))


def test_batch_metrics_add_up(spark, root):
    rows = streams.stream_batch_metrics(spark, root, max_files=1).collect()
    assert len([r for r in rows if r.input_rows > 0]) == 5
    want = batch_routed_records(spark, root)
    assert sum(r.landed for r in rows if r.landed is not None) == want.count()
    assert sum(r.accepted for r in rows if r.accepted is not None) == want.where("route = 'accept'").count()
    assert sum(r.input_rows for r in rows) == spark.read.parquet(os.path.join(root, "broker_messages.parquet")).count()


def test_one_subscription_reads_its_own_folder(spark, scratch):
    # Deliveries laid out in subscription_id=<id> folders, as a large table would be.
    root = os.path.join(scratch, "partitioned")
    write_tables(spark, root, files=2)
    other = os.path.join(scratch, "partitioned_root")
    spark.read.parquet(os.path.join(root, "broker_messages.parquet")).write.partitionBy("subscription_id").parquet(
        os.path.join(other, "broker_messages.parquet")
    )
    for name in ("subscriptions.parquet", "tenant_allowlist.parquet"):
        spark.read.parquet(os.path.join(root, name)).write.parquet(os.path.join(other, name))
    stream = I.routed_stream(spark, other, ["zip-sub"])
    plan = stream._jdf.queryExecution().logical().toString()
    assert "subscription_id=zip-sub" in plan
    got = landing.ingest(spark, other, subscription="zip-sub", landing_root=os.path.join(scratch, "land"))
    want = R.accepted_records(routed(spark, root)).where(F.col("subscription_id") == "zip-sub")
    assert bag(got) == bag(want)


def test_files_older_than_a_week_are_landed(spark, scratch):
    root, land = write_tables(spark, os.path.join(scratch, "tables"), files=2), I.Landing.below(os.path.join(scratch, "sink"))
    I.drain(I.land_routed(spark, root, land))
    first = I.read_routed(spark, land).count()
    table = os.path.join(root, "broker_messages.parquet")
    old = spark.read.schema(schemas.DELIVERY).parquet(table).coalesce(1).cache()
    old.count()
    old.write.mode("append").parquet(table)
    newest = max((f for f in os.listdir(table) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(os.path.join(table, f)))
    month_ago = os.path.getmtime(os.path.join(table, newest)) - 30 * 86_400
    os.utime(os.path.join(table, newest), (month_ago, month_ago))
    I.drain(I.land_routed(spark, root, land))
    assert I.read_routed(spark, land).count() == 2 * first


def test_timed_ingest_lands_the_batch_in_flight(spark, root):
    assert landing.timed_ingest(spark, root, seconds=0.1).count() == batch_routed_records(spark, root).count()


def test_batch_metrics_outlast_the_progress_kept_by_the_query(spark, root):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        test_batch_metrics_add_up(spark, root)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_a_missing_late_row_shows_beside_an_on_time_copy(spark):
    # Made-up deliveries of one message: one on time, one two hours late.
    rows = "('s', timestamp'2026-03-02 10:00:00', timestamp'2026-03-02 10:00:01'), ('s', timestamp'2026-03-02 10:00:00', timestamp'2026-03-02 12:00:00')"
    accepted = spark.sql(f"SELECT * FROM VALUES {rows} AS t(subscription_id, publish_time, received_at)")
    on_time = accepted.where("received_at < '2026-03-02 11:00:00'")
    assert [tuple(r) for r in streams.late_rows(accepted, accepted).collect()] == [("s", 1, 1)]
    assert [tuple(r) for r in streams.late_rows(accepted, on_time).collect()] == [("s", 1, 0)]


def test_batch_settings_change_how_an_ingest_lands_but_not_what(spark, root, scratch):
    ing = next(i for i, _ in I.subscription_ingests(spark, root) if i.fmt == "json")
    files, rows = [], []
    for n, (quota, records) in enumerate([(1, 5), (10**9, 10**6)]):
        ing.memory_quota, ing.flow_control = quota, records
        land = I.Landing.below(f"{scratch}/{n}")
        q = I.start_subscription(spark, root, ing, land)
        I.drain(q)
        found = I.read_landing(spark, land)
        rows.append(bag(found))
        files.append((len([p for p in q.recentProgress if p["numInputRows"]]), found.select("_metadata.file_path").distinct().count()))
    assert rows[0] == rows[1]
    assert files[0][0] > files[1][0] and files[0][1] > files[1][1]


def test_a_new_checkpoint_is_refused_on_used_partials(spark, root, scratch):
    first = I.Landing.below(scratch)
    totals = bag(A.run_tenant_counts(spark, root, first))
    assert bag(A.run_tenant_counts(spark, root, first)) == totals
    with pytest.raises(I.SinkInUse):
        A.run_tenant_counts(spark, root, I.Landing(first.sink, f"{scratch}/another_checkpoint"))


def test_one_file_is_landed_by_several_tasks_and_as_one_file_a_folder(spark, scratch):
    land = I.Landing.below(f"{scratch}/landed")
    I.drain(I.land_routed(spark, write_tables(spark, f"{scratch}/in", files=1), land, max_files_per_trigger=1))
    files = [os.path.join(d, n) for d, _, names in os.walk(land.sink) for n in names if n.startswith("part-")]
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
    assert len({os.path.dirname(f) for f in files}) == len(files)


@pytest.mark.parametrize("subscription", ["plain-sub", "zip-sub"])
def test_few_rows_of_one_subscription_are_landed_by_one_task(spark, scratch, subscription):
    root = write_tables(spark, f"{scratch}/in", files=1)
    got = landing.ingest(spark, root, subscription, landing_root=f"{scratch}/landed")
    assert got.select("publish_date").distinct().count() > 1
    files = [n for _, _, names in os.walk(f"{scratch}/landed") for n in names if n.startswith("part-")]
    assert len({f.split("-")[1] for f in files}) == 1
