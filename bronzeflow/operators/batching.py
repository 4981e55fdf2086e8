"""Cutting each shard's deliveries into write batches, as the ingest buffer does.

A shard is ``(topic_id, subscription_id, publish_date)``; within it rows are taken by
``(publish_time, message_id, received_at, ack_id)``. Dead letters belong to no batch.

Byte-quota batches (:func:`assign_quota_batches`) follow a sequential rule: before a
row is added, if the buffered bytes have reached the quota or the row count the limit,
the batch closes and both counters restart from zero. The rule is not a running sum,
yet it is computed in parallel and exactly:

* every shard is ranked without a per-shard window (:mod:`bronzeflow.operators.sequence`)
  and cut into chunks of ``chunk_rows`` rows, each with a halo of the next ``limit``
  rows (a batch never holds more than ``limit`` rows);
* one task per chunk works out, for each possible first batch start inside the chunk
  (there are at most ``limit``), where the first start of the next chunk falls and how
  many batches begin in between;
* the tables of each run of ``chain_group`` consecutive chunks are composed into one,
  one small task per shard chains the run tables from the shard's first row, and each
  run is walked from its entry, giving the true first start of every chunk;
* one task per chunk then lists where its batches begin, and a window over the chunk, which
  can spill, gives each row the number of its batch.

Python sees row sizes only, never the other columns. No task of it holds more than ``chunk_rows + limit`` rows of a shard, nor more than
``chain_group`` (or chunks / ``chain_group``) transition tables of ``limit`` rows each,
however large a shard is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeflow.functions import columns as C
from bronzeflow.operators.routing import ACCEPT, DEADLETTER
from bronzeflow.operators.sequence import rank_in_groups, sort_globally
from bronzeflow.session import cut_lineage

SHARD = ["topic_id", "subscription_id", "publish_date"]
ORDER = ["publish_time", "message_id", "received_at", "ack_id"]

# Rows per chunk of a shard handled by one task.
DEFAULT_CHUNK_ROWS = 1_000_000

# Chunks whose transition tables are composed by one task before chaining a shard; a
# task then holds at most this many chunk tables, and the shard-level chain one table
# per run of this many chunks.
DEFAULT_CHAIN_GROUP = 256


def quota_sequence(routed: DataFrame, *extra, dead_letters: bool = False) -> DataFrame:
    """Rows that take part in batching: accept and drop rows, with their byte size.

    ``size`` is the record size on accept rows and 0 on drops, which count towards the
    row limit only. ``extra`` columns are carried along. ``dead_letters`` take no part, but
    can be kept to be set aside later.
    """
    size = F.when(
        F.col("route") == ACCEPT, C.record_size(F.col("text"), F.col("message_id"), F.col("attributes"))
    ).otherwise(F.lit(0).cast("long"))
    return routed.where(F.lit(dead_letters) | (F.col("route") != DEADLETTER)).select(
        "ack_id",
        "topic_id",
        "subscription_id",
        C.utc_date("publish_time").alias("publish_date"),
        "publish_time",
        "message_id",
        "received_at",
        "route",
        size.alias("size"),
        F.col("memory_quota").cast("long").alias("quota"),
        F.col("flow_control").cast("long").alias("limit"),
        *extra,
    )


def rank_sequence(seq: DataFrame, shard_cols: list[str] = SHARD) -> DataFrame:
    """Add ``rank``: 1-based position of each row in its shard's order.

    The range sort reads its input twice (a sampling job for the bounds, then the
    shuffle), so an input that decodes payloads in Python is materialised first, in
    its narrow batching shape, and the decoding runs once.
    """
    return _ranked(cut_lineage(seq), shard_cols)


def _ranked(materialised: DataFrame, shard_cols: list[str] = SHARD) -> DataFrame:
    return rank_in_groups(sort_globally(materialised, shard_cols, ORDER), shard_cols).drop("_pos", "_part")


def _next_starts(sizes: np.ndarray, quota: int, limit: int, n: int) -> np.ndarray:
    """For a batch starting at each of the first ``n`` rows, the row that starts the next one.

    Row ``j > i`` starts a new batch when rows ``i..j-1`` hold at least ``quota`` bytes
    or ``limit`` rows; ``len(sizes)`` means the known rows run out first.
    """
    m = len(sizes)
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    i = np.arange(n, dtype=np.int64)
    by_bytes = np.searchsorted(prefix, prefix[:n] + quota, side="left")
    return np.minimum(np.minimum(by_bytes, i + limit), m)


def _chunk_rows(pdf: pd.DataFrame):
    pdf = pdf.sort_values("off", kind="stable")
    body = ~pdf["halo"].to_numpy()
    n = int(body.sum())
    sizes = pdf["size"].to_numpy(dtype=np.int64)
    return pdf, n, sizes, int(pdf["quota"].iloc[0]), int(pdf["limit"].iloc[0])


def _transitions(group: list[str], key, pdf: pd.DataFrame) -> pd.DataFrame:
    pdf, n, sizes, quota, limit = _chunk_rows(pdf)
    nxt = _next_starts(sizes, quota, limit, n).tolist()
    exits = [0] * n
    steps = [0] * n
    for i in range(n - 1, -1, -1):
        j = nxt[i]
        if j >= n:
            exits[i] = j - n
            steps[i] = 1
        else:
            exits[i] = exits[j]
            steps[i] = steps[j] + 1
    e = min(limit, n)
    out = {name: [value] * e for name, value in zip(group, key)}
    out.update(entry=list(range(e)), exit=exits[:e], steps=steps[:e], body=[n] * e, limit=[limit] * e)
    return pd.DataFrame(out)


def _walk(cols: list[str], key, chunks: pd.DataFrame, start: int, before: int) -> pd.DataFrame:
    """Each chunk's first batch start and the batches begun before it, chained in order."""
    rows = []
    for chunk, part in chunks.sort_values(["chunk", "entry"], kind="stable").groupby("chunk", sort=True):
        rows.append((chunk, start, before))
        n = int(part["body"].iloc[0])
        if start < n:
            if start >= len(part):
                raise ValueError("batch start beyond the chunk's entry table; chunk smaller than the row limit")
            before += int(part["steps"].to_numpy()[start])
            start = int(part["exit"].to_numpy()[start])
        else:
            start -= n
    out = pd.DataFrame(rows, columns=["chunk", "start", "before"])
    for name, value in zip(cols, key):
        out[name] = value
    return out


def _compose(cols: list[str], key, chunks: pd.DataFrame) -> pd.DataFrame:
    """One transition table for a run of consecutive chunks: for every possible entry
    (0 .. limit-1) into the first, the entry into the chunk after the last and the
    batches begun on the way."""
    limit = int(chunks["limit"].iloc[0])
    cur = np.arange(limit, dtype=np.int64)
    steps = np.zeros(limit, dtype=np.int64)
    for _chunk, part in chunks.sort_values(["chunk", "entry"], kind="stable").groupby("chunk", sort=True):
        n = int(part["body"].iloc[0])
        exits = part["exit"].to_numpy(dtype=np.int64)
        counts = part["steps"].to_numpy(dtype=np.int64)
        inside = cur < n
        if (cur[inside] >= len(exits)).any():
            raise ValueError("batch start beyond the chunk's entry table; chunk smaller than the row limit")
        idx = cur[inside]
        steps[inside] += counts[idx]
        cur = np.where(inside, 0, cur - n)
        cur[inside] = exits[idx]
    out = pd.DataFrame({"entry": np.arange(limit, dtype=np.int64), "exit": cur, "steps": steps})
    for name, value in zip(cols, key):
        out[name] = value
    return out


def _chain_groups(cols: list[str], key, groups: pd.DataFrame) -> pd.DataFrame:
    """Each chunk group's entry and the batches begun before it, from the shard's start."""
    rows = []
    start, before = 0, 0
    for group, part in groups.sort_values(["group", "entry"], kind="stable").groupby("group", sort=True):
        rows.append((group, start, before))
        before += int(part["steps"].to_numpy()[start])
        start = int(part["exit"].to_numpy()[start])
    out = pd.DataFrame(rows, columns=["group", "g_start", "g_before"])
    for name, value in zip(cols, key):
        out[name] = value
    return out


def _batch_starts(group: list[str], key, pdf: pd.DataFrame) -> pd.DataFrame:
    """Offset and number of every batch that begins in a chunk, and of one under way at its first row."""
    pdf, n, sizes, quota, limit = _chunk_rows(pdf)
    nxt = _next_starts(sizes, quota, limit, n)
    p, number = int(pdf["start"].iloc[0]), int(pdf["before"].iloc[0])
    rows = [(0, number - 1)] if p > 0 else []
    while p < n:
        rows.append((p, number))
        p, number = int(nxt[p]), number + 1
    out = pd.DataFrame(rows, columns=["off", "batch_no"])
    for name, value in zip(group, key):
        out[name] = value
    return out


def _chain_in_two_levels(trans: DataFrame, shard_cols: list[str], shard_fields, chain_group: int) -> DataFrame:
    """Chunk starts of shards with many chunks, without one task holding a whole shard's
    tables: runs of ``chain_group`` chunks are composed into one table each, those are
    chained per shard, and each run is then walked from its known entry."""
    shard_names = list(shard_cols)
    grouped = [*shard_names, "group"]
    long_f = T.LongType()

    def compose(key, pdf):
        return _compose(grouped, key, pdf)

    def chain_groups(key, pdf):
        return _chain_groups(shard_names, key, pdf)

    def walk(key, pdf):
        return _walk(grouped, key, pdf, int(pdf["g_start"].iloc[0]), int(pdf["g_before"].iloc[0]))

    runs = trans.withColumn("group", F.floor(F.col("chunk") / F.lit(int(chain_group))).cast("long"))
    composed = runs.groupBy(*grouped).applyInPandas(
        compose,
        T.StructType(
            [T.StructField("entry", long_f), T.StructField("exit", long_f), T.StructField("steps", long_f)]
            + shard_fields
            + [T.StructField("group", long_f)]
        ),
    )
    group_starts = composed.groupBy(*shard_cols).applyInPandas(
        chain_groups,
        T.StructType(
            [T.StructField("group", long_f), T.StructField("g_start", long_f), T.StructField("g_before", long_f)]
            + shard_fields
        ),
    )
    chain_schema = T.StructType(
        [T.StructField("chunk", long_f), T.StructField("start", long_f), T.StructField("before", long_f)]
        + shard_fields
        + [T.StructField("group", long_f)]
    )
    return runs.join(group_starts, grouped, "inner").groupBy(*grouped).applyInPandas(walk, chain_schema).drop("group")


def assign_quota_batches(
    ranked: DataFrame,
    shard_cols: list[str] = SHARD,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chain_group: int = DEFAULT_CHAIN_GROUP,
) -> DataFrame:
    """Number the batches of every shard by the byte-quota and row-limit rule.

    ``ranked`` needs ``rank``, ``size``, ``quota`` and ``limit`` plus the shard columns.
    Returns its rows with ``batch_no`` (zero-based within the shard).
    """
    chunk = F.greatest(F.lit(int(chunk_rows)), F.col("limit"))
    base = ranked.withColumn("_chunk_len", chunk)
    degenerate = (F.col("quota") <= 0) | (F.col("limit") <= 0)
    trivial = base.where(degenerate).withColumn("batch_no", F.col("rank"))
    normal = base.where(~degenerate)

    body = normal.withColumn("chunk", F.floor((F.col("rank") - 1) / F.col("_chunk_len")).cast("long")).withColumn(
        "off", F.pmod(F.col("rank") - 1, F.col("_chunk_len"))
    )
    # The sweep passes "quota" as a shard column too; name each column once.
    rule_cols = [c for c in ("size", "quota", "limit") if c not in shard_cols]
    halo = body.where((F.col("chunk") > 0) & (F.col("off") < F.col("limit"))).select(
        *shard_cols,
        (F.col("chunk") - 1).alias("chunk"),
        (F.col("off") + F.col("_chunk_len")).alias("off"),
        *rule_cols,
        F.lit(True).alias("halo"),
    )
    kernel_in = body.select(*shard_cols, "chunk", "off", *rule_cols, F.lit(False).alias("halo")).unionByName(halo)

    group = [*shard_cols, "chunk"]
    shard_names = list(shard_cols)
    fields = {f.name: f for f in ranked.schema.fields}
    shard_fields = [fields[c] for c in shard_cols]
    trans_schema = T.StructType(
        shard_fields
        + [
            T.StructField("chunk", T.LongType()),
            T.StructField("entry", T.LongType()),
            T.StructField("exit", T.LongType()),
            T.StructField("steps", T.LongType()),
            T.StructField("body", T.LongType()),
            T.StructField("limit", T.LongType()),
        ]
    )

    def transitions(key, pdf):
        return _transitions(group, key, pdf)

    trans = kernel_in.groupBy(*group).applyInPandas(transitions, trans_schema)
    long_f = T.LongType()
    starts = _chain_in_two_levels(trans, shard_cols, shard_fields, chain_group)

    def batch_starts(key, pdf):
        return _batch_starts(group, key, pdf)

    begun_schema = T.StructType(
        [T.StructField("off", long_f), T.StructField("batch_no", long_f)] + shard_fields + [T.StructField("chunk", long_f)]
    )
    begun = kernel_in.join(starts, group, "inner").groupBy(*group).applyInPandas(batch_starts, begun_schema)
    # A start sorts right before the row that it begins with; rows take the number of the last start.
    so_far = Window.partitionBy(*group).orderBy("off", F.col("_start").asc_nulls_last())
    assigned = (
        body.unionByName(begun.withColumnRenamed("batch_no", "_start"), allowMissingColumns=True)
        .withColumn("batch_no", F.last("_start", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .where("_start is null")
    )
    result_cols = [c for c in ranked.columns] + ["batch_no"]
    return assigned.select(*result_cols).unionByName(trivial.select(*result_cols))


def batch_by_quota(routed: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Batch numbers of every routed delivery; dead letters get null. Payloads are decoded once."""
    rows = cut_lineage(quota_sequence(routed, dead_letters=True))
    is_dead = F.col("route") == DEADLETTER
    batched = assign_quota_batches(_ranked(rows.where(~is_dead)), SHARD, chunk_rows)
    dead = rows.where(is_dead).select("ack_id", *SHARD, "route", F.lit(None).cast("long").alias("batch_no"))
    return batched.select("ack_id", *SHARD, "route", "batch_no").unionByName(dead)


def batches_with(routed: DataFrame, payload: Column, name: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """As :func:`batches_of`, with a large column ``name`` that joins in after batches are cut."""
    rows = cut_lineage(quota_sequence(routed, payload.alias(name), F.monotonically_increasing_id().alias("_row")))
    batched = assign_quota_batches(_ranked(rows.drop(name)), SHARD, chunk_rows)
    return batched.join(rows.select("_row", name), "_row").drop("_row")


def batches_of(routed: DataFrame, *extra, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Accept and drop rows with ``size``, ``quota``, ``limit``, ``rank`` and ``batch_no``."""
    return assign_quota_batches(rank_sequence(quota_sequence(routed, *extra)), SHARD, chunk_rows)


def pack_batches(batched: DataFrame) -> DataFrame:
    """One JSON array per batch of its accepted records' JSON objects, in batch order.

    A batch holds at most ``limit`` rows, so each collected list is bounded.
    """
    acc = batched.where(F.col("route") == ACCEPT)
    packed = acc.groupBy(*SHARD, "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("rank", "json"))).alias("_items")
    )
    return packed.select(
        *SHARD,
        "batch_no",
        F.size("_items").cast("long").alias("n_records"),
        F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["json"]), ","), F.lit("]")).alias(
            "records_json"
        ),
    )


def quota_sweep(routed: DataFrame, quotas: list[int], chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Batches per subscription under several memory quotas, from one ranking of the rows."""
    ranked = rank_sequence(quota_sequence(routed)).select(*SHARD, "rank", "size", "limit", "route")
    scenarios = ranked.withColumn("quota", F.explode(F.array(*[F.lit(int(q)).cast("long") for q in quotas])))
    batched = assign_quota_batches(scenarios, [*SHARD, "quota"], chunk_rows)
    per_batch = batched.groupBy(*SHARD, "quota", "batch_no").agg(
        F.sum(F.when(F.col("route") == ACCEPT, 1).otherwise(0)).alias("_records"),
        F.sum("size").cast("long").alias("_bytes"),
    )
    return per_batch.groupBy("subscription_id", "quota").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("_records").alias("mean_records"),
        F.max("_bytes").cast("long").alias("max_bytes"),
    )


def batch_stats(batched: DataFrame) -> DataFrame:
    return batched.groupBy(*SHARD, "batch_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("route") == ACCEPT, 1).otherwise(0)).cast("long").alias("records"),
        F.sum("size").cast("long").alias("bytes"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )


def flush_reasons(batched: DataFrame) -> DataFrame:
    # One row per batch, used twice below: materialised once so the batching plan runs
    # once. The shard's last batch then joins back without a count up front; adaptive
    # execution broadcasts it when its measured size is small.
    per_batch = cut_lineage(
        batched.groupBy(*SHARD, "batch_no").agg(
            F.sum("size").cast("long").alias("closing_bytes"),
            F.count(F.lit(1)).alias("closing_count"),
            F.first("quota").alias("_quota"),
        )
    )
    last = per_batch.groupBy(*SHARD).agg(F.max("batch_no").alias("_last"))
    joined = per_batch.join(last, SHARD)
    reason = (
        F.when(F.col("batch_no") == F.col("_last"), F.lit("end"))
        .when(F.col("closing_bytes") >= F.col("_quota"), F.lit("quota"))
        .otherwise(F.lit("count"))
    )
    return joined.select(*SHARD, "batch_no", reason.alias("reason"), "closing_bytes", "closing_count")


def batch_labels(batched: DataFrame, settings: DataFrame, prefix: str | None = None, default_job: str = "bronze_ingest") -> DataFrame:
    jobs = settings.select("subscription_id", "job_name", "folder_path")
    per_batch = batched.groupBy(*SHARD, "batch_no").agg(
        F.max("publish_time").alias("_latest"),
        F.sum(F.when(F.col("route") == ACCEPT, 1).otherwise(0)).cast("long").alias("n_records"),
        F.sum("size").cast("long").alias("n_bytes"),
    )
    job = F.coalesce(F.col("job_name"), F.lit(default_job))
    stem = F.concat(job, F.lit("_"), C.utc_stamp("_latest"), F.lit(".json"))
    label = stem if prefix is None else F.concat(F.lit(prefix + "_"), stem)
    return per_batch.join(jobs, "subscription_id").select(
        *SHARD, "batch_no", label.alias("label"), "n_records", "n_bytes", "folder_path"
    )


def batch_by_count(routed: DataFrame, n: int | None = None) -> DataFrame:
    """Consecutive chunks of at most ``n`` accepted records per shard (default: flow_control)."""
    acc = routed.where(F.col("route") == ACCEPT).select(
        "ack_id", "topic_id", "subscription_id", C.utc_date("publish_time").alias("publish_date"),
        "publish_time", "message_id", "received_at", F.col("flow_control").cast("long").alias("_n"),
    )
    ranked = rank_sequence(acc)
    size = F.lit(int(n)) if n is not None else F.col("_n")
    return ranked.select(
        "ack_id", *SHARD, F.floor((F.col("rank") - 1) / size).cast("long").alias("batch_no")
    )


def batch_by_time(routed: DataFrame) -> DataFrame:
    acc = routed.where(F.col("route") == ACCEPT)
    start = C.utc_floor("publish_time", F.col("patrol_interval"))
    return acc.select(
        "ack_id",
        "subscription_id",
        start.alias("window_start"),
        F.timestamp_micros(F.unix_micros(start) + F.col("patrol_interval").cast("long") * 1_000_000).alias("window_end"),
    )
