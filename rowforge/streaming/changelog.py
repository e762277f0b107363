"""Streaming change-log jobs: the labelled change feed and the live tree snapshot.

Two designs keep per-path state in Spark's state store with progress in the
checkpoint, so a restarted query continues where it stopped:

- :func:`history_stream` is exact for any arrival order. Its state is the
  deduplicated history of each (path, seq chunk), bounded by the chunk width,
  written each batch to a table from which :func:`read_history_changes` and
  :func:`read_history_snapshot` derive the feed and the tree with the batch
  operators, so they equal the batch replay however rows are delivered.
- :func:`change_feed_stream` and :func:`snapshot_stream` keep only a few
  fields per path and append labels as they go, by a Python call for each path
  (``applyInPandasWithState``). They need each path's rows in
  ``seq`` order apart from redelivered copies (a row whose ``seq`` is not
  above the last one applied to its path is treated as a copy).

By default a micro-batch takes at most ``BATCH_BYTES`` of new files, so a long
backlog is worked off in bounded steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from rowforge.operators.changelog import SNAPSHOT_COLUMNS, labelled_changes, tree_snapshot

LOG_DDL = "seq BIGINT, ts TIMESTAMP, op STRING, path STRING, data STRING"
FEED_DDL = "seq BIGINT, path STRING, parent STRING, change STRING"
FEED_STATE_DDL = "live BOOLEAN, last_seq BIGINT"
SNAPSHOT_DDL = (
    "path STRING, data STRING, data_version BIGINT, created_seq BIGINT, modified_seq BIGINT, "
    "ctime TIMESTAMP, mtime TIMESTAMP, live BOOLEAN"
)
SNAPSHOT_STATE_DDL = (
    "live BOOLEAN, last_seq BIGINT, data STRING, data_version BIGINT, created_seq BIGINT, "
    "modified_seq BIGINT, ctime_us BIGINT, mtime_us BIGINT"
)
BATCH = "batch_id"
# Default limit on new input per micro-batch for the state functions.
BATCH_BYTES = 1 << 30


def _new_rows(batches: Iterator[pd.DataFrame], last_seq: int) -> pd.DataFrame:
    """This path's rows not yet applied, one per seq, in seq order."""
    frames = list(batches)
    rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    seq = rows["seq"].to_numpy()
    fresh = seq > last_seq
    if not fresh.all():
        rows, seq = rows[fresh], seq[fresh]
    if len(seq) > 1 and not (np.diff(seq) > 0).all():
        _, first = np.unique(seq, return_index=True)
        rows = rows.iloc[first]
    return rows.reset_index(drop=True)


def _parent(path: str) -> str:
    up = path.rsplit("/", 1)[0] if "/" in path else ""
    return up or "/"


def label_path_changes(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function: label one path's new changes and remember whether it is live."""
    path = key[0]
    live, last_seq = state.get if state.exists else (False, -(2**63))
    rows = _new_rows(batches, last_seq)
    if rows.empty:
        return
    is_put = (rows["op"] == "put").to_numpy()
    live_before = np.concatenate([[bool(live)], is_put[:-1]])
    change = np.where(is_put & live_before, "changed", np.where(is_put, "created", np.where(live_before, "deleted", "")))
    state.update((bool(is_put[-1]), int(rows["seq"].iloc[-1])))
    keep = change != ""
    yield pd.DataFrame(
        {"seq": rows["seq"][keep].to_numpy(), "path": path, "parent": _parent(path), "change": change[keep]}
    )


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _ts(us):
    return None if us is None or pd.isna(us) else pd.Timestamp(int(us), unit="us")


def replay_path(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function: apply one path's new changes to its node and emit the node as it now is."""
    path = key[0]
    if state.exists:
        live, last_seq, data, version, created, modified, ctime_us, mtime_us = state.get
    else:
        live, last_seq = False, -(2**63)
        data = version = created = modified = ctime_us = mtime_us = None
    rows = _new_rows(batches, last_seq)
    if rows.empty:
        return
    for seq, ts, op, value in zip(rows["seq"], rows["ts"], rows["op"], rows["data"]):
        if op == "put":
            if live:
                version += 1
            else:
                live, version, created, ctime_us = True, 0, int(seq), _micros(ts)
            data, modified, mtime_us = (None if pd.isna(value) else value), int(seq), _micros(ts)
        elif live:
            live = False
    state.update((live, int(rows["seq"].iloc[-1]), data, version, created, modified, ctime_us, mtime_us))
    yield pd.DataFrame(
        {
            "path": [path], "data": [data], "data_version": [version], "created_seq": [created],
            "modified_seq": [modified], "ctime": [_ts(ctime_us)], "mtime": [_ts(mtime_us)], "live": [live],
        }
    )


def read_log(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = BATCH_BYTES,
) -> DataFrame:
    """New log files under ``source`` as a stream, at most one file count or byte size per batch."""
    reader = spark.readStream.schema(LOG_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.format(fmt).load(source)


def change_feed_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each effective change, labelled created/changed/deleted, to the Parquet table ``output``."""
    feed = read_log(spark, source, fmt, max_files_per_trigger).groupBy("path").applyInPandasWithState(
        label_path_changes, FEED_DDL, FEED_STATE_DDL, "append", GroupStateTimeout.NoTimeout
    )
    w = feed.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def snapshot_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the live tree current: each batch writes the new state of every path it touched."""
    nodes = read_log(spark, source, fmt, max_files_per_trigger).groupBy("path").applyInPandasWithState(
        replay_path, SNAPSHOT_DDL, SNAPSHOT_STATE_DDL, "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(table_path)
        )

    w = nodes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The live tree: each path's row from the latest batch that touched it, if still live."""
    rows = spark.read.parquet(table_path)
    latest = rows.groupBy("path").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:], "live"), BATCH).alias("_s"))
    return latest.where(F.col("_s.live")).select("path", *[F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]])


# ---------------------------------------------------------------- any arrival order

# Seq values per state key: a path's history is kept in chunks of this width.
HISTORY_CHUNK = 1 << 16


def history_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None, available_now: bool = True, chunk_width: int = HISTORY_CHUNK,
) -> StreamingQuery:
    """Keep the deduplicated history of every path, whatever order its changes arrive in.

    The state holds every distinct change of a (path, seq chunk): seq, put or
    delete, and time, and the data of its newest put. Its size is bounded by
    the chunk width.

    Each batch writes the new history of the (path, seq chunk) keys it
    touched to partition ``batch_id=<n>`` of ``table_path`` (replacing it on
    replay). :func:`read_history_changes`, :func:`read_history_snapshot` and
    :func:`read_history_log` turn the table into the labelled feed, the live
    tree and the log.
    """
    log = read_log(spark, source, fmt, max_files_per_trigger)
    put = F.col("op") == "put"
    chunk = F.floor(F.col("seq") / F.lit(chunk_width)).cast("bigint").alias("chunk")
    kept = log.groupBy("path", chunk).agg(
        F.collect_set(F.struct("seq", put.alias("put"), F.unix_micros("ts").alias("ts_us"))).alias("_all"),
        F.max(F.when(put, F.struct("seq", "data"))).alias("_top"),
    )
    history = kept.select(
        "path", "chunk", F.col("_all.seq").alias("seqs"), F.col("_all.put").alias("puts"), F.col("_all.ts_us").alias("ts_us"),
        F.col("_top.seq").alias("top_seq"), F.col("_top.data").alias("top_data"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(table_path)
        )

    w = history.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def latest_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest history row of every (path, seq chunk), with the batch that wrote it."""
    rows = spark.read.parquet(table_path)
    newest = rows.groupBy("path", "chunk").agg(F.max_by(F.struct(*rows.columns), BATCH).alias("_h"))
    return newest.select("_h.*")


def compact_history(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write only the newest row of each (path, seq chunk) to ``new_path``, keeping batch ids.

    A table being read cannot be rewritten in place, so readers move to
    ``new_path`` once it is written; a stream can keep writing to it.
    """
    latest_history(spark, table_path).write.partitionBy(BATCH).parquet(new_path)


def read_history_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The log ``(seq, ts, op, path, data)`` kept by :func:`history_stream`, one row per change.

    Only each chunk's newest put carries its data, which is all a snapshot needs.
    """
    history = F.struct("seqs", "puts", "ts_us", "top_seq", "top_data").alias("_h")
    latest = latest_history(spark, table_path).select("path", history)
    changes = latest.select(
        "path", F.col("_h.top_seq").alias("top_seq"), F.col("_h.top_data").alias("top_data"),
        F.explode(
            F.arrays_zip(F.col("_h.seqs").alias("seq"), F.col("_h.puts").alias("put"), F.col("_h.ts_us").alias("ts_us"))
        ).alias("_c"),
    )
    return changes.select(
        F.col("_c.seq").alias("seq"),
        F.timestamp_micros(F.col("_c.ts_us")).alias("ts"),
        F.when(F.col("_c.put"), F.lit("put")).otherwise(F.lit("delete")).alias("op"),
        "path",
        F.when(F.col("_c.seq") == F.col("top_seq"), F.col("top_data")).alias("data"),
    )


def read_history_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """The labelled change feed ``[seq, path, parent, change]`` of the kept history."""
    return labelled_changes(read_history_log(spark, table_path)).select("seq", "path", "parent", "change")


def read_history_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The live tree of the kept history, as the batch snapshot computes it."""
    return tree_snapshot(read_history_log(spark, table_path))
