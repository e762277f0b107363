"""Streaming jobs that keep a current table: traffic totals, word counts, bill cells.

Each micro-batch is reduced on its own (sums per phone, counts per word,
newest value per cell), merged with the current rows of the keys that it
touches, and the updated rows are written as partition ``batch_id=<n>``,
replacing that partition if it exists. The current table is each key's row of
the last batch that changed it (:func:`newest_rows`). The file source and the
checkpoint give every input file to exactly one batch id, and a batch that is
re-run after a stop only reads earlier partitions, so it writes the same rows
again and no line is lost or counted twice. :func:`compact` folds the
partitions into one when they have grown many.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce as fold
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from rowforge.operators.aggregate import sum_per_key, word_count
from rowforge.operators.keyed import CELL, CELL_DDL, latest_cells
from rowforge.operators.records import TRAFFIC_COUNTERS
from rowforge.plans.traffic import traffic_totals
from rowforge.sources.paths import child_dirs, exists

LINE_DDL = "file STRING, line_no BIGINT, value STRING"
BATCH = "batch_id"


def _folded_through(spark: SparkSession, table_path: str) -> int:
    """The last batch whose rows :func:`compact` folded into this table, or -1."""
    ids = [int(name.partition("=")[2]) for name in child_dirs(spark, table_path) if name.startswith(f"{BATCH}=")]
    return max([-1, *(-1 - i for i in ids if i < 0)])


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own partition, in place of what an earlier try left there."""
    marked = rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(table_path)


def earlier_batches(spark: SparkSession, table_path: str, schema: StructType, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote, with its ``batch_id`` column; no rows if there is no table yet."""
    full = StructType([*schema.fields]).add(BATCH, LongType())
    if not exists(spark, table_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_path).where(F.col(BATCH) < batch_id)


def newest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row of the last batch that changed it."""
    rest = [c for c in batches.columns if c not in (*keys, BATCH)]
    newest = batches.groupBy(*keys).agg(F.max(F.struct(BATCH, *rest)).alias("_row"))
    return newest.select(*keys, *[f"_row.{c}" for c in rest])


def _writer(
    table_path: str, reduce: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], keys: Sequence[str]
):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= _folded_through(spark, table_path):
            return  # a replay of a batch that is already part of the folded rows
        new = reduce(batch).persist()
        current = newest_rows(earlier_batches(spark, table_path, new.schema, batch_id), keys)
        same_key = fold(and_, [current[k].eqNullSafe(new[k]) for k in keys])
        touched = current.join(new, same_key, "left_semi")
        write_batch(merge(touched.unionByName(new)), table_path, batch_id)
        new.unpersist()

    return write


def start_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def read_lines(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files under ``source`` as a stream of lines with a fixed schema.

    ``fmt='parquet'`` reads ``(file, line_no, value)`` rows; ``fmt='text'``
    reads raw log files, one ``value`` per line, with the file path added.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(source).select(F.col("_metadata.file_path").alias("file"), "value")
    return reader.schema(LINE_DDL).format(fmt).load(source)


def totals_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """What :func:`traffic_totals_stream` does with each micro-batch of lines."""
    return _writer(table_path, traffic_totals, lambda sums: sum_per_key(sums, "phone", TRAFFIC_COUNTERS), ["phone"])


def traffic_totals_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-phone traffic totals current as traffic files arrive."""
    lines = read_lines(spark, source, fmt, max_files_per_trigger)
    return start_batches(lines, totals_writer(table_path), checkpoint, available_now, processing_time)


def word_count_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    sep: str = ",",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep word counts current as word files arrive."""
    lines = read_lines(spark, source, fmt, max_files_per_trigger)
    write = _writer(table_path, lambda b: word_count(b, sep=sep), lambda n: sum_per_key(n, "word", ["n"]), ["word"])
    return start_batches(lines, write, checkpoint, available_now, processing_time)


def cell_puts_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Apply cell puts as they arrive; per cell the newest version (then greatest value) wins."""
    reader = spark.readStream.schema(CELL_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    puts = reader.format(fmt).load(source)
    write = _writer(table_path, latest_cells, latest_cells, CELL)
    return start_batches(puts, write, checkpoint, available_now, processing_time)


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current totals per phone."""
    return newest_rows(spark.read.parquet(table_path), ["phone"])


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current counts per word."""
    return newest_rows(spark.read.parquet(table_path), ["word"])


def read_cells(spark: SparkSession, table_path: str) -> DataFrame:
    """The current cells: the newest put per cell over all batches."""
    return newest_rows(spark.read.parquet(table_path), CELL)


def compact(merged: DataFrame, table_path: str, batch_id: int) -> None:
    """Write an already merged table, which holds batches up to ``batch_id``, as one partition of a new table path.

    ``merged`` comes from one of the ``read_*`` functions; the caller writes
    it to a fresh path while the stream is stopped and goes on with that path.
    The partition's negative number is never that of a batch, so later
    batches stand beside it, and replayed ones that it holds are left out.
    """
    folded = F.lit(-1 - batch_id).cast("bigint")
    merged.withColumn(BATCH, folded).write.partitionBy(BATCH).parquet(table_path)
