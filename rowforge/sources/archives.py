"""Small files packed into archives of about a target size, with an index to find each file again.

Files of one folder follow each other in byte order of their paths. Where a file
starts in that order decides its archive, so all archives but a folder's last
are near the target size and no task has to see a whole folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.operators.filetree import directory_of
from rowforge.operators.sequence import sum_before_within
from rowforge.sources.paths import exists
from rowforge.sources.sinks import save_and_reload
from rowforge.sources.tree import list_tree, open_root

COPY_BYTES = 8 << 20


def archive_places(files: DataFrame, target: int) -> DataFrame:
    """``[dir, path, archive_no, offset, length]`` for files (path, length): a new archive about every ``target`` bytes."""
    sized = files.select(directory_of("path").alias("dir"), "path", "length")
    placed = sum_before_within(sized, ["dir"], ["path"], "length", "_before")
    number = ((F.col("_before") - F.col("_before") % target) / target).cast("bigint")
    start = F.min("_before").over(Window.partitionBy("dir", "archive_no"))
    return placed.withColumn("archive_no", number).select("dir", "path", "archive_no", (F.col("_before") - start).alias("offset"), "length")


def archive_small_files(spark: SparkSession, root: str, out: str, target: int) -> DataFrame:
    """Pack all files below ``root``, hidden and empty ones too, into ``out/archives`` and return the index.

    The archive ``n`` of a folder is the file ``<folder>/<n>.bin`` there; the
    index is written to ``out/index``. The source stays as it is, and the job
    fails if ``out`` exists.
    """
    if exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    index = save_and_reload(archive_places(list_tree(spark, root).where(~F.col("is_dir")), target), f"{out}/index")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source, base), (store, archives) = open_root(root), open_root(f"{out}/archives")
        current, part, stream = None, None, None

        def finish() -> None:
            if stream:
                stream.close()
                store.move(part, current)

        for batch in batches:
            for folder, number, path in zip(*(column.to_pylist() for column in batch.columns)):
                archive = f"{archives}{folder.rstrip('/')}/{number}.bin"
                if archive != current:
                    finish()
                    # written under a name of its own, so that a second try can't mix with the first
                    current, part = archive, f"{archive}.{uuid.uuid4().hex}"
                    store.create_dir(archive.rpartition("/")[0])
                    stream = store.open_output_stream(part)
                with source.open_input_stream(base + path) as file:
                    while block := file.read(COPY_BYTES):
                        stream.write(block)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["packed"])
        finish()

    together = index.select("dir", "archive_no", "path").repartition("dir", "archive_no")
    together.sortWithinPartitions("dir", "archive_no", "path").mapInArrow(run, "packed long").agg(F.sum("packed")).collect()
    return index
