"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.session import run_folder

#: Row keys (8 bytes each) are broadcast up to this many; beyond it the join shuffles.
MAX_BROADCAST_KEYS = 1_000_000


#: Makes Spark remove a query's shuffle files when the query ends instead of when the JVM next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside leave no shuffle files on the executors' disks."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh shared folder for tables that are needed inside only; it is removed with them."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, or to a passing one, and return the stored copy.

    The stored copy cuts the lineage, survives lost executors, and is read as
    often as needed without being computed again.
    """
    path = f"{folder}/{job}-{uuid4().hex}" if folder else run_folder(df.sparkSession, job)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without_named(docs: DataFrame, *names: str, but: str) -> DataFrame:
    """``docs`` without the columns, apart from ``but``, that bear one of ``names`` in any case: they are made anew."""
    made = {name.lower() for name in names}
    return docs.drop(*[c for c in docs.columns if c.lower() in made and c != but])


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` with numbered rows; ids may be null or repeated, so they can't name a row.

    The numbers depend on how files are dealt to tasks, which changes with the
    executors at hand. They are written with the rows, so every pass reads the same.
    """
    key = free_name(docs, "row_key")
    return saved(docs.withColumn(key, F.monotonically_increasing_id()), "keyed_rows"), key


def without_rows(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose ``key`` is in the stored table ``dropped``."""
    dropped = dropped.select(key)
    if dropped.count() <= MAX_BROADCAST_KEYS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, key, "left_anti")
