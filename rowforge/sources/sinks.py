"""Writing results: text lines, save modes, routed folders, copies and appends.

The default save mode fails when the target exists, which is what the batch
jobs expect of an output folder; jobs that replace their output say so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def text_line(cols: Sequence[str], sep: str = "\t"):
    """Fields joined by ``sep`` with no quoting; a NULL field is written as empty text.

    ``concat_ws`` alone would skip NULLs and shift later fields, so each field
    is turned into text first.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_text(df: DataFrame, cols: Sequence[str], path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write ``cols`` as ``sep``-separated text lines, one file per partition, in partition order."""
    check_mode(mode)
    df.select(text_line(cols, sep).alias("value")).write.mode(mode).text(path)


def save(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write ``df`` under one of the save modes (fail if it exists, replace, append, ignore)."""
    check_mode(mode)
    df.write.mode(mode).format(fmt).save(path)


def save_and_reload(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` and return the written table, so later reads do not recompute it."""
    save(df, path, fmt, mode)
    return df.sparkSession.read.format(fmt).load(path)


def write_routed(
    df: DataFrame,
    route: str,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    text_cols: Sequence[str] | None = None,
    sep: str = "\t",
) -> None:
    """One folder per route value (``route=<n>``); an empty route gets no folder.

    With ``text_cols`` the files are ``sep``-separated text lines. The row
    order within each task is kept, so a frame prepared by
    :func:`rowforge.operators.ordering.sort_within_route` gives sorted files.
    """
    check_mode(mode)
    if text_cols is not None:
        out = df.select(route, text_line(text_cols, sep).alias("value"))
        out.write.mode(mode).partitionBy(route).text(path)
    else:
        df.write.mode(mode).partitionBy(route).format(fmt).save(path)


def dataset_copy(
    spark: SparkSession,
    src: str,
    dst: str,
    src_format: str = "parquet",
    dst_format: str = "parquet",
    mode: str = "errorifexists",
) -> DataFrame:
    """Copy a data set row for row to another location and format; the source is only read.

    ``src`` and ``dst`` are URIs, so the copy may cross file systems
    (``file://``, ``hdfs://``, object stores). Returns the copy as read back.
    """
    check_mode(mode)
    spark.read.format(src_format).load(src).write.mode(mode).format(dst_format).save(dst)
    return spark.read.format(dst_format).load(dst)


def dataset_append(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Add rows to an existing data set as new files, leaving existing files untouched."""
    df.write.mode("append").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def check_mode(mode: str) -> None:
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}")
