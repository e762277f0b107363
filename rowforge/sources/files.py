"""Reading real files: text lines, lines with byte offsets, file inventories, compaction.

These are the on-disk counterparts of the table-based file-tree operators:
``spark.read.text`` for splittable line reading, and the ``binaryFile`` source
(without its ``content`` column where only metadata is needed) for listings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.text import last_component
from rowforge.operators.filetree import BLOCK_SIZE
from rowforge.session import run_folder
from rowforge.sources.sinks import save_and_reload
from rowforge.sources.tree import list_tree, open_root, with_content

LINE_ORDER = ("file", "_block", "_row")


def text_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of every file under ``paths`` with its file and an in-file order key.

    Returns ``[file, value, _block, _row]``: sorting by (file, _block, _row)
    gives the lines in file order, as each split of a file is read in order
    and carries its starting byte. The read is splittable, so large files are
    spread over many tasks.
    """
    df = spark.read.text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        "value",
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _cut_at_returns(value: Column) -> Column:
    """The lines inside a record that ends at LF or the file's end; a final CR belongs to its end.

    The record is viewed with one character per byte, so any bytes survive.
    """
    text = F.regexp_replace(F.decode(value.cast("binary"), "ISO-8859-1"), r"\r\z", "")
    pieces = F.transform(F.split(text, "\r", -1), lambda piece: F.encode(piece, "ISO-8859-1").cast("string"))
    return F.when(F.contains(value, F.lit("\r")), pieces).otherwise(F.array(value))


def text_scan_offsets(
    spark: SparkSession, paths: str | list[str], keep: Mapping[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """``[path, line, offset, length]`` and the text of every line, with places and sizes in bytes.

    Lines end at LF, CRLF or a lone CR. Files are read in splits: each split's
    lines are numbered on their own and stored, and a table with one row per
    split tells where it starts, so a large file is spread over many tasks.
    ``keep`` names columns made from the text, to be kept instead of ``value``.
    A run of text without any LF must fit in one row.
    """
    keep = keep or {"value": lambda value: value}
    records = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.endswith("value", F.lit("\r")).alias("_crlf"),
        _cut_at_returns(F.col("value")).alias("_lines"),
    )
    lines = records.select("path", "_block", "_row", "_crlf", F.size("_lines").alias("_n"), F.posexplode("_lines").alias("_i", "_text"))
    length = F.octet_length("_text").cast("bigint")
    last_of_crlf = F.col("_crlf") & (F.col("_i") == F.col("_n") - 1)
    in_order = Window.partitionBy("path", "_block").orderBy("_row", "_i")
    placed = lines.withColumn("_bytes", length + 1 + last_of_crlf.cast("int")).select(
        "path", "_block", "_bytes", length.alias("length"),
        F.sum("_bytes").over(in_order).alias("_end"), F.row_number().over(in_order).alias("_line"),
        *[make(F.col("_text")).alias(name) for name, make in keep.items()],
    )
    placed = save_and_reload(placed, f"{run_folder(spark, 'text_scan_offsets')}/lines")
    splits = placed.groupBy("path", "_block").agg(F.max("_end").alias("_size"), F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for c, name in (("_size", "_start"), ("_count", "_first"))]
    offset = F.col("_start") + F.col("_end") - F.col("_bytes")
    return placed.join(splits.select("path", "_block", *starts), ["path", "_block"]).select(
        "path", (F.col("_first") + F.col("_line") - 1).alias("line"), offset.alias("offset"), "length", *keep
    )


def file_inventory(spark: SparkSession, root: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``[path, name, length, est_blocks]`` for every file below ``root``, empty and hidden ones included.

    The block count is ``ceil(length / block_size)``, an estimate of what the
    file system allocates.
    """
    files = list_tree(spark, root).where(~F.col("is_dir"))
    return files.select(
        F.concat(F.lit(open_root(root)[1]), "path").alias("path"),
        last_component("path").alias("name"),
        "length",
        F.ceil(F.col("length") / F.lit(block_size)).cast("bigint").alias("est_blocks"),
    )


def compact_text_files(spark: SparkSession, src: str, dst: str, n_files: int) -> None:
    """Rewrite the text files of ``src`` as ``n_files`` files in ``dst``, keeping every line and its order.

    Lines are ordered by file path and position in the file, range-partitioned
    into ``n_files`` runs and written one file per run, so reading ``dst``'s
    files in name order gives the lines in the original order. A file without
    a final newline does not run into the next one.
    """
    lines = text_scan(spark, src)
    ordered = lines.repartitionByRange(n_files, *LINE_ORDER).sortWithinPartitions(*LINE_ORDER)
    ordered.select("value").write.mode("errorifexists").text(dst)


def pack_small_files(spark: SparkSession, src: str, dst: str, n_files: int) -> DataFrame:
    """Store every file below ``src`` whole, as ``(path, length, content)`` rows in ``n_files`` Parquet files.

    The byte-exact form of small-file compaction: each file's bytes stay one
    value, files are range-partitioned by path so each output file holds a
    run of neighbouring paths in order. Empty and hidden files are stored too.
    Returns the packed table.
    """
    files = file_inventory(spark, src).select("path", "length")
    placed = files.repartitionByRange(n_files, "path").sortWithinPartitions("path")
    return save_and_reload(with_content(placed, src), dst)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines from :func:`text_scan` with ``line_no``, their 0-based place in their file.

    One task reads each split of a file in order, so scan ids inside a split
    are consecutive. A table with one row per split (its first id and line
    count) gives each split's starting line number; no window runs over a
    whole file, so a very large file is numbered by many tasks.
    """
    splits = lines.groupBy("file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    numbered = lines.join(starts, ["file", "_block"])
    return numbered.select(
        "file", (F.col("_start") + F.col("_row") - F.col("_first")).cast("bigint").alias("line_no"), "value"
    )
