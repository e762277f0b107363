"""File-tree jobs over a table of files ``(path, modified_at, content)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators import filetree as ft
from rowforge.operators.joins import keys_exist, near_texts, plain_path
from rowforge.plans.nodes import snapshot
from rowforge.session import run_folder, table

# Lines per file written by the line merge.
MERGE_FILE_LINES = 1_000_000
# Folder column of merged output: a short hash, as a directory's path can be too long for a folder name.
FOLDER = "folder"


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "fs_files").select("path", "content")


def usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.directory_usage(files(spark, tables_dir), table(spark, tables_dir, "dir_quotas"))


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file with path, name, size in bytes and 128 MiB block count."""
    return ft.file_listing(files(spark, tables_dir))


def directory_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and space use of every directory against its quotas."""
    return usage(spark, tables_dir)


def quota_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories over a name or space quota, and by how much."""
    return ft.quota_violations(usage(spark, tables_dir))


def line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file with the byte offset where it starts."""
    return ft.file_lines(files(spark, tables_dir)).select("path", "offset", "value")


def small_file_merge_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each directory's direct files merged into one byte string, written one file per directory."""
    out = f"{run_folder(spark, 'small_file_merge_bytes')}/merged"
    write_merged_bytes(ft.merge_bytes(files(spark, tables_dir)), out)
    return spark.read.parquet(out).select("dir", "n_files", "content")


def in_folders(merged: DataFrame) -> DataFrame:
    return merged.withColumn(FOLDER, F.substring(F.sha2("dir", 256), 1, 32))


def write_merged_bytes(merged: DataFrame, path: str) -> None:
    """Write every directory's merged bytes as one file in a folder of its own."""
    in_folders(merged).write.partitionBy(FOLDER).parquet(path)


def write_merged_lines(merged: DataFrame, path: str, file_lines: int = MERGE_FILE_LINES) -> None:
    """Write each directory's lines into files of ``file_lines`` lines, ``part=0`` first.

    Each run of lines is one file, sorted by ``pos``, so reading the parts in
    order gives the directory's lines in order, and a large directory is
    written by many tasks.
    """
    runs = in_folders(merged).withColumn("part", F.floor(F.col("pos") / file_lines))
    (
        runs.repartition(FOLDER, "part")
        .sortWithinPartitions(FOLDER, "part", "pos")
        .write.partitionBy(FOLDER, "part")
        .parquet(path)
    )


def small_file_merge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each directory's lines in order, compacted into as few files as their number of lines allows."""
    merged = ft.merge_lines(files(spark, tables_dir))
    out = f"{run_folder(spark, 'small_file_merge_lines')}/merged"
    write_merged_lines(merged, out)
    return spark.read.parquet(out).select("dir", "pos", "value")


def file_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each manifest file path exists in the tree, byte for byte."""
    wanted = table(spark, tables_dir, "path_manifest").where(F.col("kind") == "file").select("path")
    return keys_exist(wanted, files(spark, tables_dir).select("path"), "path")


def manifest_path_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every manifest path that doesn't exist, the existing paths of its kind that differ by spelling slips only."""
    existing = files(spark, tables_dir).select(F.lit("file").alias("kind"), "path")
    existing = existing.unionByName(snapshot(spark, tables_dir).select(F.lit("node").alias("kind"), "path"))
    missing = table(spark, tables_dir, "path_manifest").select("kind", "path").distinct().join(existing, ["kind", "path"], "left_anti")
    missing, existing = (df.withColumn("text", plain_path(F.col("path"))) for df in (missing, existing))
    near = near_texts(missing, existing)
    found = missing.join(near, missing.text == near.left).select("kind", "path", "right", "edits")
    meant = existing.select("kind", F.col("text").alias("right"), F.col("path").alias("candidate"))
    return found.join(meant, ["kind", "right"]).select("kind", "path", "candidate", F.col("edits").cast("int").alias("edits"))
