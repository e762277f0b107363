"""Data-set jobs: copies across file systems and formats, text-file compaction, equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.joins import reduce_side_join
from rowforge.operators.ordering import global_position
from rowforge.session import run_folder, table
from rowforge.sources.files import LINE_ORDER, compact_text_files, text_scan
from rowforge.sources.sinks import dataset_copy as copy_rows

# The copy is written in a different format from the source.
COPY_FORMAT = "orc"


def dataset_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the traffic-log data set row for row into ORC; fails if the target exists."""
    src = f"{tables_dir.rstrip('/')}/flow_lines.parquet"
    dst = f"{run_folder(spark, 'dataset_copy')}/flow_lines.{COPY_FORMAT}"
    return copy_rows(spark, src, dst, src_format="parquet", dst_format=COPY_FORMAT).select("file", "line_no", "value")


def compacted_lines(spark: SparkSession, src: str, dst: str, n_files: int = 4) -> DataFrame:
    """Compact the text files of ``src`` into ``n_files`` files and read them back in order.

    Returns ``[pos, value]``: each line with its 0-based place in the
    compacted sequence (files in name order, lines in file order), which is
    the order of the source lines by file path and position.
    """
    compact_text_files(spark, src, dst, n_files)
    back = text_scan(spark, dst)
    return global_position(back, list(LINE_ORDER), "pos").select((F.col("pos") - 1).alias("pos"), "value")


def orders_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's name: an inner equi-join on the customer key."""
    orders = table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
    customers = table(spark, tables_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_name")
    joined = reduce_side_join(orders, customers, "o_custkey")
    return joined.select("o_orderkey", "o_custkey", "c_name", "o_totalprice", "o_orderdate")
