"""Sorting, global positions and top-k.

A global sort is range-partitioned and runs in parallel; nothing is funnelled
through one task. Positions 1..N over a total order are computed without a
window over the whole data set: the sorted set is tagged with its partition
and the row's place inside it, saved once, and each partition's starting
offset comes from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowforge.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``, 1..N without gaps.

    ``order`` should be a total order (ties broken), otherwise tied rows get
    positions in an unspecified order. The result keeps the sorted layout, so
    writing it produces files in order.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright("_rid", _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window and the broadcast are bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1)
    out = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return out.select((F.col("_offset") + local + 1).alias(name), *df.columns)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k (fewer if fewer rows).

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most k rows per partition, so only k rows ever meet.
    """
    first = df.orderBy(*order).limit(k)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)


def sort_within_route(df: DataFrame, route: str, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition by (route, keys) and sort inside partitions.

    Written with ``partitionBy(route)``, each route folder then holds files
    whose names follow key order, each file sorted, and a large route is
    spread over many tasks instead of one.
    """
    cols = [route, *keys]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)
