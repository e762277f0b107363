"""Order-dependent values per key that stay balanced when one key is huge.

A window partitioned by key sends a hot key's rows (for example one node that
gets a third of all changes) to a single task. These helpers split every key's
rows into chunks of the order column (a transaction id), run the window per
(key, chunk), and carry what a chunk needs from earlier chunks through a small
summary table with one row per (key, chunk). The result equals the plain
per-key window; the largest window partition is one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowforge.operators.ordering import global_position

DEFAULT_CHUNKS = 1024
# Parts of the order column with equally many rows, each cut evenly into chunks.
QUANTILES = 64
# Rows a chunk holds at most, roughly, when the order column is evenly spread inside each part.
ROWS_PER_CHUNK = 1_000_000
_CHUNK = "_chunk"


def with_order_chunks(
    df: DataFrame,
    order: str,
    n_chunks: int = DEFAULT_CHUNKS,
    bounds: DataFrame | None = None,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add ``_chunk``: ranges of the integer column ``order`` with similar numbers of rows.

    The column's quantiles cut its range into ``QUANTILES`` parts, and each part
    is cut evenly. There are about ``n_chunks`` ranges, and more as the data
    grows, about one per ``rows_per_chunk`` rows. A few far-off values
    therefore can't push all other rows into one chunk. Quantiles and row count
    are read from ``bounds`` (default ``df``) at once; pass the cheapest frame
    that has the same column, such as the raw input.
    """
    shares = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
    source = df if bounds is None else bounds
    found, rows = source.agg(F.percentile_approx(order, shares, 10_000), F.count(F.lit(1))).first()
    # doubles, so ids near the 64-bit limits can't overflow the arithmetic
    cuts = sorted({float(cut) for cut in found or [0]})
    cuts = [*cuts[:-1], cuts[-1] + 1] if len(cuts) > 1 else [cuts[0], cuts[0] + 1 + abs(cuts[0])]
    value, parts = F.col(order).cast("double"), len(cuts) - 1

    def place(first: int, last: int) -> Column:
        """How many parts lie below the value, with the share of the part it is in."""
        if last - first == 1:
            return first + (value - cuts[first]) / (cuts[last] - cuts[first])
        middle = (first + last) // 2
        return F.when(value < cuts[middle], place(first, middle)).otherwise(place(middle, last))

    chunks = max(n_chunks, -(-rows // rows_per_chunk))
    return df.withColumn(_CHUNK, F.floor(place(0, parts) * (chunks / parts)).cast("bigint"))


def previous_values(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: its value on the key's previous row in ``order``.

    ``df`` must carry ``_chunk`` (see :func:`with_order_chunks`); NULL on a key's first row.
    """
    keys = list(keys)
    local_w = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    local = df.withColumn("_has_prev", F.lag(F.col(order)).over(local_w).isNotNull())
    for c in cols:
        local = local.withColumn(f"_lp_{c}", F.lag(c).over(local_w))
    last = df.groupBy(*keys, _CHUNK).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    carried = last.select(*keys, _CHUNK, F.lag("_last").over(Window.partitionBy(*keys).orderBy(_CHUNK)).alias("_carry"))
    joined = local.join(carried, [*keys, _CHUNK], "left")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_has_prev"), F.col(f"_lp_{c}")).otherwise(F.col("_carry").getField(c))
        )
    return joined.drop("_has_prev", "_carry", *[f"_lp_{c}" for c in cols])


def number_within(df: DataFrame, keys: Sequence[str], order: str, name: str = "n") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... per key in ``order`` (dense). ``df`` must carry ``_chunk``."""
    keys = list(keys)
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, _CHUNK).orderBy(order)) - 1)
    sizes = df.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, _CHUNK, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = local.join(offsets, [*keys, _CHUNK], "left")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_local", "_offset")


def max_before_within(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str = "prior") -> DataFrame:
    """Add ``name``: the largest ``value`` over earlier rows of the same key in ``order``.

    ``df`` must carry ``_chunk``. A window per (key, chunk) gives the local
    maximum; the maxima of a key's earlier chunks come from a table with one
    row per (key, chunk).
    """
    keys = list(keys)
    local_w = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(local_w))
    per_chunk = df.groupBy(*keys, _CHUNK).agg(F.max(value).alias("_per_chunk"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, _CHUNK, F.max("_per_chunk").over(earlier).alias("_carry"))
    out = local.join(carried, [*keys, _CHUNK], "left")
    return out.withColumn(name, F.greatest("_local", "_carry")).drop("_local", "_carry")


def _before(df: DataFrame, order: str, value: Column, agg) -> tuple[DataFrame, Column, Column]:
    """``agg`` (max or sum) of ``value`` over all rows earlier in ``order``; ``df`` carries ``_chunk``."""
    local_w = Window.partitionBy(_CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", agg(value).over(local_w))
    per_chunk = df.groupBy(_CHUNK).agg(agg(value).alias("_per_chunk"))
    earlier = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(_CHUNK, agg("_per_chunk").over(earlier).alias("_carry"))
    # One row per chunk, so the broadcast is bounded by the chunk count.
    out = local.join(F.broadcast(carried), _CHUNK, "left")
    return out, F.col("_local"), F.col("_carry")


def max_before(df: DataFrame, order: str, value: str | Column, name: str = "prior") -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows earlier in ``order`` (no key).

    ``df`` must carry ``_chunk``. The carried maxima form one row per chunk,
    so the only un-partitioned window runs over at most ``n_chunks`` rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    out, local, carry = _before(df, order, v, F.max)
    return out.withColumn(name, F.greatest(local, carry)).drop("_local", "_carry")


def sum_before(df: DataFrame, order: str, value: str | Column, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows earlier in ``order`` (0 for the first)."""
    v = F.col(value) if isinstance(value, str) else value
    out, local, carry = _before(df, order, v, F.sum)
    total = (F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))).cast("bigint")
    return out.withColumn(name, total).drop("_local", "_carry")


def sum_before_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str = "before"
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same key, in ``order``.

    ``keys + order`` must be a total order. Rows get dense global positions
    in that order, a running sum over positions (by chunks), and each key's
    running sum at its first row is subtracted, so no window holds one key's
    rows and a key with a third of all rows is handled by many tasks.
    """
    ranked = with_order_chunks(global_position(df, [*keys, *order], "_gpos"), "_gpos")
    running = sum_before(ranked, "_gpos", value, "_global_before")
    starts = running.groupBy(*keys).agg(F.min("_global_before").alias("_key_start"))
    out = running.join(starts, list(keys))
    return out.withColumn(name, F.col("_global_before") - F.col("_key_start")).drop(
        "_gpos", _CHUNK, "_global_before", "_key_start"
    )
