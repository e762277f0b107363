"""User hooks: a function that maps one row to many, and a per-key reduce.

These are the only operators that run user Python on the executors. Both move
data as Arrow batches (``mapInArrow`` / ``applyInPandas``), never row by row
through the JVM boundary.

A per-key reduce gets the whole group of a key in one call. Where the reduce
allows it, a combine function shrinks every Arrow batch before the shuffle, so
the group of a key with very many rows stays small. The answer does not depend
on how many rows a key has. A reduce that needs its rows in order reads them one
after another instead (:func:`ordered_reduce`), whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def _struct(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); it yields zero or more output rows.

    Output rows are tuples in ``schema`` order or dicts keyed by field name.
    """
    out_schema = _struct(schema)
    names, kinds = out_schema.fieldNames(), to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [out if isinstance(out, dict) else dict(zip(names, out)) for row in batch.to_pylist() for out in fn(row)]
            yield pa.RecordBatch.from_pylist(made, kinds)

    return df.mapInArrow(run, out_schema)


def grouped_reduce(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    value_schema: str | StructType,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Apply ``fn(key, values)`` per key; it returns a frame of ``value_schema`` rows.

    ``values`` holds the non-key columns of the key's whole group, which must
    fit in a worker's memory. ``combine`` takes rows of several keys with all
    columns of ``df`` and returns fewer such rows from which ``fn`` makes the
    same result, as partial sums do for a sum; it runs on every batch before
    the rows are shuffled.
    """
    keys = list(keys)
    values = _struct(value_schema)
    names = [c for c in df.columns if c not in keys]

    def per_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(fn(key, pdf[names].reset_index(drop=True)), columns=values.fieldNames())
        for i, (name, value) in enumerate(zip(keys, key)):
            found.insert(i, name, value)
        return found

    if combine:
        df = df.mapInPandas(lambda batches: map(combine, batches), df.schema)
    return df.groupBy(*keys).applyInPandas(per_group, StructType([df.schema[k] for k in keys] + values.fields))


def ordered_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Apply ``fn(key, rows)`` per key, where ``rows`` gives the key's rows one after another in ``order``.

    A row is a tuple of the keys and then the other columns of ``df``; ``fn`` returns rows of
    ``schema`` and needn't read to the end. Spark sorts and spills the rows, and a
    worker holds one Arrow batch of them, so a key may have any number of rows.
    """
    out, n = to_arrow_schema(_struct(schema)), len(keys)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (row for key, group in groupby(rows(batches), lambda row: row[:n]) for row in fn(key, group))
        while some := list(islice(made, batch_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), out)], schema=out)

    columns = [*keys, *[c for c in df.columns if c not in keys]]
    ordered = df.select(*columns).repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(run, _struct(schema))
