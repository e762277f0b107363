"""A feed of labelled node changes that corrects itself when an older change turns up late.

A change's label ('created', 'changed', 'deleted', or none for a delete of an
absent path) depends only on the path's change before it. One that arrives late
therefore gets its own label and can alter that of the change after it; the
altered label is appended as a new revision, and earlier rows stay as they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from rowforge.streaming.changelog import BATCH_BYTES

ARRIVAL_DDL = "arrived TIMESTAMP, seq BIGINT, op STRING, path STRING"
REVISION_DDL = "seq BIGINT, revision BIGINT, path STRING, change STRING"
#: Paths are kept in this many groups, since each call for a group takes far longer than a change in it.
PATH_GROUPS = 1 << 12
#: Of each group: its paths and how many changes each has, then by path, in seq order, the changes, whether each is a put,
#: and how many labels it was given.
STATE_DDL = "paths ARRAY<STRING>, sizes ARRAY<INT>, seqs ARRAY<BIGINT>, puts ARRAY<BOOLEAN>, published ARRAY<INT>"


def label(put: bool, live: bool) -> str | None:
    if put:
        return "changed" if live else "created"
    return "deleted" if live else None


def revise_labels(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function: take in the new changes of a group of paths in order of arrival, and emit each label that this alters."""
    known: dict[str, tuple[list[int], list[bool], list[int]]] = {}
    if state.exists:
        paths, sizes, *columns = state.get
        ends = list(accumulate(sizes))
        known = {path: tuple(list(c[end - size : end]) for c in columns) for path, size, end in zip(paths, sizes, ends)}
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrived", "seq"], kind="stable")
    out: list[tuple[int, int, str, str | None]] = []
    for seq, op, path in zip(rows["seq"].tolist(), rows["op"].tolist(), rows["path"].tolist()):
        seqs, puts, published = known.setdefault(path, ([], [], []))
        at = bisect_left(seqs, seq)
        if at < len(seqs) and seqs[at] == seq:
            continue  # a copy
        put, live = op == "put", at > 0 and puts[at - 1]
        seqs.insert(at, seq)
        puts.insert(at, put)
        published.insert(at, 0)
        altered = [(at, own)] if (own := label(put, live)) is not None else []
        if at + 1 < len(seqs) and put != live:
            altered.append((at + 1, label(puts[at + 1], put)))
        for place, change in altered:
            out.append((seqs[place], published[place], path, change))
            published[place] += 1
    columns = [list(chain.from_iterable(c)) for c in zip(*known.values())]
    state.update((list(known), [len(seqs) for seqs, _, _ in known.values()], *columns))
    yield pd.DataFrame(out, columns=["seq", "revision", "path", "change"])


def correcting_feed_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True
) -> StreamingQuery:
    """Append each label of a change, and each correction of one, to the Parquet table ``output``.

    Files under ``source`` hold ``(arrived, seq, op, path)`` and come in order
    of arrival. Rows with equal ``seq`` are copies of one change. However the
    files fall into batches, the rows are the same. The state holds about 13
    bytes for each change of a path, and one path's changes are taken in by one task.
    """
    log = spark.readStream.schema(ARRIVAL_DDL).option("maxBytesPerTrigger", str(BATCH_BYTES)).format(fmt).load(source)
    grouped = log.withColumn("paths", F.pmod(F.xxhash64("path"), F.lit(PATH_GROUPS))).groupBy("paths")
    feed = grouped.applyInPandasWithState(revise_labels, REVISION_DDL, STATE_DDL, "append", GroupStateTimeout.NoTimeout)
    w = feed.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def current_labels(revisions: DataFrame) -> DataFrame:
    """``[seq, path, change]``: the last label of each change, without those withdrawn."""
    last = revisions.groupBy("seq").agg(F.max(F.struct("revision", "path", "change")).alias("_last"))
    return last.where(F.col("_last.change").isNotNull()).select("seq", "_last.path", "_last.change")
