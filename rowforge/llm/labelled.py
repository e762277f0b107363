"""Labelled documents to learn from: a bounded sample, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.llm.frames import saved

#: Labelled documents that a classifier is fitted on, at most.
MAX_LABELLED = 20_000


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all ids, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = MAX_LABELLED) -> DataFrame:
    """Stored (doc_id, text, label) rows to learn from: those with the smallest id hashes, at most ``rows``.

    Null labels and held-out ids are left out.
    """
    usable = labels.where(~held_out() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
