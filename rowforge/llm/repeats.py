"""Remove long passages that already stand in an earlier document.

Equal passages are found by recompression. In rounds, runs of one symbol and
pairs of neighbouring symbols are replaced by new symbols. A new name is a
64-bit hash of what it replaces and whether two symbols pair up depends only on
themselves, so equal passages get equal symbols in every document, in every
task, except near their ends. How long the symbols of a round may be is
limited so that the middle of a repeated window always keeps its symbols.

The surroundings of each remaining symbol start are hashed and counted over
the corpus. Windows around those that several documents share are then
compared by 128-bit hashes of all their words, which settles what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowforge.llm.frames import free_name, saved, with_row_key, without_rows, without_named
from rowforge.llm.screen import key_screen, passes
from rowforge.llm.words import WORD_HASHES, byte_balanced, mixed, utf8_texts
from rowforge.session import table

WINDOW_WORDS = 50
#: Runs of up to this many words get a name of their own.
RUN_WORDS = 2
BATCH_BYTES = 1 << 20
#: Removed ranges are broadcast up to this many; each takes 16 bytes.
MAX_BROADCAST_RANGES = 1_000_000
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Plan(NamedTuple):
    """Longest symbols that may pair up in each round, and the words before and after a symbol start that are hashed."""

    pairs: tuple[int, ...]
    before: int
    after: int


def recompression_plan(window: int) -> Plan:
    """Rounds for which the word in the middle of an equal window keeps its symbol.

    Either end of the window can upset one symbol per step, of at most the
    length allowed in that step; together they must stay short of the middle.
    """
    left = window // 2 - 1 - RUN_WORDS
    pairs: list[int] = []
    while left >= (size := max(1, len(pairs))):
        pairs.append(size)
        left -= size
    middle = window // 2 - 1
    longest = max(2 * max(pairs, default=1), RUN_WORDS)
    return Plan(tuple(pairs), min(middle, middle - longest + 1), window - middle)


def symbol_starts(words: np.ndarray, text: np.ndarray, plan: Plan) -> np.ndarray:
    """Positions where symbols start after all rounds; ``text`` numbers the text each word is from."""
    names, at = words, np.arange(len(words))
    same = np.flatnonzero((names[1:] == names[:-1]) & (text[1:] == text[:-1]))
    if len(same):  # runs: only of exactly two, as longer ones have no fixed place inside a window
        alone = np.ones(len(same), bool)
        alone[1:] &= np.diff(same) > 1
        alone[:-1] &= np.diff(same) > 1
        names = names.copy()
        names[same[alone]] = mixed(names[same[alone]] + np.uint64(RUN_WORDS))
        kept = np.ones(len(names), bool)
        kept[same[alone] + 1] = False
        names, at = names[kept], at[kept]
    for turn, longest in enumerate(plan.pairs):
        left = (mixed(names + np.uint64(7919 * (turn + 1))) >> np.uint64(17) & np.uint64(1)).astype(bool)
        short = np.diff(at, append=len(words)) <= longest
        joins = left[:-1] & ~left[1:] & short[:-1] & short[1:] & (text[at[1:]] == text[at[:-1]])
        first = np.flatnonzero(joins)
        names = names.copy()
        names[first] = mixed(names[first] * np.uint64(3) + names[first + 1])
        kept = np.ones(len(names), bool)
        kept[first + 1] = False
        names, at = names[kept], at[kept]
    return at


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(count, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def window_hashes(words: np.ndarray, size: int, base: int = _BASES[0]) -> np.ndarray:
    """Hash of every ``size`` consecutive words; arithmetic modulo 2**64 makes each a difference of two sums."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    powers, inverse = (p[: len(words)] for p in _powers(base, 1 << len(words).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * inverse, dtype=np.uint64)))
    return mixed((sums[size:] - sums[:-size]) * powers[: len(words) - size + 1])


class Part(NamedTuple):
    """Words of several texts in a row, and each symbol start with the hash of its surroundings."""

    words: np.ndarray
    text: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


def _parts(texts: list[bytes], window: int) -> Iterator[tuple[slice, Part]]:
    plan = recompression_plan(window)
    for part in byte_balanced(texts, BATCH_BYTES):
        split = [WORD_HASHES.of(text.split()) for text in texts[part]]
        lengths = np.array([len(s) for s in split])
        words, text = np.concatenate(split), np.repeat(np.arange(len(split)), lengths)
        if len(words) < window:
            continue
        starts = symbol_starts(words, text, plan)
        around = window_hashes(words, plan.before + plan.after)
        low, high = starts - plan.before, starts + plan.after - 1
        whole = (low >= 0) & (high < len(words))
        whole[whole] = text[low[whole]] == text[high[whole]]
        anchors = np.flatnonzero(whole)
        yield part, Part(words, text, np.cumsum(lengths) - lengths, starts, anchors, around[low[anchors]])


def shared_surroundings(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Stored hashes of symbol surroundings that documents with different ids share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _parts(utf8_texts(batch.column(1)), window):
                ids = batch.column(0).take(pa.array(part.start + found.text[found.starts[found.anchors]]))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys.view(np.int64)), ids], ["key", "id"])

    kind = docs.schema[id_col].dataType.simpleString()
    keys = docs.select(id_col, text_col).mapInArrow(run, f"key long, id {kind}")
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return saved(shared.select("key"), "shared_surroundings")


def candidate_windows(docs: DataFrame, key: str, id_col: str, text_col: str, window: int) -> DataFrame:
    """Stored (row, id, start, two hashes) of every window whose middle symbol lies in shared surroundings."""
    shared = shared_surroundings(docs, id_col, text_col, window)
    screen = docs.sparkSession.sparkContext.broadcast(key_screen(shared, shared.count()))
    middle = window // 2 - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _parts(utf8_texts(batch.column(2)), window):
                hits = found.anchors[passes(screen.value, found.keys)]
                ends = np.append(found.starts[1:], len(found.words))
                inside = np.zeros(len(found.words) + 1, np.int64)  # words of the symbols hit
                inside[found.starts[hits]] += 1
                inside[ends[hits]] -= 1
                at = np.flatnonzero(np.cumsum(inside[:-1])) - middle
                at = at[(at >= 0) & (at + window <= len(found.words))]
                at = at[found.text[at] == found.text[at + window - 1]]
                rows = pa.array(part.start + found.text[at])
                hashes = [pa.array(window_hashes(found.words, window, base)[at].view(np.int64)) for base in _BASES]
                start = pa.array(at - found.first[found.text[at]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), start, *hashes], ["row", "id", "start", "h1", "h2"]
                )

    kinds = [docs.schema[c].dataType.simpleString() for c in (key, id_col)]
    schema = f"row {kinds[0]}, id {kinds[1]}, start long, h1 long, h2 long"
    return saved(docs.select(key, id_col, text_col).mapInArrow(run, schema), "candidate_windows")


def repeated_ranges(docs: DataFrame, key: str, id_col: str, text_col: str, window: int = WINDOW_WORDS) -> DataFrame:
    """(row, ranges) of words covered by windows that also stand in a document with a smaller id."""
    found = candidate_windows(docs, key, id_col, text_col, window)
    least = found.groupBy("h1", "h2").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    # stored first: Spark splits a very common window only where neither side of the join is an aggregation
    least = saved(least.select("h1", "h2", "least"), "repeated_windows")
    later = found.join(least, ["h1", "h2"]).where("id > least")

    def merged(starts: np.ndarray) -> list[int]:
        starts = np.sort(starts)
        cut = np.flatnonzero(np.diff(starts) > window)
        return np.stack([starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + window], 1).ravel().tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [merged(np.array(s.values)) for s in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranges, pa.list_(pa.int64()))], ["row", "ranges"])

    kind = docs.schema[key].dataType.simpleString()
    return later.groupBy("row").agg(F.collect_list("start").alias("starts")).mapInArrow(run, f"row {kind}, ranges array<long>")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also stand in a document with a smaller id.

    Returns the columns of ``docs``, the text reduced to its remaining words
    with single spaces, then ``n_words`` and ``n_removed``. A null text counts
    as empty. Rows with equal ids don't count as earlier than each other, and
    rows with a null id neither lose words nor make others lose any. Columns of
    ``docs`` that bear one of the added names are replaced.
    """
    docs = without_named(docs, "n_words", "n_removed", but=text_col)
    keyed, key = with_row_key(docs)
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    # of equal texts, only those with the smallest id are compared; the others go as a whole
    whole = keyed.select(key, F.col(id_col).alias("id"), digest.alias("digest"))
    earliest = whole.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    # stored first, so that Spark can split a very common text
    earliest = saved(earliest.select("digest", "least"), "copied_texts")
    copies = saved(whole.join(earliest, "digest").where("id > least").select(key), "copied_rows")
    ranges = repeated_ranges(without_rows(keyed.select(key, id_col, text_col), copies, key), key, id_col, text_col, window)
    everything = F.array(F.lit(0), F.lit(1 << 62)).cast("array<long>")
    removed = saved(ranges.toDF(key, "ranges").unionByName(copies.select(key, everything.alias("ranges"))), "removed_ranges")
    if (removed.agg(F.sum(F.size("ranges"))).first()[0] or 0) <= 2 * MAX_BROADCAST_RANGES:
        removed = F.broadcast(removed)
    ranges_col = free_name(keyed, "ranges")
    marked = keyed.join(removed.toDF(key, ranges_col), key, "left").drop(key)
    names = [*docs.columns, "n_words", "n_removed"]
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, gone = [], [], []
            for text, cut in zip(utf8_texts(batch.column(at)), batch.column(len(batch.columns) - 1).to_pylist()):
                words = text.split()
                total.append(len(words))
                if cut and len(words) >= window:
                    for a, b in reversed(list(zip(cut[::2], cut[1::2]))):
                        del words[a:b]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [*batch.columns[:-1], pa.array(total, pa.int64()), pa.array(gone, pa.int64())]
            columns[at] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return marked.mapInArrow(run, StructType([*docs.schema, *added]))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a checksum of the rest."""
    cleaned = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
