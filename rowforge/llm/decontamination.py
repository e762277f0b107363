"""Find short test items inside long documents by MinHash containment search.

Items are grouped by size: a size class holds items of up to ``S`` word
shingles, and for each class documents are read in windows of ``2 S`` shingles
that overlap by half, so an item copied into a document of any length lies whole
in a window not much larger than itself. There its MinHash values agree with
the window's often enough that a single match among 64 all but surely happens.
Matches are found by an equality join on (class, hash function, minimum) and
verified by the exact share of the item's shingles in the whole document.
Short items have too few shingles for that to be sure: they are looked up by each
of their shingles, and items of less than five words as runs of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.frames import saved, with_row_key, without_rows
from rowforge.llm.screen import key_screen, passes
from rowforge.llm.words import FOLDED_HASHES, byte_balanced, mixed, utf8_texts
from rowforge.session import table

SHINGLE_WORDS = 5
MIN_SHARE = 0.8
FUNCTIONS = 64
SMALLEST_CLASS = 8
BATCH_BYTES = 2 << 20
#: Items with at most this many shingles are looked up by the shingles themselves.
FEW_SHINGLES = 8
_RUN_SALT = np.uint64(0x9E3779B97F4A7C15)

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit number per run of ``size`` words, whatever their case; a shorter text is one shingle."""
    words = FOLDED_HASHES.of(text.split())
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + words[i : len(words) - size + 1 + i])
    return total


def _class_of(shingles: int) -> int:
    return max(SMALLEST_CLASS, 1 << max(shingles - 1, 0).bit_length())


def _keys(minima: np.ndarray, size: int) -> np.ndarray:
    """Class, hash function and minimum as one number; ``minima`` has a row per function."""
    salt = mixed(np.arange(FUNCTIONS, dtype=np.uint64) + np.uint64(size * 1000))
    return mixed(minima ^ salt[:, None])


def _run_keys(shingles: np.ndarray) -> np.ndarray:
    return mixed(shingles ^ _RUN_SALT)


def _item_class(text: bytes, shingles: int) -> int:
    """The size class of an item; 0 if it is looked up by its shingles, and -n if it is a run of n < 5 words."""
    words = len(text.split()) if shingles == 1 else SHINGLE_WORDS
    return -words if words < SHINGLE_WORDS else 0 if shingles <= FEW_SHINGLES else _class_of(shingles)


def _item_keys(shingles: np.ndarray) -> np.ndarray:
    if len(shingles) <= FEW_SHINGLES:
        return _run_keys(shingles)
    minima = np.array([(shingles * f).min() for f in _FACTORS])[:, None]
    return _keys(minima, _class_of(len(shingles)))[:, 0]


def _window_keys(sets: list[np.ndarray], sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size class, the keys of all windows (a column each) and the text each window is from."""
    shingles = np.concatenate(sets)
    lengths = np.array([len(s) for s in sets])
    blocks = -(-lengths // SMALLEST_CLASS)
    text = np.repeat(np.arange(len(sets)), blocks)
    place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(np.cumsum(lengths) - lengths, blocks) + place * SMALLEST_CLASS
    minima = np.array([np.minimum.reduceat(shingles * factor, starts) for factor in _FACTORS])
    for size in (SMALLEST_CLASS << i for i in range(max(sizes).bit_length())):
        if size in sizes:
            after = np.where(text[1:] == text[:-1], minima[:, 1:], ~np.uint64(0))
            windows = minima.copy()
            np.minimum(windows[:, :-1], after, out=windows[:, :-1])
            yield _keys(windows, size), text
        if size >= max(sizes):
            return
        first = np.flatnonzero(place % 2 == 0)  # two blocks of a text make one of the next size
        minima, text, place = np.minimum.reduceat(minima, first, axis=1), text[first], place[first] // 2


def item_signatures(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Stored (item, size class, keys) of every item with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column(1))
            sets = [np.unique(shingle_hashes(text)) for text in texts]
            kept = np.flatnonzero([len(s) for s in sets])
            columns = {
                "item": batch.column(0).take(pa.array(kept, pa.int64())),
                "size": pa.array([_item_class(texts[i], len(sets[i])) for i in kept], pa.int32()),
                "keys": pa.array([_item_keys(sets[i]).view(np.int64) for i in kept], pa.list_(pa.int64())),
                "shingles": pa.array([sets[i].view(np.int64) for i in kept], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = items.schema[id_col].dataType.simpleString()
    schema = f"item {kind}, size int, keys array<long>, shingles array<long>"
    return saved(items.select(id_col, text_col).mapInArrow(run, schema), "item_signatures")


def contained_items(
    docs: DataFrame, items: DataFrame, key: str, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", min_share: float = MIN_SHARE
) -> DataFrame:
    """(key, item, share) for every item of which ``docs`` holds at least ``min_share`` of the word shingles.

    Shingles are runs of five words, whatever their case; an item of fewer words is one
    shingle, found wherever its words follow each other. Empty or null items
    match nothing. ``key`` must name the rows of ``docs`` uniquely.
    """
    signatures = item_signatures(items, item_id, item_text)
    sizes = sorted(r["size"] for r in signatures.select("size").distinct().collect())  # a few dozen at most
    short, sizes = [-size for size in sizes if size <= 0], [size for size in sizes if size > 0]
    keys = signatures.select("item", F.explode("keys").alias("hit"))
    screen = docs.sparkSession.sparkContext.broadcast(key_screen(keys.select("hit"), keys.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column(1))
            rows, hits, sets = [], [], []
            for part in byte_balanced(texts, BATCH_BYTES):
                own = {i: s for i, s in enumerate(map(shingle_hashes, texts[part]), part.start) if len(s)}
                found: dict[int, list[int]] = {}
                if short:
                    for at, i in enumerate(own):
                        own[i] = np.concatenate([own[i], *[shingle_hashes(texts[i], n) for n in short if n]])
                        runs = _run_keys(own[i])
                        if len(runs := runs[passes(screen.value, runs)]):
                            found[at] = np.unique(runs).view(np.int64).tolist()
                for keys, text in _window_keys(list(own.values()), sizes) if own and sizes else ():
                    for function, window in zip(*np.nonzero(passes(screen.value, keys))):
                        found.setdefault(int(text[window]), []).append(int(keys[function, window].view(np.int64)))
                numbers = list(own)
                for at in sorted(found):
                    rows.append(numbers[at])
                    hits.append(list(set(found[at])))
                    sets.append(np.unique(own[numbers[at]]).tobytes())
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(hits, pa.list_(pa.int64())), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "hits", "set"])

    row_type = docs.schema[key].dataType.simpleString()
    found = saved(docs.select(key, text_col).mapInArrow(run, f"row {row_type}, hits array<long>, set binary"), "window_matches")
    pairs = found.select("row", F.explode("hits").alias("hit")).join(keys, "hit").select("row", "item").distinct()
    judged = pairs.join(signatures.select("item", "shingles"), "item").join(found.select("row", "set"), "row")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = []
            for own, document in zip(batch.column("shingles"), batch.column("set")):
                own, held = own.values.to_numpy().view(np.uint64), np.frombuffer(document.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(held, own), len(held) - 1)
                share.append(float((held[at] == own).mean()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("item"), pa.array(share)], [key, "item_id", "share"])

    item_type = items.schema[item_id].dataType.simpleString()
    checked = judged.select("row", "item", "shingles", "set").mapInArrow(shares, f"`{key}` {row_type}, item_id {item_type}, share double")
    return checked.where(F.col("share") >= min_share)


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Remove every document that holds a test item; the others keep all their columns."""
    keyed, key = with_row_key(docs)
    found = saved(contained_items(keyed, items, key).select(key).distinct(), "rows_with_items")
    return without_rows(keyed, found, key).drop(key)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (document, benchmark item) where the document holds the item."""
    docs, key = with_row_key(table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = contained_items(docs, table(spark, tables_dir, "benchmark"), key)
    return found.select(key, "item_id", "share").join(docs.select(key, "doc_id"), key).select("doc_id", "item_id", "share")
