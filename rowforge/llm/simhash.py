"""Near-duplicate documents by SimHash fingerprints within a bit distance.

A fingerprint takes the majority of each bit over the hashes of all word
shingles. Fingerprints that differ in at most ``d`` bits are found through
deletion variants: cut into ``d // 2 + 1`` segments, such a pair has a segment
with at most one differing bit, so both share that segment with one bit
wiped. Every fingerprint is indexed under its segments with each bit wiped in
turn, equal variants are joined, and the join verifies the full distance.

Equal fingerprints are merged before the join. A variant shared by very many
different fingerprints would still make too many pairs; its members are linked
through the points halfway between them instead: two fingerprints are within
``d`` bits exactly if some 64-bit value is within ``d / 2`` bits of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowforge.llm.components import components
from rowforge.llm.frames import MAX_BROADCAST_KEYS, saved, with_row_key, without_named, without_rows
from rowforge.llm.words import utf8_texts
from rowforge.session import table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: A segment variant with more different fingerprints than this is linked through halfway points.
LARGE_BUCKET = 4000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of all shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1)).tolist()
    ends = np.concatenate((spaces, [len(joined)])).tolist()[shingle_words - 1 :]
    view = memoryview(joined)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(view[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(ends)
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``docs`` other than the text, and ``fingerprint`` (added or replaced) as a signed 64-bit number."""
    docs = without_named(docs, "fingerprint", but=text_col)
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text, shingle_words) for text in utf8_texts(batch.column(len(kept)))]
            column = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], column], [*kept, "fingerprint"])

    schema = StructType([*(docs.schema[c] for c in kept), StructField("fingerprint", LongType())])
    return docs.select(*kept, text_col).mapInArrow(run, schema)


def _bounds(max_bits: int) -> list[int]:
    """First bits of the segments, then 64."""
    count = max_bits // 2 + 1
    return [64 * i // count for i in range(count + 1)]


def _variants(max_bits: int) -> list:
    """One expression per wiped bit: the rest of its segment and the bit's place in one number."""
    bounds = _bounds(max_bits)
    found = []
    for low, high in zip(bounds, bounds[1:]):
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for bit in range(high - low):
            wiped = segment.bitwiseAND(F.lit(~(1 << bit)))
            found.append(wiped * 64 + (low + bit))
    return found


def _halfway_masks(max_bits: int) -> list[int]:
    """All 64-bit masks of at most ``max_bits / 2`` bits, as signed numbers."""
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Pairs (a, b) that connect all different fingerprints within ``max_bits`` of each other.

    Every pair returned is within the distance. Pairs from large buckets are
    left out where a shared halfway point already connects them.
    """
    if max_bits % 2 or not 0 <= max_bits <= 12:
        raise ValueError("max_bits must be an even number from 0 to 12")
    keyed = prints.select("fingerprint", F.explode(F.array(*_variants(max_bits))).alias("variant"))
    large = saved(keyed.groupBy("variant").count().where(F.col("count") > large_bucket).select("variant"), "large_buckets")
    left, right = keyed.toDF("a", "variant"), keyed.toDF("b", "variant")
    dense = None
    if n_large := large.count():
        large = F.broadcast(large) if n_large <= MAX_BROADCAST_KEYS else large
        masks = F.array(*[F.lit(m) for m in _halfway_masks(max_bits)])
        members = keyed.join(large, "variant", "left_semi").select("fingerprint").distinct()
        points = members.select("fingerprint", F.explode(masks).alias("mask"))
        points = points.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))
        points = saved(points, "halfway_points")
        least = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
        dense = points.join(least.hint("merge"), "point").select("a", F.col("fingerprint").alias("b")).where("a <> b").distinct()
        left, right = (side.join(large, "variant", "left_anti") for side in (left, right))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    # equal segments share all their variants; only the first one counts, so a pair comes once per segment
    wiped = left.variant.bitwiseAND(F.lit(63)).cast("int")
    once = (F.getbit(apart, wiped) == 1) | wiped.isin(_bounds(max_bits)[:-1])
    same = left.variant == right.variant
    # merged, as Spark takes the many variants for no larger than their few fingerprints and would broadcast them
    pairs = left.join(right.hint("merge"), same & (F.col("a") < F.col("b")) & (F.bit_count(apart) <= max_bits) & once)
    pairs = pairs.select("a", "b")
    return pairs if dense is None else pairs.unionByName(dense)


def near_duplicate_groups(prints: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``, the smallest id that links within ``max_bits`` reach, to a stored fingerprint table.

    Texts without words share the fingerprint 0 and are linked like others.
    Null ids are ignored by the minimum; a group of only null ids gets null.
    Columns that bear one of the added names are replaced.
    """
    prints = without_named(prints, "root", "component_id", but=id_col)
    own = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("component_id")), "fingerprints")
    roots = components(fingerprint_links(own.select("fingerprint"), max_bits))
    linked = own.join(roots, own.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "component_id"
    )
    least = linked.groupBy("root").agg(F.min("component_id").alias("component_id"))
    groups = linked.drop("component_id").join(least, "root").select("fingerprint", "root", "component_id")
    return prints.join(groups, "fingerprint", "left")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of every near-duplicate group: the smallest id, and its first row if it repeats.

    All columns stay.
    """
    keyed, key = with_row_key(docs)
    prints = saved(fingerprints(keyed.select(key, id_col, text_col), text_col), "row_fingerprints")
    grouped = near_duplicate_groups(prints, id_col)
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(key))
    kept = grouped.groupBy("root").agg(F.min(order).getField(key).alias(key))
    dropped = saved(prints.select(key).join(kept, key, "left_anti"), "repeated_rows")
    return without_rows(keyed, dropped, key).drop(key)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    prints = saved(fingerprints(docs), "document_fingerprints")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
