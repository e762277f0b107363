"""Near-duplicate documents by the overlap of their word shingles, found with HyperMinHash.

A document's shingles are dealt to registers by their hash. A register keeps
the smallest hash it got in 16 bits: the number of leading zeros and ten bits
of mantissa. Registers that got nothing borrow from others in an order of their
own, so short texts have full sketches too. Four registers make one band, and
documents that share a band are compared: first by their registers, where the
share of equal ones, corrected for chance collisions, estimates the overlap;
then by their full shingle sets, which settles it.

Documents with equal sets are merged before any comparison. A band shared by
very many different sets is not joined with itself: its members are compared
with the one that has the least text of its own. Those that remain outside the
largest group are then compared with members that share one of their rarest
shingles: sets that overlap enough can't differ in all of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.llm.components import components
from rowforge.llm.frames import MAX_BROADCAST_KEYS, saved
from rowforge.llm.words import WORD_HASHES, byte_balanced, mixed, utf8_texts
from rowforge.session import table

SHINGLE_WORDS = 4
#: Least share of common shingles, in hundredths.
MIN_OVERLAP = 80
BANDS, BAND_REGISTERS = 24, 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Chance that two registers agree although their smallest hashes differ.
COLLISION = 2.0 ** -(MANTISSA_BITS + 1)
#: An estimate from 96 registers is off by more than this once in millions of pairs.
ESTIMATE_MARGIN = 0.2
#: A band with more different sets than this is searched through one member instead of pair by pair.
LARGE_BAND = 64
BATCH_BYTES = 1 << 20

#: The order in which each register borrows from the others if it is empty.
_LENDERS = np.random.default_rng(11).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``size`` words; a shorter text is one shingle."""
    words = WORD_HASHES.of(text.lower().split())
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + words[i : len(words) - size + 1 + i])
    return np.unique(total)


def compressed(values: np.ndarray) -> np.ndarray:
    """Leading zeros and the first bits after the leading one of 64-bit numbers, in 16 bits."""
    mantissa, exponent = np.frexp(values.astype(float))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    return zeros << np.uint16(MANTISSA_BITS) | ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each of the sets, none of which may be empty."""
    hashes = mixed(np.concatenate(sets) + np.uint64(11))
    places = (hashes >> np.uint64(40)) * np.uint64(REGISTERS) >> np.uint64(24)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    least = np.full(len(sets) * REGISTERS, ~np.uint64(0))
    np.minimum.at(least, owners * REGISTERS + places.astype(np.int64), mixed(hashes))
    registers = compressed(least).reshape(-1, REGISTERS)
    filled = (least != ~np.uint64(0)).reshape(-1, REGISTERS)
    rows, empty = np.nonzero(~filled)
    found = registers.copy()
    for turn in range(REGISTERS):
        if not len(rows):
            break
        lender = _LENDERS[empty, turn]
        lends = filled[rows, lender]
        found[rows[lends], empty[lends]] = registers[rows[lends], lender[lends]]
        rows, empty = rows[~lends], empty[~lends]
    return found


def _signatures(rows: DataFrame) -> DataFrame:
    """(row, id, n_shingles, set digest, registers) of the stored ``rows``; no registers for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column("text"))
            for part in byte_balanced(texts, BATCH_BYTES):
                sets = [shingle_set(text) for text in texts[part]]
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                bands: list[np.ndarray | None] = [None] * len(sets)
                for at, own in zip(some, sketches([sets[i] for i in some]).view(np.int64) if len(some) else ()):
                    bands[at] = own
                with np.errstate(over="ignore"):
                    digests = [[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets]
                first, second = np.array(digests, np.uint64).view(np.int64).T
                columns = [
                    *(batch.column(c).slice(part.start, len(sets)) for c in ("row", "id")),
                    pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), pa.array(bands, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_shingles", "d1", "d2", "bands"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, n_shingles long, d1 long, d2 long, bands array<long>"
    return rows.select("row", "id", "text").mapInArrow(run, schema)


def _may_overlap() -> Column:
    """Whether sets a and b could overlap enough: at most the shingles that either may share are common."""
    return F.least("a_shared", "b_shared") * (100 + MIN_OVERLAP) >= (F.col("a_size") + F.col("b_size")) * MIN_OVERLAP


def _side(members: DataFrame, name: str, *others: str) -> DataFrame:
    """``members`` as one side of a join by band."""
    return members.select("band", F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("size", "shared", *others)])


def estimated_overlap(a: Column, b: Column) -> Column:
    """Overlap of two sets from their registers (four to a number), corrected for collisions."""
    lane = (1 << 16) - 1

    def equal(total: Column, apart: Column) -> Column:
        lanes = [(F.shiftrightunsigned(apart, 16 * i).bitwiseAND(F.lit(lane)) == 0).cast("int") for i in range(BAND_REGISTERS)]
        return total + sum(lanes[1:], lanes[0])

    same = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), equal)
    return (same / REGISTERS - COLLISION) / (1 - COLLISION)


def _shingle_sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stored (row, shingles) of the rows whose numbers are in the stored table ``wanted``."""
    if wanted.count() <= MAX_BROADCAST_KEYS:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column("text"))
            for part in byte_balanced(texts, BATCH_BYTES):
                own = pa.array([shingle_set(text).view(np.int64) for text in texts[part]], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(part.start, len(own)), own], ["row", "shingles"])

    chosen = rows.select("row", "text").join(wanted, "row", "left_semi")
    return saved(chosen.mapInArrow(run, "row long, shingles array<long>"), "shingle_sets")


def _compared(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The stored (a, b) of ``pairs`` whose ``full`` shingle sets overlap enough."""
    left, right = (full.select(F.col("row").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    enough = shared * 100 >= (F.size("a_set") + F.size("b_set") - shared) * MIN_OVERLAP
    return saved(pairs.join(left, "a").join(right, "b").where(enough).select("a", "b"), "overlapping_pairs")


def _verified(pairs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """(a, b) of ``pairs`` whose full shingle sets overlap enough, without some whose ends others connect.

    Every set is first compared with one other. Most groups are whole after
    that, and only pairs between different groups are left to compare.
    """
    sides = [sets.select(F.col("node").alias(c), F.col("bands").alias(f"{c}_bands")) for c in "ab"]
    close = estimated_overlap(F.col("a_bands"), F.col("b_bands")) >= MIN_OVERLAP / 100 - ESTIMATE_MARGIN
    close = saved(pairs.join(sides[0], "a").join(sides[1], "b").where(close).select("a", "b"), "estimated_pairs")
    compared = close.select(F.col("a").alias("row")).distinct().unionByName(close.select(F.col("b").alias("row")).distinct())
    full = _shingle_sets(rows, saved(compared.distinct(), "compared_rows"))
    first = saved(close.groupBy("b").agg(F.min("a").alias("a")), "first_pairs")
    links = _compared(first, full)
    roots = components(links)
    rest = close.join(first, ["a", "b"], "left_anti")
    for end in "ab":
        rest = rest.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    rest = rest.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")
    return links.unionByName(_compared(saved(rest, "pairs_between_groups"), full))


def _rarest_shingles(large: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored (node, size, shingle, holders, place): the rarest shingles of each member of large bands.

    Sets that overlap enough have at least MIN_OVERLAP % of either's shingles in
    common. So if all shingles are put into one order, the first shingle that
    they have in common comes before that share of each set, or begins it.
    """
    full = _shingle_sets(rows, saved(large.select(F.col("node").alias("row")).distinct(), "large_band_rows"))
    held = full.select(F.col("row").alias("node"), F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    holders = saved(held.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle_holders")
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    ranked = held.join(holders, "shingle").withColumn("place", place)
    first = F.col("size") - F.ceil(F.col("size") * MIN_OVERLAP / 100) + 1
    return saved(ranked.where(F.col("place") <= first).select("node", "size", "shingle", "holders", "place"), "rarest_shingles")


def _with_shared(large: DataFrame, rarest: DataFrame) -> DataFrame:
    """Set ``shared`` to the most shingles that a member of large bands can have in common with any other such member."""
    own = saved(rarest.groupBy("node").agg(F.count_if(F.col("holders") == 1).alias("own")), "own_shingles")
    return saved(large.join(own, "node").select("band", "node", "size", (F.col("size") - F.col("own")).alias("shared")), "large_bands")


def set_links(sets: DataFrame, rows: DataFrame, large_band: int = LARGE_BAND) -> DataFrame:
    """Stored (a, b) that connect all different sets which overlap enough; every pair returned does.

    ``sets`` has one (node, n_shingles, bands) per different set, and the text
    of a node is that of the row of this number in ``rows``.
    """
    keyed = sets.select("node", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("place", "registers"))
    keyed = keyed.select(F.xxhash64("place", "registers").alias("band"), "node", "size", F.col("size").alias("shared"))
    sizes = keyed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(keyed.join(saved(sizes, "shared_bands"), "band"), "band_members")
    small = members.where(F.col("members") <= large_band)
    pairs = _side(small, "a").join(_side(small, "b"), "band").where((F.col("a") < F.col("b")) & _may_overlap()).select("a", "b")
    large = members.where(F.col("members") > large_band)
    if large.isEmpty():
        return _verified(saved(pairs.distinct(), "band_pairs"), sets, rows)

    rarest = _rarest_shingles(large, rows)
    large = _with_shared(large, rarest)
    # the member with the least text of its own is the likeliest to overlap the others
    central = large.groupBy("band").agg(F.min(F.struct((1 - F.col("shared") / F.col("size")).alias("own"), "node", "size", "shared")).alias("c"))
    central = saved(central.select("band", "c.node", "c.size", "c.shared"), "central_members")
    spokes = _side(large, "a").join(_side(central, "b"), "band").where((F.col("a") != F.col("b")) & _may_overlap())
    pairs = pairs.unionByName(spokes.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    links = _verified(saved(pairs.distinct(), "band_pairs"), sets, rows)

    # whatever is outside a band's largest group meets those of other groups with which it shares a rare shingle
    roots = components(links).select("node", "root")
    grouped = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = saved(grouped, "grouped_members")
    cores = grouped.groupBy("band", "root").count().groupBy("band").agg(F.max(F.struct("count", "root")).getField("root").alias("core"))
    outside = grouped.join(saved(cores, "largest_groups"), "band").where("root <> core").select("node").distinct()
    # if a shingle is the first that two sets have in common, they share those from its place on at most
    known = rarest.where("holders > 1").withColumn("shared", F.col("size") - F.col("place") + 1).withColumnRenamed("shingle", "band")
    known = saved(known.join(grouped.select("node", "root").distinct(), "node"), "known_shingles")
    remaining = saved(known.join(outside, "node", "left_semi"), "outside_members")
    apart = _side(remaining, "a", "root").join(_side(known, "b", "root"), "band").where((F.col("a_root") != F.col("b_root")) & _may_overlap())
    apart = saved(apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "remaining_pairs")
    return links.unionByName(_verified(apart, sets, rows))


def with_overlap_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than the text, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if they share at least 80 % of the shingles that
    either has, and ``component_id`` is the smallest id that links reach.
    ``kept`` marks the documents that bear it. A text without words (empty or
    null) is linked with nothing, not even with its like. Null ids are passed
    over by the minimum; a group without any id gets null and isn't kept.
    Columns of ``docs`` that bear one of the added names are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_shingles", "component_id", "kept")]
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("doc")
    )
    rows = saved(rows, "numbered_documents")
    found = saved(_signatures(rows), "set_signatures")
    some = found.where("n_shingles > 0")
    sets = some.groupBy("d1", "d2").agg(F.min("row").alias("node"), F.min("id").alias("least"))
    sets = saved(sets.join(some.select(F.col("row").alias("node"), "n_shingles", "bands"), "node"), "different_sets")
    roots = components(set_links(sets.select("node", "n_shingles", "bands"), rows))
    linked = sets.join(roots, "node", "left").select("d1", "d2", "least", F.coalesce("root", "node").alias("root"))
    least = saved(linked.groupBy("root").agg(F.min("least").alias("component_id")), "smallest_ids")
    groups = saved(linked.join(least, "root").select("d1", "d2", "component_id"), "set_groups")
    grouped = some.join(groups, ["d1", "d2"]).select("row", "n_shingles", "component_id")
    alone = found.where("n_shingles = 0").select("row", "n_shingles", F.col("id").alias("component_id"))
    result = rows.select("row", "id", "doc").join(grouped.unionByName(alone), "row")
    return result.select("doc.*", "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and overlap group of every document, and whether it stands for its group."""
    return with_overlap_groups(table(spark, tables_dir, "documents").select("doc_id", "text"))
