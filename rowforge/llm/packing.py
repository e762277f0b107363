"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are cut into pieces no longer than a sequence, and sequences are
filled by solving the cutting-stock problem over the histogram of piece
lengths: a linear program chooses how often to use each pattern of lengths,
and a knapsack dynamic program finds further patterns as long as one would
improve it. The histogram has a few hundred size classes however many
documents there are, so only it reaches the driver. The rounded patterns then
become sequence numbers for pieces by their rank within their class.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rowforge.llm.frames import saved, without_named
from rowforge.llm.tokenizers import remembered_ids
from rowforge.llm.words import byte_balanced, utf8_texts
from rowforge.session import table

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Size classes that a sequence length is divided into; pieces count as full classes.
CLASSES = 256
#: Pieces ranked together, at most about this many.
RANKED_ROWS = 200_000
BATCH_BYTES = 4 << 20


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE_TOKENS, text_col: str = "text"
) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id``, and cut them every ``length`` tokens.

    Returns the columns of ``docs`` other than the text, then ``start``,
    ``length``, ``ids`` (unsigned 32-bit little-endian) and ``doc_tokens``. A
    null text counts as empty and gives one piece that holds the end id. Columns
    of ``docs`` that bear one of the added names are replaced.
    """
    docs = without_named(docs, "start", "length", "ids", "doc_tokens", but=text_col)
    kept = [c for c in docs.columns if c != text_col]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = remembered_ids(tokenizer)
        tail = np.array(ids.model.tail, "<u4").tobytes()
        for batch in batches:
            own = pa.Table.from_batches([batch.select(range(len(kept)))])
            texts = utf8_texts(batch.column(len(kept)))
            for part in byte_balanced(texts, BATCH_BYTES):
                parted = [ids.model.parts(text.decode()) for text in texts[part]]
                ids.learn(parted)
                row, start, pieces, total = [], [], [], []
                for i, parts in enumerate(parted, part.start):
                    tokens = b"".join(map(ids.__getitem__, parts)) + tail * (len(parts) > 1 and not parts[-1]) + end
                    for at in range(0, len(tokens), 4 * length):
                        row.append(i)
                        start.append(at // 4)
                        pieces.append(tokens[at : at + 4 * length])
                        total.append(len(tokens) // 4)
                columns = {
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    "ids": pa.array(pieces, pa.binary()),
                    "doc_tokens": pa.array(total, pa.int64()),
                }
                found = own.take(pa.array(row, pa.int64())).combine_chunks()
                first = [c.chunk(0) for c in found.columns]
                yield pa.RecordBatch.from_arrays([*first, *columns.values()], [*kept, *columns])

    added = [StructField(name, BinaryType() if name == "ids" else LongType()) for name in ("start", "length", "ids", "doc_tokens")]
    return docs.select(*kept, text_col).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *added]))


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable pattern of a sequence: an unbounded knapsack; prices[i] is for class i + 1."""
    n = len(prices)
    value, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        worth = prices[:room] + value[room - 1 :: -1][:room]
        pick = int(np.argmax(worth))
        if worth[pick] > value[room - 1] + 1e-12:
            value[room], last[room] = worth[pick], pick + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(n, np.int64), n
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(value[n]), pattern


def sequence_patterns(demand: np.ndarray, max_rounds: int = 20_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences use each, so that every piece has a place.

    demand[i] counts the pieces of class i + 1, and a sequence has room for
    ``len(demand)`` units. Columns are priced in by the simplex method from
    one-length patterns; the optimum is rounded down and the few pieces left
    over are placed largest first.
    """
    n = len(demand)
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    patterns = np.zeros((n, len(used)), np.int64)
    patterns[used, np.arange(len(used))] = n // (used + 1)
    need = demand[used].astype(float)
    inverse = np.diag(1.0 / patterns[used, np.arange(len(used))])
    amounts = inverse @ need
    for turn in range(max_rounds):
        prices = np.zeros(n)
        prices[used] = np.maximum(inverse.sum(0), 0)
        worth, pattern = _best_pattern(prices)
        pattern[np.setdiff1d(np.arange(n), used)] = 0
        if worth <= 1 + 1e-7:
            break
        change = inverse @ pattern[used]
        ratio = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        out = int(np.argmin(ratio))
        patterns[:, out] = pattern
        if turn % 64 == 63:  # afresh, before rounding errors add up
            inverse = np.linalg.inv(patterns[used].astype(float))
        else:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
        amounts = np.maximum(inverse @ need, 0)
    whole = np.floor(amounts + 1e-6).astype(np.int64)
    rest = demand.copy()
    chosen = []
    for column, times in zip(patterns.T, whole):
        fits = column > 0
        times = int(min(times, (rest[fits] // column[fits]).min()))
        if times:
            chosen.append((column.copy(), times))
            rest -= column * times
    return chosen + _largest_first(rest)


def _largest_first(rest: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Fill sequences one after another with the largest class that still fits."""
    made: Counter[tuple[int, ...]] = Counter()
    rest = rest.copy()
    while rest.any():
        pattern, room = np.zeros(len(rest), np.int64), len(rest)
        while len(fits := np.flatnonzero(rest[:room])):
            size = int(fits[-1])
            count = min(int(rest[size]), room // (size + 1))
            pattern[size] += count
            rest[size] -= count
            room -= count * (size + 1)
        times = 1 + int(min(rest[pattern > 0] // pattern[pattern > 0]))
        rest -= pattern * (times - 1)
        made[tuple(pattern.tolist())] += times
    return [(np.array(pattern), times) for pattern, times in made.items()]


def _places(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """(class, first rank, last rank, pieces of the class in a sequence, first sequence) of every pattern."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in patterns:
        for size in np.flatnonzero(pattern):
            count = int(pattern[size])
            rows.append((int(size) + 1, taken[size], taken[size] + count * times - 1, count, sequence))
            taken[size] += count * times
        sequence += times
    return rows


def packed(pieces: DataFrame, order: list[str | Column], length: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that each take ``length_col`` tokens of a sequence.

    ``pieces`` must be a stored table whose lengths lie from 1 to ``length``.
    Rows of one size class are ranked in ``order``; ties may fall either way.
    Offsets run gapless from 0. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    size = F.ceil(F.col(length_col) * CLASSES / length).cast("int")
    groups = 1 + pieces.count() // RANKED_ROWS
    dealt = pieces.withColumn("_size", size).withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    counts = saved(dealt.groupBy("_size", "_group").count(), "piece_lengths")
    demand = np.zeros(CLASSES, np.int64)
    for row in counts.groupBy("_size").agg(F.sum("count").alias("n")).collect():  # one row per class
        demand[row["_size"] - 1] = row["n"]
    places = _places(sequence_patterns(demand))
    slots = spark.createDataFrame(places, "_size int, _first long, _last long, _each long, _sequence long")
    before = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_size", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_size", "_group").orderBy(*order)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(first, ["_size", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).alias("r")
    # at most a few hundred patterns of a few classes each, so the slots are small at any input size
    placed = ranked.join(
        F.broadcast(slots.alias("s")), F.expr("r._size = s._size and r._rank between s._first and s._last")
    )
    numbered = placed.select(
        *[F.col(f"r.{c}") for c in pieces.columns],
        F.expr("_sequence + (_rank - _first) div _each").alias("sequence_id"),
    )
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc(length_col), *order)
    offset = F.sum(length_col).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return numbered.withColumn("offset", F.coalesce(offset, F.lit(0)))


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document lies: doc_id, start, length, a checksum of its ids, and its place."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer)
    digest = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(saved(digest, "token_pieces"), ["doc_id", "start", "ids_crc32"])


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packed_documents(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
