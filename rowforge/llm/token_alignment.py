"""Align the tokens of two tokenizers over the same texts, and count which tokens meet.

Texts are cut before spaces that no token of either tokenizer crosses, and each
different part of a batch is aligned once. The alignment works on whole Arrow
columns: token lists are flattened, cumulative sums of token lengths give the
byte offset where each token ends, and a join on these offsets brings both
tokenizers together. Between two neighbouring ends lies exactly one token of
either kind, so every row of the join is one link, and an end that both share
closes a group.

The links of every text are stored. How often two tokens are linked is counted
per batch of them and added up by Spark, and a last pass looks the counts up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from rowforge.llm.frames import saved
from rowforge.llm.words import byte_balanced, utf8_texts
from rowforge.session import table

BATCH_BYTES = 2 << 20
#: Linked pairs whose counts every worker holds, at most; the others are looked up by a join.
MAX_COMMON_PAIRS = 1_000_000
#: Before a space that follows a letter, digit or mark: white space before it could be joined with it.
_CUT = re.compile(r"(?<=[!-~\w])(?= )")
_CLOSED = re.compile(r"[!-~\w]\Z")
#: Texts whose links are counted or looked up at once.
LINKED_TEXTS = 500
#: Parts that are handed to a tokenizer as one text.
RUN_PARTS = 256
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class ByteTokenizer:
    """A byte-level tokenizers file; every character of a token stands for one byte."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # their strings in a text are ordinary text
        cut = self.model.pre_tokenizer.pre_tokenize_str("a, b") if self.model.pre_tokenizer else []
        if [piece for piece, _ in cut] != ["a", ",", "Ġb"]:
            raise ValueError(f"not a byte-level tokenizer that cuts texts at spaces: {path}")
        # printable Latin-1 characters stand for their own bytes, U+0100 and up for the others in order
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        tokens = sorted(self.model.get_vocab().items(), key=lambda x: x[1])
        self.bytes_of = [b""] * (tokens[-1][1] + 1)
        for token, i in tokens:
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        self.lengths = pa.array(map(len, self.bytes_of), pa.int64())

    def encode(self, runs: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(runs, add_special_tokens=False)]


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"tokens of this model cross spaces: {path}")
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = pa.array(map(len, self.bytes_of), pa.int64())
        self.lead = len(self.model.encode("a"))

    def encode(self, runs: list[str]) -> list[list[int]]:
        # each run begins with a space; a letter before it keeps the model from adding or trimming any
        return [ids[self.lead :] for ids in self.model.encode(["a" + run for run in runs], num_threads=1)]


@lru_cache(maxsize=4)
def load(path: str) -> ByteTokenizer | PieceTokenizer:
    """The tokenizer of a file, once per process."""
    return PieceTokenizer(path) if path.endswith(".model") else ByteTokenizer(path)


class Alignment(NamedTuple):
    """Links and groups of some parts, in order; where each part's stop is given as offsets."""

    sizes: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    link_ends: np.ndarray
    groups: pa.Array
    valid: np.ndarray


def _lists(ids: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids), separator)


def _runs(parts: list[str]) -> list[slice]:
    """Parts that can be encoded as one text; one that ends in white space closes its run."""
    ends = {i + 1 for i, part in enumerate(parts) if not _CLOSED.search(part)}
    ends = sorted(ends | set(range(RUN_PARTS, len(parts), RUN_PARTS)) | {len(parts)})
    return [slice(a, b) for a, b in zip([0, *ends], ends) if a < b]


def _encoded(parts: list[str], tokenizers: tuple) -> tuple[list[list[list[int]]], np.ndarray]:
    """Token lists of runs of parts under both tokenizers, and which parts neither of them alters."""
    valid, waiting, found = np.ones(len(parts), bool), _runs(parts), {}
    while waiting:
        texts = ["".join(parts[run]) for run in waiting]
        again = []
        for run, text, *both in zip(waiting, texts, *[t.encode(texts) for t in tokenizers]):
            own = text.encode()
            if all(b"".join(map(t.bytes_of.__getitem__, ids)) == own for t, ids in zip(tokenizers, both)):
                found[run.start] = both
            elif run.stop - run.start > 1:
                again += [slice(i, i + 1) for i in range(run.start, run.stop)]
            else:
                valid[run.start] = False
        waiting = again
    return [[found[start][side] for start in sorted(found)] for side in (0, 1)], valid


def aligned(parts: list[str], a: ByteTokenizer, b: PieceTokenizer) -> Alignment:
    """Align both token lists of every part; a part that either tokenizer alters is not valid and has nothing."""
    encoded, valid = _encoded(parts, (a, b))
    part_ends = np.cumsum([len(part.encode()) if ok else 0 for part, ok in zip(parts, valid)])
    sides, texts, sizes = [], [], np.zeros((4, len(parts)), np.int64)
    for row, (name, tokenizer, lists) in enumerate(zip("ab", (a, b), encoded)):
        ids = pc.list_flatten(pa.array(lists, pa.list_(pa.int32())))
        # both tokenizers cover the same bytes, so the sums run on from part to part
        ends = pc.cumulative_sum(tokenizer.lengths.take(ids))
        sizes[row] = np.diff(np.searchsorted(ends.to_numpy(), part_ends, "right"), prepend=0)
        sides.append(pa.table({"end": ends, name: ids}))
        texts.append(ids.cast(pa.string()))
    joined = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    common = joined["end"].filter(pc.and_(joined["a"].is_valid(), joined["b"].is_valid())).to_numpy()
    links = tuple(pc.fill_null_backward(joined[name]).to_numpy() for name in "ab")
    link_ends = np.searchsorted(joined["end"].to_numpy(), part_ends, "right")
    group_ends = np.searchsorted(common, part_ends, "right")
    sizes[2], sizes[3] = np.diff(group_ends, prepend=0), np.diff(link_ends, prepend=0)
    listed = [_lists(ids, np.append(0, np.searchsorted(side["end"].to_numpy(), common, "right")), ",") for ids, side in zip(texts, sides)]
    groups = _lists(pc.binary_join_element_wise(*listed, "|"), np.append(0, group_ends), ";")
    return Alignment(sizes, links, link_ends, groups, valid)


def _measured(texts: list[bytes], a: ByteTokenizer, b: PieceTokenizer) -> list[pa.Array]:
    """Tokens of both kinds, groups, links, group checksum and both lists of linked ids for every text."""
    numbers: dict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # a new part gets the next number
    split = [_CUT.split(" " + text.decode()) if text else [] for text in texts]
    ends = np.append(0, np.cumsum([len(parts) for parts in split]))
    used = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
    parts = aligned(list(numbers), a, b)
    whole = np.diff(np.append(0, np.cumsum(~parts.valid[used]))[ends]) == 0
    # texts that a tokenizer alters have no parts from here on
    used = used[np.repeat(whole, np.diff(ends))]
    ends = np.append(0, np.cumsum(np.diff(ends) * whole))
    sizes = [np.diff(np.append(0, np.cumsum(size[used]))[ends]) for size in parts.sizes]
    listed = _lists(parts.groups.take(pa.array(used)), ends, ";").to_pylist()
    sums = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in listed]
    count = parts.sizes[3][used]
    at = np.arange(count.sum()) + np.repeat(parts.link_ends[used] - np.cumsum(count), count)
    stops = 4 * np.cumsum(sizes[3])
    # as binary values, Spark stores the ids without touching each of them
    linked = [side[at].astype(np.int32).tobytes() for side in parts.links]
    return [*map(pa.array, sizes), pa.array(sums), *(pa.array([ids[i:j] for i, j in zip([0, *stops], stops)], pa.binary()) for ids in linked)]


def token_links(docs: DataFrame, a: str, b: str, text_col: str = "text") -> DataFrame:
    """Stored measures and linked token ids of every text; ``doc`` holds the other columns of ``docs``."""
    others = [c for c in docs.columns if c not in (text_col, *MEASURES, "groups_sha256")]
    packed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("doc"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load(a), load(b)
        for batch in batches:
            texts = utf8_texts(batch.column(2))
            for part in byte_balanced(texts, BATCH_BYTES):
                found = _measured(texts[part], *tokenizers)
                yield pa.RecordBatch.from_arrays([*(c.slice(part.start, len(found[0])) for c in batch.columns[:2]), *found], schema.names)

    added = [*[StructField(name, LongType()) for name in MEASURES[:4]], StructField("groups_sha256", StringType())]
    schema = StructType([*packed.schema.fields[:2], *added, StructField("a", BinaryType()), StructField("b", BinaryType())])
    return saved(packed.mapInArrow(run, schema), "token_links")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough for arrays over all their links."""
    for batch in batches:
        for start in range(0, batch.num_rows, LINKED_TEXTS):
            yield batch.slice(start, LINKED_TEXTS)


def _pairs(batch: pa.RecordBatch, a: int, b: int) -> pa.Array:
    """Every link of a batch as one number."""
    first, second = (np.frombuffer(b"".join(batch.column(at).to_pylist()), np.int32).astype(np.int64) for at in (a, b))
    return pa.array(first << 32 | second)


def pair_counts(links: DataFrame) -> DataFrame:
    """Stored (pair, n, best): how often two tokens are linked, and whether no other partner of the b token beats that.

    ``pair`` is the id of the a token times 2**32, plus that of the b token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            counted = pa.table({"pair": _pairs(batch, 0, 1)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.select(["pair", "count_all"]).rename_columns(["pair", "n"]).to_batches()

    counted = saved(links.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair_counts")
    token = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    most = counted.groupBy(token).agg(F.max("n").alias("most"))
    return saved(counted.select("*", token).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "token_pairs")


def _common(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted numbers of the most frequent pairs, as many whole frequency levels as fit the limit, and their counts and marks."""
    if pairs.count() > MAX_COMMON_PAIRS:
        least = pairs.select("n").orderBy(F.desc("n")).limit(MAX_COMMON_PAIRS + 1).agg(F.min("n")).first()[0]
        pairs = pairs.where(F.col("n") > least)
    found = pairs.toArrow().sort_by("pair")
    # one more entry that stands for all other pairs
    return np.append(found["pair"].to_numpy(), np.iinfo(np.int64).max), np.array([np.append(found[c].to_numpy(), 0) for c in ("best", "n")])


def with_token_alignment(docs: DataFrame, a: str, b: str, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than the text, then measures of how two tokenizers cut it.

    ``a`` is a byte-level tokenizers file, ``b`` a sentencepiece model; both
    read the text after one space. ``n_a`` and ``n_b`` count tokens,
    ``n_groups`` the pieces between byte offsets where tokens of both end, and
    ``n_links`` the pairs of tokens with common bytes. ``count_sum`` adds up
    how often the linked token ids are linked in all of ``docs``; ``n_best``
    counts the links that no other partner of their b token beats.
    ``groups_sha256`` is a checksum of the groups, written like
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a tokenizer
    alters, have zeros and an empty checksum. Columns of ``docs`` that bear one
    of the added names are replaced.
    """
    links = token_links(docs, a, b, text_col)
    pairs = pair_counts(links)
    shared = docs.sparkSession.sparkContext.broadcast(_common(pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, values = shared.value
        for batch in _portions(batches):
            found = _pairs(batch, 1, 2).to_numpy()
            ends = np.append(0, np.cumsum(pc.binary_length(batch.column(1)).to_numpy() // 4))
            at = np.searchsorted(codes, found)
            at[codes[at] != found] = len(codes) - 1
            sums = [pa.array(np.diff(np.append(0, np.cumsum(value[at]))[ends])) for value in values]
            rare = at == len(codes) - 1
            offsets = np.append(0, np.cumsum(rare))[ends]
            rest = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found[rare]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums, rest], ["row", "n_best", "count_sum", "rest"])

    looked_up = links.select("row", "a", "b").mapInArrow(run, "row long, n_best long, count_sum long, rest array<long>")
    looked_up = saved(looked_up, "link_counts")
    rare = looked_up.select("row", F.explode("rest").alias("pair")).join(pairs, "pair")
    rare = rare.groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more_count"))
    sums = looked_up.join(rare, "row", "left").select(
        "row", *[(F.col(m) + F.coalesce(more, F.lit(0))).alias(m) for m, more in (("n_best", "more_best"), ("count_sum", "more_count"))]
    )
    return links.drop("a", "b").join(sums, "row").select("doc.*", *MEASURES, "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual its token pairs are."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return with_token_alignment(docs, *files)
