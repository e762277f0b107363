"""Rank all documents for each of many search texts by weighted term frequency.

Documents are read in blocks. A block's signature is a table of bits with a
column for each document and a row for each bit place of a Bloom filter over
terms; a second such table covers terms that a document repeats. A term's rows
combined tell which documents may hold it, never missing one that does, so the
weighted sums of these rows are upper bounds of the scores. Every document
whose bound reaches the lowest score still ranked is scored exactly from its
text; the others can't be among the best.

Each task keeps the best documents of its own rows, and Spark merges those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.llm.frames import saved
from rowforge.llm.screen import key_screen, passes
from rowforge.llm.words import WORD_HASHES, byte_balanced, utf8_texts
from rowforge.session import table

BEST = 10
#: Parts of 100 in which a document's length counts.
LENGTH_SHARE = 90
#: Documents and bytes of text whose signatures are held at once.
BLOCK_DOCUMENTS, BLOCK_BYTES = 512, 1 << 20
#: Places of a signature for each different term of a block's longest document.
PLACES_PER_TERM = 16
#: Rows of (item, term) that are searched for together, and that one pass over the documents takes.
CHUNK_TERMS, PASS_TERMS = 8_192, 500_000
#: Letters and digits stay, A-Z in lower case, and so does everything beyond ASCII; the rest separates terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Corpus(NamedTuple):
    documents: int
    terms: int

    def weight(self, holders: int) -> int:
        """How much a term counts that this many documents hold."""
        return floor(1000 * log((2 * self.documents + 2) / (2 * holders + 1)))

    def damping(self, length: int) -> int:
        """How much a document of this many terms plays down each of them."""
        return 100 - LENGTH_SHARE + LENGTH_SHARE * length * self.documents // self.terms


def gain(times: int, damping: int) -> int:
    """What a term of weight one adds to a document's score by occurring so often; it never falls with ``times``."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


class Items(NamedTuple):
    """Search texts by number, with their different terms in a row and where each text's terms begin."""

    numbers: np.ndarray
    starts: np.ndarray
    terms: list[bytes]
    hashes: np.ndarray
    weights: np.ndarray

    def chunks(self) -> Iterator[slice]:
        """Runs of whole items of about ``CHUNK_TERMS`` terms."""
        first = 0
        ends = np.append(self.starts[1:], len(self.terms))
        for at in range(len(ends)):
            if at + 1 == len(ends) or ends[at + 1] - self.starts[first] > CHUNK_TERMS:
                yield slice(first, at + 1)
                first = at + 1


class Block:
    """Some documents with the bit-sliced signatures of their terms."""

    def __init__(self, ids: list, texts: list[bytes], corpus: Corpus):
        self.ids, self.words, self._counts = ids, [terms_of(text) for text in texts], {}
        own = [np.unique(WORD_HASHES.of(words), return_counts=True) for words in self.words]
        sizes = [len(terms) for terms, _ in own]
        self.places = 1 << (PLACES_PER_TERM * max(sizes)).bit_length()
        terms, times = (np.concatenate(part) for part in zip(*own))
        column = np.repeat(np.arange(len(own)), sizes)
        self.slices = []
        for least in (1, 2):
            bits = np.zeros((self.places, len(own)), bool)
            for place in self._places(terms[times >= least]):
                bits[place, column[times >= least]] = True
            self.slices.append(np.packbits(bits, axis=1))
        self.damping = [corpus.damping(len(words)) for words in self.words]
        self.once = np.array([gain(1, d) for d in self.damping])
        self.most = np.array([gain(int(n.max()) if len(n) else 1, d) for (_, n), d in zip(own, self.damping)])

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple((hashes >> np.uint64(shift) & np.uint64(self.places - 1)).astype(np.int64) for shift in (0, 32))

    def bounds(self, items: Items, part: slice) -> np.ndarray:
        """No less than the score of each document (columns) for each of these items (rows)."""
        begins = items.starts[part]
        rows = slice(begins[0], items.starts[part.stop] if part.stop < len(items.starts) else len(items.terms))
        first, second = self._places(items.hashes[rows])
        weighted = []
        for layer in self.slices:
            held = np.unpackbits(layer[first] & layer[second], axis=1, count=len(self.ids))
            weighted.append(np.add.reduceat(held * items.weights[rows, None], begins - begins[0], axis=0))
        return weighted[0] * self.once + weighted[1] * (self.most - self.once)

    def score(self, at: int, terms: list[tuple[bytes, int]]) -> int:
        """The exact score of one document."""
        counts = self._counts.get(at)
        if counts is None:
            counts = self._counts[at] = Counter(self.words[at])
        return sum(weight * gain(counts[term], self.damping[at]) for term, weight in terms if term in counts)


class Ranking:
    """The best documents met so far for each item: by score, then smaller id, null ids last."""

    def __init__(self, items: Items, best: int):
        self.items, self.best = items, best
        self.found: list[list[tuple]] = [[] for _ in items.numbers]
        self.least = np.ones(len(items.numbers), np.int64)
        ends = np.append(items.starts[1:], len(items.terms))
        self.terms = [list(zip(items.terms[a:b], items.weights[a:b].tolist())) for a, b in zip(items.starts, ends)]

    def add(self, block: Block) -> None:
        for part in self.items.chunks():
            bounds = block.bounds(self.items, part)
            for item, bound in enumerate(bounds, part.start):
                order = np.argsort(-bound, kind="stable")
                # the likeliest documents first, as they raise what the others must reach
                for start in range(0, len(order), self.best):
                    near = order[start : start + self.best]
                    near = near[bound[near] >= self.least[item]]
                    if not len(near):
                        break
                    scored = [(-block.score(at, self.terms[item]), block.ids[at] is None, block.ids[at]) for at in near.tolist()]
                    self.found[item] = sorted([*self.found[item], *(s for s in scored if s[0])])[: self.best]
                    if len(self.found[item]) == self.best:
                        self.least[item] = -self.found[item][-1][0]


def corpus_statistics(docs: DataFrame, hashes: DataFrame, text_col: str) -> tuple[Corpus, DataFrame]:
    """Size of the corpus, and stored (term, holders): how many documents hold each of the terms with these ``hashes``."""
    screen = docs.sparkSession.sparkContext.broadcast(key_screen(hashes, hashes.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for batch in batches:
            texts = utf8_texts(batch.column(0))
            for part in byte_balanced(texts, BLOCK_BYTES):
                own = [WORD_HASHES.of(terms_of(text)) for text in texts[part]]
                documents += sum(len(words) > 0 for words in own)
                terms += sum(map(len, own))
                held = np.concatenate([np.unique(words[passes(screen.value, words)]) for words in own])
                found, holders = np.unique(held, return_counts=True)
                none = pa.nulls(len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(holders), none, none], names)
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (None, None, documents, terms)], names)

    names = ["term", "holders", "documents", "terms"]
    counted = docs.select(text_col).mapInArrow(run, ", ".join(f"{name} long" for name in names))
    counted = saved(counted.groupBy("term").agg(*[F.sum(name).alias(name) for name in names[1:]]), "term_holders")
    size = counted.where("term is null").first()
    corpus = Corpus(size["documents"] or 0, size["terms"] or 0) if size else Corpus(0, 0)
    return corpus, counted.where("term is not null").select("term", "holders")


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Stored (item, id, term, hash) of every different term of every item; an item is a row of ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row in zip(utf8_texts(batch.column(2)), range(batch.num_rows)):
                terms = sorted(set(terms_of(text)))
                own = pa.array([row] * len(terms), pa.int64())
                hashes = pa.array(WORD_HASHES.of(terms).view(np.int64))
                columns = [batch.column(0).take(own), batch.column(1).take(own), pa.array(terms, pa.binary()), hashes]
                yield pa.RecordBatch.from_arrays(columns, ["item", "id", "term", "hash"])

    kind = items.schema[id_col].dataType.simpleString()
    numbered = items.select(F.monotonically_increasing_id().alias("item"), id_col, text_col)
    return saved(numbered.mapInArrow(run, f"item long, id {kind}, term binary, hash long"), "item_terms")


def _collected(terms: DataFrame, corpus: Corpus) -> Items:
    rows = terms.toArrow().sort_by([("item", "ascending"), ("term", "ascending")])
    numbers, starts = np.unique(rows["item"].to_numpy(), return_index=True)
    weights = np.array([corpus.weight(n) for n in rows["holders"].to_pylist()], np.int64)
    return Items(numbers, starts, rows["term"].to_pylist(), rows["hash"].to_numpy().view(np.uint64), weights)


def best_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents with a score above 0 for every row of ``items``.

    The order is by score, then by smaller id; null ids come last. Null and
    empty texts hold no terms: such documents are never found, such items find
    nothing. Rows that repeat an id are ranked each on its own, in both tables.
    """
    terms = _item_terms(items, item_id, item_text)
    corpus, holders = corpus_statistics(docs, terms.select("hash"), text_col)
    weighed = terms.join(holders, terms.hash == holders.term, "left").select(
        "item", terms.term, "hash", F.coalesce("holders", F.lit(0)).alias("holders")
    )
    weighed = saved(weighed, "weighed_terms")
    passes_needed = -(-weighed.count() // PASS_TERMS)
    id_type = docs.schema[id_col].dataType
    found = docs.sparkSession.createDataFrame([], f"item long, doc_id {id_type.simpleString()}, score long")

    def searched(own: DataFrame) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((_collected(own, corpus), corpus))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, corpus = shared.value
            ranking = Ranking(items, best)
            kind = pa.int64()
            for batch in batches:
                texts, kind = utf8_texts(batch.column(1)), batch.column(0).type
                order = sorted(range(len(texts)), key=lambda i: len(texts[i]))  # alike in length, so that signatures fit
                for start in range(0, len(order), BLOCK_DOCUMENTS):
                    near = order[start : start + BLOCK_DOCUMENTS]
                    for part in byte_balanced([texts[i] for i in near], BLOCK_BYTES):
                        ids = batch.column(0).take(pa.array(near[part])).to_pylist()
                        ranking.add(Block(ids, [texts[i] for i in near[part]], corpus))
            rows = [(number, id_, -score) for number, own in zip(items.numbers.tolist(), ranking.found) for score, _, id_ in own]
            columns = zip(*rows) if rows else ([], [], [])
            arrays = [pa.array(list(column), t) for column, t in zip(columns, (pa.int64(), kind, pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["item", "doc_id", "score"])

        return docs.select(id_col, text_col).mapInArrow(run, found.schema)

    for turn in range(passes_needed if corpus.documents else 0):
        found = found.unionByName(searched(weighed.where(F.pmod(F.hash("item"), F.lit(passes_needed)) == turn)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = terms.select("item", F.col("id").alias("item_id")).distinct()
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by shared terms."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return best_documents(docs, table(spark, tables_dir, "benchmark").select("item_id", "text"))
