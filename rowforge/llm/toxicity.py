"""Toxicity by nearest labelled examples.

Documents and labelled examples are compared by the exact cosine of TF-IDF
vectors over all their terms. Document frequencies are those of the whole
corpus, and a term weighs more the better it tells toxic from other examples,
so a single insult counts in a long text. No term is left out.

An inverted index holds the examples of each term; the terms that most examples
hold are multiplied as a matrix instead, for many texts at once. Votes of the
nearest examples, weighted by similarity, are turned into probabilities learned
from the examples themselves, each voted on by the others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from rowforge.llm.frames import without_named
from rowforge.llm.labelled import held_out, labelled_sample
from rowforge.llm.words import MAX_CACHED_WORDS, utf8_texts
from rowforge.session import table

TOXIC = 0.3
NEIGHBOURS = 15
#: Terms multiplied as a matrix: those that most examples hold.
COMMON_TERMS = 1024
#: Texts searched for together.
BATCH = 256
#: More than single precision can be off in a similarity; whatever is this near the last neighbour is compared exactly.
ROUNDING = 1e-4
STEM_CHARS = 4
EDGES = b".,;:!?\"'()[]{}*#-_"


def word_terms(word: bytes) -> tuple[str, ...]:
    """The bare word in lower case and, for longer ones, its first characters."""
    bare = word.strip(EDGES).decode(errors="replace").lower()
    if len(bare) > STEM_CHARS:
        return bare, bare[:STEM_CHARS] + "*"
    return (bare,) if bare else ()


#: The terms of a text: by name with their counts, or as their numbers and counts.
type Terms = dict[str, int] | tuple[np.ndarray, np.ndarray]
#: Numbers of terms, and the weight that each has in a text.
type Vector = tuple[np.ndarray, np.ndarray]


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all slices that begin at ``starts``, one slice after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WordTerms(dict):
    """The terms of each word, remembered; by their numbers in ``known`` if that is given, without others.

    A broadcast one keeps what it remembers from task to task.
    """

    def __init__(self, known: dict[str, int] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> tuple[str, ...] | tuple[int, ...]:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        terms = word_terms(word)
        found = self[word] = terms if self.known is None else tuple(self.known[t] for t in terms if t in self.known)
        return found

    def of(self, words: Iterable[bytes]) -> Iterator[str] | Iterator[int]:
        return chain.from_iterable(map(self.__getitem__, words))

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms of a text, and how often it has each."""
        return np.unique(np.fromiter(self.of(text.split()), np.int64), return_counts=True)


class Index:
    """Weighted term vectors of examples, searched exactly by cosine."""

    def __init__(self, terms: list[str], weights: np.ndarray, examples: Iterable[Terms], ids: list[int], toxic: np.ndarray):
        self.terms, self.weights = {t: i for i, t in enumerate(terms)}, np.asarray(weights, float)
        self.words = WordTerms(self.terms)
        own = [(terms.astype(np.int32), weights.astype(np.float32)) for terms, weights in map(self.weighted, examples)]
        sizes = np.array([len(t) for t, _ in own], np.int64)
        toxic = np.asarray(toxic, bool)
        usual = (toxic.sum() + 0.5) / (len(toxic) + 1)
        self.bare_rate = (toxic[sizes == 0].sum() + usual) / ((sizes == 0).sum() + 1)
        self.scale = np.arange(0.05, 1, 0.1)
        self.ids, self.toxic, self.sizes = np.array(ids, np.int64)[sizes > 0], toxic[sizes > 0].astype(float), sizes[sizes > 0]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held = np.concatenate([np.zeros(0, np.int32), *[t for t, _ in own]])
        self.held_weights = np.concatenate([np.zeros(0, np.float32), *[w for _, w in own]])
        self.matrix = None

    def _arrange(self) -> None:
        """Lay the examples out by term; done by whoever searches first, as it takes more room than the vectors."""
        rows = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)
        holders = np.bincount(self.held, minlength=len(self.terms))
        common = np.argsort(-holders, kind="stable")[:COMMON_TERMS]
        self.column = np.full(len(self.terms), -1, np.int32)
        self.column[common] = np.arange(len(common))
        columns = self.column[self.held]
        self.matrix = np.zeros((len(common), len(self.ids)), np.float32)
        self.matrix[columns[columns >= 0], rows[columns >= 0]] = self.held_weights[columns >= 0]
        rare = np.flatnonzero(columns < 0)
        rare = rare[np.argsort(self.held[rare], kind="stable")]
        # each number holds an example and the bits of the term's weight there, so both are read at once
        self.posted = np.stack([rows[rare], self.held_weights[rare].view(np.int32)], 1).view(np.int64)[:, 0]
        self.bounds = np.append(0, np.cumsum(np.where(self.column < 0, holders, 0)))

    def weighted(self, terms: Terms) -> Vector:
        """The vector of a text, of length 1 unless it has no weight at all."""
        if isinstance(terms, dict):
            known = {i: n for t, n in terms.items() if (i := self.terms.get(t)) is not None}
            terms = np.fromiter(known, np.int64, len(known)), np.fromiter(known.values(), np.int64, len(known))
        numbers, times = terms
        weights = (1 + np.log(times)) * self.weights[numbers]
        some = weights > 0
        return numbers[some], weights[some] / np.sqrt(weights @ weights or 1)

    def vector(self, counts: dict[str, int]) -> dict[int, float]:
        return dict(zip(*(values.tolist() for values in self.weighted(counts))))

    def nearest(self, vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples; ties go to the lower place."""
        return next(self.nearest_of_each([(np.array([*vector], np.int64), np.array([*vector.values()], float))]))

    def nearest_of_each(self, vectors: list[Vector], without: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nearest examples of each vector, apart from those with its id in ``without``."""
        if self.matrix is None:
            self._arrange()
        count, whole = len(self.ids), np.zeros(len(self.terms))
        dense = np.zeros((len(vectors), len(self.matrix)), np.float32)
        for row, (terms, weights) in zip(dense, vectors):
            columns = self.column[terms]
            row[columns[columns >= 0]] = weights[columns >= 0]
        for at, (score, (terms, weights)) in enumerate(zip(dense @ self.matrix, vectors)):
            rare = self.column[terms] < 0
            first, last = self.bounds[terms[rare]], self.bounds[terms[rare] + 1]
            posted = np.concatenate([self.posted[:0], *[self.posted[a:b] for a, b in zip(first.tolist(), last.tolist())]])
            rows, held = posted.view(np.int32)[::2], posted.view(np.float32)[1::2]
            score += np.bincount(rows, np.repeat(weights[rare], last - first) * held, count)
            if without is not None:
                score[self.ids == without[at]] = 0
            least = np.partition(score, -NEIGHBOURS)[-NEIGHBOURS] - ROUNDING if count > NEIGHBOURS else 0
            places = np.flatnonzero(score >= least)
            places = places[score[places] > 0]
            if not len(places):
                yield places, np.zeros(0)
                continue
            sizes = self.sizes[places]
            held = _slices(self.starts[places], sizes)
            whole[terms] = weights
            near = np.add.reduceat(whole[self.held[held]] * self.held_weights[held], np.cumsum(sizes) - sizes)
            whole[terms] = 0
            best = np.lexsort((places, -near))[:NEIGHBOURS]
            yield places[best], near[best]

    def votes(self, texts: Iterable[Terms], without: list[int] | None = None) -> Iterator[tuple[float | None, np.ndarray]]:
        """Share of toxic examples among the nearest of each text, by similarity, and their places.

        ``texts`` are taken as they are searched for, so few of them are in memory at a time.
        """
        texts, start = iter(texts), 0
        while part := [self.weighted(terms) for terms in islice(texts, BATCH)]:
            for places, near in self.nearest_of_each(part, without and without[start : start + BATCH]):
                yield float((near * self.toxic[places]).sum() / near.sum()) if len(near) else None, places
            start += BATCH

    def calibrate(self, toxic: np.ndarray, count: np.ndarray) -> None:
        """Learn the share of toxic examples by vote, in ten bins made to rise."""
        self.scale = np.maximum.accumulate((toxic + 0.05 * np.arange(10)) / (count + 0.5))

    def scores(self, texts: Iterable[Terms]) -> Iterator[tuple[float, list[int]]]:
        """Probability of each text being toxic, and the ids of the examples it rests on."""
        for vote, places in self.votes(texts):
            chance = self.bare_rate if vote is None else np.interp(vote, np.arange(0.05, 1, 0.1), self.scale)
            yield float(chance), self.ids[places].tolist()


def _texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column, a few of them in memory at a time."""
    for start in range(0, len(column), BATCH):
        yield from utf8_texts(column.slice(start, BATCH))


def example_terms(sample: DataFrame) -> pa.Table:
    """Every term of the examples, with how many examples and how many toxic ones hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        known = WordTerms()
        for batch in batches:
            for text, label in zip(_texts(batch.column("text")), batch.column("label").to_pylist()):
                held[label == 1].update(set(known.of(set(text.split()))))
        terms = list(held[0] | held[1])
        columns = {"term": terms, "n": [held[0][t] + held[1][t] for t in terms], "toxic": [held[1][t] for t in terms]}
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.string() if k == "term" else pa.int64()) for k, v in columns.items()})

    terms = sample.mapInArrow(run, "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    # frequent terms first, so that what is looked up often lies together
    return terms.toArrow().sort_by([("n", "descending"), ("term", "ascending")])


def document_frequencies(docs: DataFrame, known: Broadcast, size: int, text_col: str = "text") -> np.ndarray:
    """How many of all documents hold each of the ``size`` known terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, held = known.value, np.zeros(size, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                held[np.fromiter(terms.of(text.split()), np.int64)] += 1  # once for a term that comes again
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    counted = docs.select(text_col).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(size, np.int64)
    held[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return held


def term_weights(held: np.ndarray, documents: int, n: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Inverse document frequency, times how far the term's examples depart from the usual ``share`` of toxic ones."""
    own = (toxic + 2 * share) / (n + 2)
    apart = own * np.log(own / share) + (1 - own) * np.log((1 - own) / (1 - share))
    return (np.log((1 + documents) / (1 + held)) + 1) * np.sqrt(2 * n * np.maximum(apart, 0))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Index:
    """Index a bounded sample of labelled documents with all their terms."""
    sample = labelled_sample(docs, labels, "toxic")
    context = docs.sparkSession.sparkContext
    found = example_terms(sample)
    names = found["term"].to_pylist()
    known = context.broadcast(WordTerms({term: i for i, term in enumerate(names)}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for batch in batches:
            held, times = [], []
            for numbers, counts in map(terms.counts, _texts(batch.column("text"))):
                held.append(numbers.astype(np.int32))
                times.append(counts.astype(np.int32))
            columns = [batch.column("doc_id"), *(pa.array(c, pa.list_(pa.int32())) for c in (held, times)), batch.column("label")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "terms", "times", "label"])

    rows = sample.mapInArrow(run, "id long, terms array<int>, times array<int>, label int").toArrow().sort_by("id")
    toxic = rows["label"].to_numpy() == 1
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    held = document_frequencies(docs, known, len(names))
    known.destroy()
    weights = term_weights(held, docs.count(), found["n"].to_numpy(), found["toxic"].to_numpy(), share)
    examples = ((t.values.to_numpy(), n.values.to_numpy()) for t, n in zip(rows["terms"], rows["times"]))
    index = Index(names, weights, examples, rows["id"].to_pylist(), toxic)
    shared = context.broadcast(index)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            counts = map(index.words.counts, _texts(batch.column("text")))
            own = [vote for vote, _ in index.votes(counts, batch.column("doc_id").to_pylist())]
            bins = pa.array([None if vote is None else min(9, int(10 * vote)) for vote in own], pa.int32())
            yield pa.RecordBatch.from_arrays([bins, batch.column("label")], ["bin", "label"])

    voted = sample.mapInArrow(votes, "bin int, label int").where("bin is not null")
    seen, count = np.zeros(10), np.zeros(10)
    for r in voted.groupBy("bin").agg(F.sum((F.col("label") == 1).cast("long")).alias("toxic"), F.count("*").alias("n")).collect():
        seen[r["bin"]], count[r["bin"]] = r["toxic"], r["n"]
    shared.destroy()
    index.calibrate(seen, count)
    return index


def with_toxicity(docs: DataFrame, index: Index, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than the text, then ``score`` and the ids of its ``evidence``.

    A text that shares no term with an example, such as an empty or null one,
    gets the share of toxic examples among those without terms. Columns of
    ``docs`` that bear one of the added names are replaced.
    """
    docs = without_named(docs, "score", "evidence", but=text_col)
    kept = [c for c in docs.columns if c != text_col]
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = list(index.scores(map(index.words.counts, _texts(batch.column(len(kept))))))
            columns = [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, "score", "evidence"])

    added = [StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))]
    return docs.select(*kept, text_col).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *added]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from examples that exclude the held-out quarter."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, learn_toxicity(docs, table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence"
    )
