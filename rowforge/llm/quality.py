"""Document quality by pairwise ranking (Bradley-Terry).

Every pair of one good and one bad labelled document is a match that the good
one won. The weights that explain the matches best, by logistic loss on the
differences of text features, give each document a strength on one scale; the
threshold lies at the quantile of labelled strengths below which the share of
bad documents falls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rowforge.llm.frames import saved, without_named
from rowforge.llm.labelled import held_out
from rowforge.llm.words import utf8_texts
from rowforge.operators.ordering import global_position
from rowforge.session import table

#: A score from here on means good quality.
GOOD = 0.7
#: Strengths at which opponents are counted, and how many of them are taken together for the curvature.
STRENGTHS = np.linspace(-32, 32, 1025)
GROUP = 8


class Ranking(NamedTuple):
    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    threshold: float


def text_features(text: bytes) -> list[float]:
    """Shares of characters, words and lines by kind; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * 12
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = bytes_of[65:91].sum(), bytes_of[97:123].sum(), bytes_of[48:58].sum()
    stops = bytes_of[[33, 39, 44, 46, 58, 59, 63]].sum()
    marks = bytes_of[33:127].sum() - upper - lower - digits - stops
    n, size = len(words), len(text)
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    lines = bytes_of[10] + 1
    return [
        np.log1p(n),
        float(n < 50),
        float(n < 20),
        size / n,
        upper / (upper + lower + 1),
        digits / size,
        stops / n,
        marks / n,
        bytes_of[33] / n,
        bytes_of[124] / n,
        echoes / n,
        float(lines / n),
    ]


def _squashed(rows: np.ndarray) -> np.ndarray:
    """Features and their square roots, so that small shares count as well as large ones."""
    return np.hstack([rows, np.sqrt(rows)])


def _summed(examples: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sums over all examples of the ``size`` numbers that ``measure`` gives for a batch of features and labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += measure(_squashed(batch.column(0).flatten().to_numpy().reshape(-1, 12)), batch.column(1).to_numpy(False))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "value"])

    sums = np.zeros(size)
    for place, value in examples.select("x", "good").mapInArrow(run, "place long, value double").groupBy("place").sum("value").collect():
        sums[place] = value
    return sums


def _spread_over(strength: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many strengths lie at each of the even ``steps``; one between two of them is shared out by nearness."""
    at = np.clip((strength - steps[0]) / (steps[1] - steps[0]), 0, len(steps) - 1)
    low = np.minimum(at.astype(int), len(steps) - 2)
    return np.bincount(low, 1 - (at - low), len(steps)) + np.bincount(low + 1, at - low, len(steps))


def fit_ranking(examples: DataFrame) -> Ranking:
    """Weights from the matches of all good with all bad rows of a stored table (x, good), and the threshold between them.

    What a row gains or loses over all its matches depends on its strength and
    on how many opponents have which strength. So each Newton step counts the
    strengths, and then sums over rows, not over pairs.

    Without both labels there are no matches: every strength is 0, and the
    threshold makes all documents good, or bad if only bad ones were labelled.
    """
    width = 24
    sums = _summed(examples, lambda x, good: np.concatenate(([len(x), good.sum()], x.sum(0))), 2 + width)
    rows, winners = sums[:2]
    losers, middle = rows - winners, sums[2:] / max(rows, 1)
    spread = np.sqrt(_summed(examples, lambda x, good: ((x - middle) ** 2).sum(0), width) / max(rows, 1)) + 1e-6
    weights = np.zeros(width)
    if not winners or not losers:
        return Ranking(weights, middle, spread, 10.0 if losers else -10.0)
    loses = 1 / (1 + np.exp(STRENGTHS[:, None] - STRENGTHS))  # row against column
    groups = STRENGTHS[::GROUP]
    bends = 1 / (2 + 2 * np.cosh(groups[:, None] - groups))  # slope of that chance between groups of strengths

    def group_of(strength: np.ndarray) -> np.ndarray:
        return np.clip(np.rint((strength - groups[0]) / (groups[1] - groups[0])), 0, len(groups) - 1).astype(int)

    for _ in range(25):  # Newton steps

        def strengths(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            own = (x - middle) / spread @ weights
            return np.concatenate([f(own[good == side]) for side in (False, True) for f in (
                lambda s: _spread_over(s, STRENGTHS), lambda s: np.bincount(group_of(s), minlength=len(groups)))])

        bad, bad_groups, best, best_groups = np.split(
            _summed(examples, strengths, 2 * (len(STRENGTHS) + len(groups))),
            np.cumsum([len(STRENGTHS), len(groups), len(STRENGTHS)]),
        )
        pull = np.stack([-(best @ loses), loses @ bad]) / (winners * losers)
        bend = np.stack([bends @ best_groups, bends @ bad_groups]) / (winners * losers)

        def moments(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = (x - middle) / spread
            own, side = x @ weights, good.astype(int)
            group = group_of(own)
            slope = np.where(good, np.interp(own, STRENGTHS, pull[1]), np.interp(own, STRENGTHS, pull[0])) @ x
            of_groups = np.zeros((2, len(groups), width))
            np.add.at(of_groups, (side, group), x)
            return np.concatenate([slope, ((x * bend[side, group][:, None]).T @ x).ravel(), of_groups.ravel()])

        slope, own, of_groups = np.split(
            _summed(examples, moments, width + width**2 + 2 * len(groups) * width), [width, width + width**2]
        )
        of_groups = of_groups.reshape(2, len(groups), width)
        crossed = of_groups[1].T @ bends @ of_groups[0] / (winners * losers)
        curve = own.reshape(width, width) - crossed - crossed.T + 1e-3 * np.eye(width)
        step = np.linalg.solve(curve, slope - 1e-3 * weights)
        weights = weights + step
        if abs(step).max() < 1e-4:
            break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _squashed(batch.column(0).flatten().to_numpy().reshape(-1, 12))
            yield pa.RecordBatch.from_arrays([pa.array((x - middle) / spread @ weights)], ["strength"])

    placed = global_position(saved(examples.select("x").mapInArrow(run, "strength double"), "strengths"), ["strength"], "place")
    between = placed.where(F.col("place").isin(int(losers), int(losers) + 1)).agg(F.avg("strength")).first()[0]
    return Ranking(weights, middle, spread, between)


def scores(features: np.ndarray, ranking: Ranking) -> np.ndarray:
    """Chance to win against a document at the threshold, moved so that the threshold scores 0.7."""
    strength = (_squashed(features) - ranking.middle) / ranking.spread @ ranking.weights - ranking.threshold
    return 1 / (1 + np.exp(-np.clip(strength + np.log(GOOD / (1 - GOOD)), -30, 30)))


def with_quality(docs: DataFrame, ranking: Ranking, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` to the columns of ``docs``, or replace it; a null text scores as an empty one."""
    docs = without_named(docs, score_col, but=text_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(text) for text in utf8_texts(batch.column(at))]).reshape(-1, 12)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores(rows, ranking))], [*batch.schema.names, score_col]
            )

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score_col, DoubleType())]))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit the ranking on all labelled documents apart from the held-out quarter; null labels are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text) for text in utf8_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    usable = labels.where(~held_out() & F.col("quality").isNotNull())
    usable = usable.select("doc_id", (F.col("quality").cast("int") == 1).alias("good"))
    # features are joined, not texts, as either side may have to be shuffled
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = docs.where(~held_out()).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, x array<double>")
    return fit_ranking(saved(features.join(usable, "doc_id").select("x", "good"), "labelled_features"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a ranking that has not seen the held-out quarter."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ranking = learn_quality(docs, table(spark, tables_dir, "labels"))
    return with_quality(docs, ranking).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
