"""Grouped counts and sums, duplicate removal and job counters.

Every aggregate here is a built-in Spark aggregate, so the plan gets a
map-side partial aggregation before the shuffle: a hot key (one phone with a
tenth of the traffic, one very common word) is reduced to one row per map task
before it is exchanged, and cannot swamp a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowforge.operators.records import tokenize


def sum_per_key(df: DataFrame, key: str | Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per key with a 64-bit sum of each measure (no wrap-around)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("bigint")).alias(m) for m in measures])


def word_count(df: DataFrame, sep: str = ",", value: str = "value") -> DataFrame:
    """How often each token occurs: ``[word, n]``; tokens compare byte for byte."""
    return tokenize(df, sep=sep, value=value, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def distinct_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Each distinct line once, compared byte for byte."""
    return df.select(value).distinct()


def count_records(df: DataFrame, name: str = "input_records") -> tuple[DataFrame, Observation]:
    """Attach a record counter to ``df``; read it with ``observation.get`` after an action.

    Observed metrics are accumulated by tasks, so a stage that Spark re-runs
    (range sampling before a global sort, a lost executor) may count again.
    Jobs that need exact counters derive them from the data instead, as the
    threshold split does.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def count_key_groups(df: DataFrame, keys: Sequence[str], name: str = "key_groups") -> tuple[DataFrame, Observation]:
    """Attach a counter of distinct key groups: one per group, not per record."""
    obs = Observation(name)
    return df.select(*keys).distinct().observe(obs, F.count(F.lit(1)).alias(name)), obs
