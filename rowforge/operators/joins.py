"""Joins: a shuffle equi-join and bulk existence checks."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_side_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner", shuffle: bool = False
) -> DataFrame:
    """Standard SQL equi-join; ``shuffle=True`` forces the sort-merge (shuffle) form.

    Without the hint Spark picks the strategy from table sizes and, with
    adaptive execution, re-plans at run time (broadcasting a side only when it
    is measured to be small, splitting skewed partitions of a sort-merge join).
    """
    other = right.hint("merge") if shuffle else right
    return left.join(other, on, how)


def keys_exist(wanted: DataFrame, present: DataFrame, key: str, name: str = "found") -> DataFrame:
    """One row per distinct wanted key with ``found``: whether ``present`` has it, byte for byte."""
    have = present.select(key).distinct().withColumn(name, F.lit(True))
    return (
        wanted.select(key)
        .distinct()
        .join(have, key, "left")
        .select(key, F.coalesce(F.col(name), F.lit(False)).alias(name))
    )


def plain_path(path: Column) -> Column:
    """A path without spaces before it and spaces or slashes after it, A-Z in lower case."""
    bare = F.regexp_replace(path, r"^ +|[ /]+\z", "")
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def near_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """``[left, right, edits]``: texts that are equal (0) or differ by one inserted, deleted or replaced character (1).

    Both frames have one column ``text``. Two such texts agree in a variant:
    themselves, or themselves without one character. Equal variants are joined,
    so no text meets all others, and the pairs found are verified.
    """

    def variants(df: DataFrame, name: str) -> DataFrame:
        text = F.col("text")
        shorter = F.transform(
            F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
        )
        own = F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))
        return df.select("text").distinct().select(text.alias(name), F.explode(own).alias("_variant"))

    pairs = variants(left, "left").join(variants(right, "right"), "_variant").select("left", "right").distinct()
    edits = F.levenshtein("left", "right", 1)
    return pairs.withColumn("edits", edits).where(F.col("edits") >= 0)
