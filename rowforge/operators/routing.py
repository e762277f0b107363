"""Routing rules: which output a row goes to, as a plain integer column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone prefixes of the prefix split, in routing order; anything else takes the next route.
PHONE_PREFIXES = ("135", "136", "137")
# The draw split sends values strictly above this to route 1.
DRAW_THRESHOLD = 15


def route_by_threshold(value: Column | str, threshold: int = DRAW_THRESHOLD) -> Column:
    """1 when the value is strictly above ``threshold``, otherwise 0."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v > threshold, F.lit(1)).otherwise(F.lit(0))


def route_by_prefix(value: Column | str, prefixes: Sequence[str] = PHONE_PREFIXES) -> Column:
    """Index of the first prefix the text starts with (bytes), or ``len(prefixes)``."""
    v = F.col(value) if isinstance(value, str) else value
    rule = None
    for i, p in enumerate(prefixes):
        rule = F.when(v.startswith(p), F.lit(i)) if rule is None else rule.when(v.startswith(p), F.lit(i))
    return F.lit(len(prefixes)) if rule is None else rule.otherwise(F.lit(len(prefixes)))
