"""Positional parsing of delimited lines, bad-line reasons and tokenizing.

Lines carry no header, quoting or null marker: a job names the positions it
reads, with a type for each. Integers must be written strictly (optional sign,
ASCII digits, 32-bit range); anything else makes the line bad. A bad line can
fail the job, be dropped, or be kept with its reason for a quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.functions.text import INTEGER_TEXT, literal_pattern, split_stripped, strip_trailing_separators

Layout = Sequence[tuple[int, str, str]]

# The traffic log: eleven tab-separated fields, by 0-based position.
TRAFFIC_LOG_LAYOUT: Layout = (
    (0, "ts_millis", "string"),
    (1, "phone", "string"),
    (2, "access_point", "string"),
    (3, "ip", "string"),
    (4, "host", "string"),
    (5, "category", "string"),
    (6, "up_flow", "int"),
    (7, "down_flow", "int"),
    (8, "up_count_flow", "int"),
    (9, "down_count_flow", "int"),
    (10, "status", "string"),
)
TRAFFIC_COUNTERS = ("up_flow", "down_flow", "up_count_flow", "down_count_flow")
# What the traffic jobs read: the phone and the four counters.
TRAFFIC_FIELDS: Layout = tuple(f for f in TRAFFIC_LOG_LAYOUT if f[1] == "phone" or f[1] in TRAFFIC_COUNTERS)
# Word and number pairs for the composite sort.
PAIR_FIELDS: Layout = ((0, "word", "string"), (1, "num", "int"))
# Lottery draw lines: only position 5 is read, as the routed value.
DRAW_FIELDS: Layout = ((5, "drawn", "int"),)

# Integer kinds are parsed strictly: optional sign, ASCII digits, in the type's range.
INTEGER_KINDS = ("int", "bigint")
# The five-field totals text the ranking job reads back: phone, then four sums.
TOTALS_FIELDS: Layout = ((0, "phone", "string"),) + tuple((i + 1, c, "bigint") for i, c in enumerate(TRAFFIC_COUNTERS))

_FIELDS = "_fields"


def _enough_fields(layout: Layout, sep: str) -> str:
    """A regex for a line that keeps enough fields after Java-style splitting.

    A line has at least ``m`` fields exactly when some character after its
    first ``m - 1`` separators is not a separator.
    """
    m = max(pos for pos, _, _ in layout) + 1
    s = literal_pattern(sep)
    not_sep = f"[^{s}]" if len(sep) == 1 else f"(?:(?!{s})(?s:.))"
    return f"(?s)^(?:{not_sep}*{s}){{{m - 1}}}.*{not_sep}"


def line_problem(value: Column, fields: Column, layout: Layout, sep: str = "\t") -> Column:
    """The first reason a line fails ``layout``: 'short', 'not_integer', 'overflow', else NULL.

    ``fields`` is the line split at every ``sep`` (trailing empty fields
    kept). When every integer field parses and the last field read is an
    integer, the line cannot be short, so the field-count regex on ``value``
    only runs for lines that already failed.
    """
    enough = _enough_fields(layout, sep)
    ints = [(F.get(fields, F.lit(pos)), kind) for pos, _, kind in layout if kind in INTEGER_KINDS]
    formed = [F.coalesce(t.rlike(INTEGER_TEXT), F.lit(False)) for t, _ in ints]
    in_range = [t.try_cast(k).isNotNull() for t, k in ints]
    good = reduce(and_, formed + in_range, F.lit(True))
    if max(layout, key=lambda f: f[0])[2] not in INTEGER_KINDS:
        good = good & value.rlike(enough)
    return (
        F.when(good, F.lit(None).cast("string"))
        .when(~value.rlike(enough), F.lit("short"))
        .when(~reduce(and_, formed, F.lit(True)), F.lit("not_integer"))
        .otherwise(F.lit("overflow"))
    )


def parse_delimited(
    df: DataFrame,
    layout: Layout,
    sep: str = "\t",
    value: str = "value",
    keep: Sequence[str] = (),
    on_error: str = "fail",
) -> DataFrame:
    """Pick and type fields of each line by 0-based position.

    Fields are counted as Java's ``String.split`` does (trailing empty fields
    dropped). ``on_error`` is 'fail' (raise on the first bad line, as the batch
    jobs do), 'drop' (keep only valid lines) or 'flag' (keep every line, add
    ``reason``, NULL for valid ones, and the original ``value``).

    Each line is split once. The typed fields and the reason come out of a
    one-row generator over that split, so a filter on the reason stays above
    it instead of being pushed down to the scan with the split copied into it
    once per field.
    """
    if on_error not in ("fail", "drop", "flag"):
        raise ValueError(f"on_error must be fail, drop or flag, not {on_error!r}")
    v = F.col(value)
    split = df.select(*keep, *([] if value in keep else [v]), F.split(v, literal_pattern(sep), -1).alias(_FIELDS))
    f = F.col(_FIELDS)
    typed = []
    for pos, name, kind in layout:
        raw = F.get(f, F.lit(pos))
        typed.append((raw.try_cast(kind) if kind in INTEGER_KINDS else raw.cast(kind)).alias(name))
    reason = line_problem(v, f, layout, sep).alias("reason")
    parsed = split.select(*keep, *([] if value in keep else [v]), F.inline(F.array(F.struct(*typed, reason))))
    names = [name for _, name, _ in layout]
    if on_error == "drop":
        return parsed.where(F.col("reason").isNull()).select(*keep, *names)
    if on_error == "fail":
        check = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad line ("), F.col("reason"), F.lit("): "), v))
        )
        return parsed.where(check).select(*keep, *names)
    return parsed.select(*keep, *names, *([] if value in keep else [value]), "reason")


def bad_lines(df: DataFrame, layout: Layout, sep: str = "\t", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Every line that fails ``layout``, unchanged, with the reason: the quarantine."""
    flagged = parse_delimited(df, layout, sep=sep, keep=keep, on_error="flag")
    return flagged.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def tokenize(df: DataFrame, sep: str = ",", value: str = "value", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per token of each line with its 0-based position ``pos``.

    Splitting follows :func:`rowforge.functions.text.split_fields`; tokens are
    not trimmed, case-folded or normalised. The trailing-separator regex runs
    once per line, in a projection below the generator.
    """
    stripped = df.select(*keep, F.col(value).alias("_v"), strip_trailing_separators(value, sep).alias("_s"))
    return stripped.select(*keep, F.posexplode(split_stripped("_v", "_s", sep)).alias("pos", "word"))
