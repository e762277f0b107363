"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much.

Everything here is built from Spark's own functions, so texts never leave the
JVM. Intermediate arrays pass through a one-row generator, which keeps the
optimizer from computing them again for every column that uses them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.frames import without_named
from rowforge.session import table

#: White space that separates words: the space and tab to carriage return.
SPACES = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
#: Navigation: several items on one line, divided by bars, arrows or bullets.
DIVIDERS = "|»›•>"
NAVIGATION = f"^(?:[^{DIVIDERS}]*+[{DIVIDERS}]){{3}}"
#: Phrases of licence, cookie and copyright notices and of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "licenced under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie",
    "enable javascript",
    "copyright",
    "©",
    "subscribe to",
    "sign up for",
    "click here",
    "read more",
    "share this",
)
#: Share of a line that these phrases take up in a notice; prose may hold one of them.
MIN_NOTICE = 0.1
#: Marks other than letters, digits and white space; prose stays far below this share of them.
MARKS = r"[^\p{L}\p{M}\p{N}\s]"
MAX_MARKS = 0.12
MIN_WORDS = 50
MAX_LOST = 0.5
#: Columns that cleaning adds to documents.
ADDED = (
    "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_share", "base_failed", "kept",
)


def _holds(text: Column, phrases: Iterable[str]) -> Column:
    return reduce(or_, [F.contains(text, F.lit(phrase)) for phrase in phrases])


def line_fails(line: Column, divided: Column, notice: Column) -> Column:
    """True for a line made of punctuation, a navigation row or a boilerplate notice.

    ``divided`` and ``notice`` say whether the whole text holds a divider or a
    boilerplate phrase at all; where it doesn't, lines needn't be searched.
    """
    marks = F.regexp_count(line, F.lit(MARKS)) > F.length(line) * MAX_MARKS
    lower = F.lower(line)
    phrases = reduce(add, [F.when(F.contains(lower, F.lit(phrase)), len(phrase)).otherwise(0) for phrase in BOILERPLATE])
    return marks | (divided & line.rlike(NAVIGATION)) | (notice & (phrases >= F.length(line) * MIN_NOTICE))


def _once(docs: DataFrame, **made: Column) -> DataFrame:
    """Add columns that are computed once however often they are used."""
    row = F.struct(*[column.alias(name) for name, column in made.items()])
    return docs.select("*", F.inline_outer(F.array(row)))


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows of three that occur at least twice, from the windows' hashes."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(rows: Column) -> Column:
        def twin(row: Column, k: Column) -> Column:
            above, below = F.get(rows, k - 1)["h"], F.get(rows, k + 1)["h"]
            return F.coalesce(above == row["h"], F.lit(False)) | F.coalesce(below == row["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(rows, twin), lambda row: row["i"]))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1), p + 3) - p))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    # each value is bound to a lambda variable, so it is computed once
    starts = F.transform(F.array(ordered), twins)
    return F.element_at(F.transform(starts, covered), 1)


def line_cleaned(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Add ``clean_text``, measures of the text and the verdict ``kept`` to every document.

    ``clean_text`` holds the lines that pass, in order. A document is kept if
    it has at least 50 words, at most half of them lie in repeated three-word
    windows, and its failing lines hold at most ``max_lost`` of its
    characters. A null text counts as empty and is not kept. Columns of
    ``docs`` that bear one of the added names are replaced.
    """
    docs, text = without_named(docs, *ADDED, but=text_col), "_text"
    base = docs.select(F.struct("*").alias("_doc"), F.coalesce(F.col(text_col), F.lit("")).alias(text))
    split = _once(
        base,
        _words=F.array_remove(F.split(text, SPACES), ""),
        _divided=_holds(F.col(text), DIVIDERS),
        _notice=_holds(F.lower(text), BOILERPLATE),
        _lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
    )
    window = F.transform(
        F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    judged = _once(
        split,
        _windows=window,
        _judged=F.transform("_lines", lambda line: F.struct(line.alias("line"), line_fails(line, F.col("_divided"), F.col("_notice")).alias("fails"))),
    )
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    lost = F.aggregate("_judged", F.lit(0), lambda n, x: n + F.when(x["fails"], F.length(x["line"])).otherwise(0))
    chars = F.aggregate("_judged", F.lit(0), lambda n, x: n + F.length(x["line"]))
    counted = _once(
        judged,
        n_words=F.size("_words").cast("long"),
        word_chars=F.length(F.array_join("_words", "")).cast("long"),
        n_symbols=F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=F.when(some, _repeat_words(F.col("_windows"))).otherwise(F.lit(0).cast("long")),
        lost_share=F.coalesce(lost / F.nullif(chars, F.lit(0)), F.lit(0.0)),
    )
    clean = F.array_join(F.transform(F.filter("_judged", lambda x: ~x["fails"]), lambda x: x["line"]), "\n")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "_doc.*",
        clean.alias("clean_text"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "lost_share",
        failed.alias("base_failed"),
        (~failed & (F.col("lost_share") <= max_lost)).alias("kept"),
    )


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether line-first cleaning keeps it."""
    return line_cleaned(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text", "clean_text")
