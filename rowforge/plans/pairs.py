"""Pair jobs: the composite sort of (word, number) pairs, its quarantine, save modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowforge.operators.ordering import global_position
from rowforge.operators.records import PAIR_FIELDS, bad_lines, parse_delimited
from rowforge.session import run_folder, table
from rowforge.sources.paths import exists
from rowforge.sources.sinks import save, write_text

# Word ascending by UTF-8 bytes, then number ascending numerically.
PAIR_ORDER = ("word", "num")


def valid_pairs(lines: DataFrame) -> DataFrame:
    return parse_delimited(lines, PAIR_FIELDS, sep="\t", keep=(), on_error="drop")


def composite_sort(pairs: DataFrame) -> DataFrame:
    """Distinct (word, num) pairs with their 1-based place in (word, num) order."""
    return global_position(pairs.select(*PAIR_ORDER).distinct(), PAIR_ORDER).select("position", *PAIR_ORDER)


def composite_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort pairs by word, then number; each distinct pair once, written as sorted text.

    Bad lines go to a quarantine folder; the sorted pairs are written as
    ``word<TAB>num`` text whose files follow the sort order.
    """
    lines = table(spark, tables_dir, "pair_lines")
    run = run_folder(spark, "composite_sort_job")
    bad_lines(lines, PAIR_FIELDS, sep="\t").write.parquet(f"{run}/bad_lines")
    ranked = composite_sort(valid_pairs(lines))
    write_text(ranked, PAIR_ORDER, f"{run}/sorted_text")
    return ranked


def pair_bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair line the composite sort cannot parse, with the reason."""
    return bad_lines(table(spark, tables_dir, "pair_lines"), PAIR_FIELDS, sep="\t")


def sink_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pairs under each save mode and report what each write did.

    The first write creates the target; a second default write must fail
    because the target exists; an overwrite replaces it; an append adds to it.
    Each report row gives the mode, the outcome and the rows then in the target.
    """
    pairs = table(spark, tables_dir, "pair_lines")
    target = f"{run_folder(spark, 'sink_save_modes')}/pairs"
    report = []

    def attempt(step: str, mode: str) -> None:
        try:
            save(pairs, target, mode=mode)
            outcome = "written"
        except Exception as err:  # the default mode refuses an existing target
            if mode != "errorifexists" or "already exists" not in str(err).lower():
                raise
            outcome = "refused: target exists"
        rows = spark.read.parquet(target).count() if exists(spark, target) else 0
        report.append((step, mode, outcome, rows))

    attempt("create", "errorifexists")
    attempt("write again", "errorifexists")
    attempt("replace", "overwrite")
    attempt("add", "append")
    return spark.createDataFrame(report, "step string, mode string, outcome string, rows_in_target bigint")
