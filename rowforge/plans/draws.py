"""Draw jobs: duplicate removal, the threshold split and its counters.

A draw line is valid when it has at least six tab-separated fields and field 5
is a strictly written 32-bit integer. The split sends values strictly above
15 to route 1 and the rest to route 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.aggregate import distinct_lines
from rowforge.operators.ordering import sort_within_route
from rowforge.operators.records import DRAW_FIELDS, parse_delimited
from rowforge.operators.routing import route_by_threshold
from rowforge.session import cut_lineage, run_folder, table
from rowforge.sources.sinks import write_routed


def routed_draws(lines: DataFrame, keep=("file", "line_no")) -> DataFrame:
    """Valid draw lines with their route; repeated lines each keep a row."""
    parsed = parse_delimited(lines, DRAW_FIELDS, sep="\t", keep=(*keep, "value"), on_error="flag")
    return parsed.where(F.col("reason").isNull()).select(*keep, "value", route_by_threshold("drawn").alias("route"))


def threshold_split(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate lines, split them by route into ``out_dir`` and count as the job goes.

    Lines are grouped once (with a copy count per distinct line) and that
    grouped set is saved, so the split, the quarantine of bad lines and the
    counters all read the same data. The counters are therefore exact even if
    tasks are retried: ``input_records`` is the sum of copy counts and
    ``key_groups`` the number of distinct valid lines, one per group reduced.
    Returns the split ``[route, value]`` and the counters.
    """
    grouped = cut_lineage(lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies")))
    parsed = parse_delimited(grouped, DRAW_FIELDS, sep="\t", keep=("value", "copies"), on_error="flag")
    parsed = parsed.withColumn("route", route_by_threshold("drawn"))
    valid = parsed.where(F.col("reason").isNull()).select("route", "value")
    parsed.where(F.col("reason").isNotNull()).select("value", "reason").write.parquet(f"{out_dir}/bad_lines")
    write_routed(sort_within_route(valid, "route", ["value"]), "route", f"{out_dir}/routes", text_cols=["value"])
    counters = parsed.agg(
        F.sum("copies").cast("bigint").alias("input_records"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("key_groups"),
    )
    return valid, counters


def distinct_draw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct draw line once, valid or not."""
    return distinct_lines(table(spark, tables_dir, "draw_lines"))


def draw_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid draw line position tagged with its threshold route."""
    return routed_draws(table(spark, tables_dir, "draw_lines")).select("file", "line_no", "route")


def threshold_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid draw lines split into one folder per route, each sorted by line."""
    split, _ = threshold_split(spark, table(spark, tables_dir, "draw_lines"), run_folder(spark, "threshold_split_job"))
    return split


def threshold_split_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split's counters: lines read and distinct key groups reduced."""
    _, counters = threshold_split(
        spark, table(spark, tables_dir, "draw_lines"), run_folder(spark, "threshold_split_counters")
    )
    return counters
