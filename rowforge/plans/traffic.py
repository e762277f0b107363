"""Traffic-log jobs: per-phone totals, ranking, prefix split, quarantine, joins.

Input lines are ``(file, line_no, value)`` rows of the tab-separated traffic
log. A line is valid when, after Java-style splitting, it has at least ten
fields and fields 6 to 9 are strictly written 32-bit integers; the phone is
field 1 exactly as written. Totals are 64-bit sums, so they never wrap.

Each ``*_job``-style function takes ``(spark, tables_dir)``, reads the tables
it needs from that folder and returns its result; outputs that a job must
write go to a fresh run folder under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.operators.aggregate import sum_per_key
from rowforge.operators.custom import grouped_reduce, ordered_reduce
from rowforge.operators.ordering import global_position, sort_within_route, top_k
from rowforge.operators.records import TRAFFIC_COUNTERS, TRAFFIC_FIELDS, TOTALS_FIELDS, bad_lines, line_problem, parse_delimited
from rowforge.operators.routing import route_by_prefix
from rowforge.operators.sequence import max_before_within, with_order_chunks
from rowforge.session import cut_lineage, run_folder, table
from rowforge.sources.files import text_scan, text_scan_offsets
from rowforge.sources.paths import child_dirs, exists
from rowforge.sources.sinks import save_and_reload, write_routed, write_text

TOTALS_COLUMNS = ("phone", *TRAFFIC_COUNTERS)


def ranking_order():
    """Most upstream traffic first, ties by phone (UTF-8 bytes)."""
    return [F.col("up_flow").desc(), F.col("phone").asc()]


# ----------------------------------------------------------------- operators

def valid_traffic(lines: DataFrame, keep=("file", "line_no")) -> DataFrame:
    """Valid traffic lines as ``keep + [phone, up_flow, down_flow, up_count_flow, down_count_flow]``."""
    return parse_delimited(lines, TRAFFIC_FIELDS, sep="\t", keep=keep, on_error="drop")


def traffic_totals(lines: DataFrame) -> DataFrame:
    """Per-phone 64-bit sums of the four counters over valid lines."""
    return sum_per_key(valid_traffic(lines, keep=()), "phone", TRAFFIC_COUNTERS)


def traffic_quarantine(lines: DataFrame) -> DataFrame:
    """Every line the totals cannot use: ``[file, line_no, value, reason]``."""
    return bad_lines(lines, TRAFFIC_FIELDS, sep="\t")


def totals_text(totals: DataFrame) -> DataFrame:
    """Totals as five tab-separated fields, phone first, plain decimals: ``[line]``."""
    return totals.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in TOTALS_COLUMNS]).alias("line"))


def read_totals_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse totals text written by the totals job back into typed columns."""
    return parse_delimited(spark.read.text(path), TOTALS_FIELDS, sep="\t", on_error="fail")


def rank_phones(totals: DataFrame) -> DataFrame:
    """Totals with ``position``: 1..N by up_flow descending, then phone ascending."""
    return global_position(totals, ranking_order()).select("position", *TOTALS_COLUMNS)


def with_prefix_route(df: DataFrame) -> DataFrame:
    return df.withColumn("route", route_by_prefix("phone"))


def sum_counters(key, pdf):
    """The user reduce function of the custom-reduce job: four 64-bit sums per phone."""
    import pandas as pd

    return pd.DataFrame({c: [pdf[c].astype("int64").sum()] for c in TRAFFIC_COUNTERS})


# ----------------------------------------------------------------- jobs

def totals_from_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per-phone totals read straight from traffic log text files (a splittable scan)."""
    return traffic_totals(text_scan(spark, paths))


def flow_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid traffic lines, typed by position, one row per line position."""
    return valid_traffic(table(spark, tables_dir, "flow_lines"))


def flow_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals; bad lines are set aside and the totals written as text.

    Writes ``bad_lines`` (Parquet, with file and line number), ``totals``
    (Parquet) and ``totals_text`` (tab-separated, phone first) into a new run
    folder; every write fails if its target exists.
    """
    lines = table(spark, tables_dir, "flow_lines")
    run = run_folder(spark, "flow_totals_job")
    traffic_quarantine(lines).write.parquet(f"{run}/bad_lines")
    totals = save_and_reload(traffic_totals(lines), f"{run}/totals")
    write_text(totals, TOTALS_COLUMNS, f"{run}/totals_text")
    return totals


def flow_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones ranked by total upstream traffic, written as sorted tab-separated text."""
    ranked = rank_phones(traffic_totals(table(spark, tables_dir, "flow_lines")))
    write_text(ranked, TOTALS_COLUMNS, f"{run_folder(spark, 'flow_ranking_job')}/ranking_text")
    return ranked


def flow_prefix_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals split into one folder per phone-prefix route, sorted by phone."""
    routed = cut_lineage(with_prefix_route(traffic_totals(table(spark, tables_dir, "flow_lines"))))
    write_routed(
        sort_within_route(routed, "route", ["phone"]),
        "route",
        f"{run_folder(spark, 'flow_prefix_split_job')}/routes",
        text_cols=TOTALS_COLUMNS,
    )
    return routed.select("route", *TOTALS_COLUMNS)


def flow_prefix_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone seen in valid traffic with its prefix route."""
    phones = valid_traffic(table(spark, tables_dir, "flow_lines"), keep=()).select("phone").distinct()
    return with_prefix_route(phones)


def flow_bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad traffic lines with reasons, written to a quarantine folder with a count per reason."""
    run = run_folder(spark, "flow_bad_line_quarantine")
    bad = save_and_reload(traffic_quarantine(table(spark, tables_dir, "flow_lines")), f"{run}/quarantine")
    bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")).write.json(f"{run}/reason_counts")
    return bad


def flow_totals_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals rendered as the five-field text that the ranking job reads back."""
    lines = cut_lineage(totals_text(traffic_totals(table(spark, tables_dir, "flow_lines"))))
    lines.write.text(f"{run_folder(spark, 'flow_totals_text_sink')}/totals_text")
    return lines


def flow_top_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten phones with the most upstream traffic, positions 1..10."""
    return top_k(traffic_totals(table(spark, tables_dir, "flow_lines")), ranking_order(), 10).select(
        "position", *TOTALS_COLUMNS
    )


def flow_subscriber_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals with the subscriber's plan and city (inner join on phone)."""
    totals = traffic_totals(table(spark, tables_dir, "flow_lines"))
    subs = table(spark, tables_dir, "subscribers").select("phone", "plan", "city")
    return totals.join(subs, "phone", "inner").select("phone", "plan", "city", *TRAFFIC_COUNTERS)


def flow_unknown_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones with traffic but no subscriber entry, with line count and upstream total."""
    per_phone = (
        valid_traffic(table(spark, tables_dir, "flow_lines"), keep=())
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("up_flow").cast("bigint")).alias("up_flow"))
    )
    subs = table(spark, tables_dir, "subscribers").select("phone")
    return per_phone.join(subs, "phone", "left_anti")


def flow_plan_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic totals per subscriber plan; unknown phones and NULL plans form the NULL group."""
    totals = traffic_totals(table(spark, tables_dir, "flow_lines"))
    plans = table(spark, tables_dir, "subscribers").select("phone", "plan")
    return (
        totals.join(plans, "phone", "left")
        .groupBy("plan")
        .agg(F.count(F.lit(1)).alias("phones"), *[F.sum(c).alias(c) for c in TRAFFIC_COUNTERS])
    )


def flow_totals_custom_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals through a user reduce function, combined per batch before the shuffle."""
    valid = valid_traffic(table(spark, tables_dir, "flow_lines"), keep=()).select(
        "phone", *[F.col(c).cast("bigint").alias(c) for c in TRAFFIC_COUNTERS]
    )
    schema = ", ".join(f"{c} bigint" for c in TRAFFIC_COUNTERS)
    return grouped_reduce(valid, ["phone"], sum_counters, schema, lambda rows: rows.groupby("phone", as_index=False).sum())


def flow_distinct_phones_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones in valid traffic (about 1% standard error)."""
    valid = valid_traffic(table(spark, tables_dir, "flow_lines"), keep=())
    return valid.agg(F.approx_count_distinct("phone", rsd=0.01).cast("double").alias("approx_phones"))


# Quantiles reported for per-phone upstream totals.
UP_FLOW_QUANTILES = (0.5, 0.9, 0.99)


def flow_up_flow_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-phone upstream totals (rank error about 1/10000 of N)."""
    totals = traffic_totals(table(spark, tables_dir, "flow_lines"))
    qs = F.array(*[F.lit(q) for q in UP_FLOW_QUANTILES])
    est = totals.agg(F.percentile_approx("up_flow", qs, 10000).alias("v"))
    return est.select(F.posexplode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))).select(
        F.col("col.q").alias("q"), F.col("col.value").cast("bigint").alias("value")
    )


# ----------------------------------------------------------------- stored totals

def _committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders whose applied-file list was written, the last step of a merge."""
    return [v for v in child_dirs(spark, root) if v.startswith("v") and exists(spark, f"{root}/{v}/applied/_SUCCESS")]


def upsert_traffic_totals(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    """Merge a batch of traffic lines into the stored per-phone totals under ``root``.

    Phones in both get the batch sums added, new phones are inserted, others
    stay. Every version folder holds the full totals and the list of files
    applied so far; lines of files already applied are skipped, so running the
    same batch again adds nothing. A version counts only once its file list is
    written, so a merge that stops half way leaves the previous version
    current. A batch whose files were all applied writes nothing. Returns the
    totals as they now stand.
    """
    versions = _committed_versions(spark, root)
    schema_totals = "phone STRING, " + ", ".join(f"{c} BIGINT" for c in TRAFFIC_COUNTERS)
    if versions:
        current = spark.read.parquet(f"{root}/{versions[-1]}/totals")
        applied = spark.read.parquet(f"{root}/{versions[-1]}/applied")
    else:
        current = spark.createDataFrame([], schema_totals)
        applied = spark.createDataFrame([], "file STRING")
    fresh = batch_lines.join(applied, "file", "left_anti")
    if versions and fresh.select("file").isEmpty():
        return current  # every file of the batch was applied before: nothing to add
    added = traffic_totals(fresh)
    merged = current.join(added, "phone", "full_outer").select(
        "phone", *[(F.coalesce(current[c], F.lit(0)) + F.coalesce(added[c], F.lit(0))).alias(c) for c in TRAFFIC_COUNTERS]
    )
    # Numbered after every version folder, committed or not, so a merge that
    # stopped half way is never written over.
    numbers = [int(v[1:]) for v in child_dirs(spark, root) if v.startswith("v") and v[1:].isdigit()]
    nxt = f"{root}/v{max(numbers, default=0) + 1:06d}"
    merged.write.parquet(f"{nxt}/totals")
    applied.unionByName(fresh.select("file").distinct()).distinct().write.parquet(f"{nxt}/applied")
    return spark.read.parquet(f"{nxt}/totals")


# ----------------------------------------------------------------- late lines

def line_millis(value):
    """Field 0 of a traffic line as epoch milliseconds: ASCII digits, trailing spaces allowed; else NULL."""
    digits = F.regexp_replace(F.split_part(value, F.lit("\t"), F.lit(1)), " +\\z", "")
    return F.when(digits.rlike("^[0-9]{1,18}\\z"), digits.cast("bigint"))


def line_timestamps(lines: DataFrame) -> DataFrame:
    """``[file, line_no, ts_millis]`` for lines with a readable timestamp."""
    stamped = lines.select("file", "line_no", line_millis(F.col("value")).alias("ts_millis"))
    return stamped.where(F.col("ts_millis").isNotNull())


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines stamped earlier than some earlier line of their file: ``[file, line_no, ts_millis, behind_ms]``.

    The running maximum goes by chunks of line numbers, so many tasks share a very long file.
    """
    stamped = with_order_chunks(line_timestamps(lines), "line_no")
    prior = max_before_within(stamped, ["file"], "line_no", "ts_millis", "_prior")
    return prior.where(F.col("ts_millis") < F.col("_prior")).select(
        "file", "line_no", "ts_millis", (F.col("_prior") - F.col("ts_millis")).alias("behind_ms")
    )


def flow_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic lines delivered late: older than the newest earlier line of the same file, by how much."""
    return late_lines(table(spark, tables_dir, "flow_lines"))


def flow_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone and UTC day: valid lines and their four 64-bit sums.

    The day comes from field 0 (epoch milliseconds) by integer arithmetic, so
    it does not depend on the session time zone; valid lines whose timestamp
    cannot be read form the NULL day, so the days of a phone add up to its
    totals.
    """
    lines = table(spark, tables_dir, "flow_lines")
    valid = valid_traffic(lines, keep=("value",))
    day = F.date_from_unix_date(F.floor(line_millis(F.col("value")) / F.lit(86_400_000)).try_cast("int"))
    return valid.withColumn("day", day).groupBy("phone", "day").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(F.col(c).cast("bigint")).alias(c) for c in TRAFFIC_COUNTERS]
    )


# ----------------------------------------------------------------- sessions, hosts, redeliveries

# Silence that ends a session: half an hour, in milliseconds.
SESSION_GAP_MS = 1_800_000


def phone_sessions(lines: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each phone's traffic between silences of at least ``gap_ms``: ``[phone, start_ms, end_ms, lines, up_flow, down_flow]``.

    Lines of a phone within one slot of ``gap_ms`` always share a session, so
    they are summed first; only one row per phone and slot is put in order,
    however many lines a phone has. Lines without a readable time are left out.
    """
    digits = F.regexp_replace(F.split_part("value", F.lit("\t"), F.lit(1)), " +\\z", "")
    ms = F.when(digits.rlike("^[0-9]+\\z"), digits.try_cast("bigint"))
    timed = valid_traffic(lines, keep=("value",)).withColumn("_ms", ms).where(F.col("_ms").isNotNull())
    slots = timed.groupBy("phone", F.expr(f"_ms div {int(gap_ms)}").alias("_slot")).agg(
        F.min("_ms").alias("start_ms"),
        F.max("_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in ("up_flow", "down_flow")],
    )
    in_order = Window.partitionBy("phone").orderBy("_slot")
    starts = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(in_order) >= gap_ms, F.lit(True))
    numbered = slots.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy("phone", "_session").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        *[F.sum(c).alias(c) for c in ("lines", "up_flow", "down_flow")],
    ).drop("_session")


def flow_phone_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of every phone, cut at half an hour of silence, with their traffic."""
    return phone_sessions(table(spark, tables_dir, "flow_lines"))


def flow_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated deliveries of equal lines add to each phone's totals; phones without any are absent.

    Equal lines are counted per task before they are shuffled, and each
    repeated line is parsed once.
    """
    copies = table(spark, tables_dir, "flow_lines").groupBy("value").agg((F.count(F.lit(1)) - 1).alias("_extra"))
    repeated = valid_traffic(copies.where(F.col("_extra") > 0), keep=("_extra",))
    return repeated.groupBy("phone").agg(
        F.sum("_extra").alias("extra_lines"), *[F.sum(F.col(c) * F.col("_extra")).alias(f"extra_{c}") for c in TRAFFIC_COUNTERS]
    )


def flow_host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct phones, traffic and failed requests (status 4xx or 5xx) of every host.

    Lines are summed per host and phone first, so phones are counted exactly
    and a host that most phones visit is no hot key.
    """
    valid = valid_traffic(table(spark, tables_dir, "flow_lines"), keep=("value",))
    host, status = (F.split_part("value", F.lit("\t"), F.lit(n)) for n in (5, 11))
    per_phone = valid.groupBy(host.alias("host"), "phone").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in ("up_flow", "down_flow")],
        F.count_if(status.rlike("^[45][0-9]{2}\\z")).alias("failed"),
    )
    return per_phone.groupBy("host").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("phones"),
        *[F.sum(c).alias(c) for c in ("up_flow", "down_flow", "failed")],
    )


def valid_phone(line: Column) -> Column:
    """The phone of a traffic line that the totals jobs can parse, else NULL."""
    fields = F.split(line, "\t", -1)
    return F.when(line_problem(line, fields, TRAFFIC_FIELDS).isNull(), F.get(fields, F.lit(1)))


def traffic_file_index(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """``[phone, file, offset, length]`` for every valid line of the text files in ``folder``, written to ``path``.

    Reading ``length`` bytes at ``offset`` gives the line, so one phone's lines
    can be fetched from files of any size. The job fails if ``path`` exists.
    """
    lines = text_scan_offsets(spark, folder, {"phone": valid_phone}).where(F.col("phone").isNotNull())
    return save_and_reload(lines.select("phone", F.col("path").alias("file"), "offset", "length"), path)


# Traffic that a phone may use at once, and the milliseconds in which one unit of it comes back.
ALLOWANCE, REFILL_MS = 300, 60_000


def replay_allowance(key: tuple, lines: Iterator[tuple]) -> Iterable[tuple]:
    """What a refilling allowance accepts and refuses of one phone's ``(phone, millis, amount, ...)`` rows, in time order."""
    full = ALLOWANCE * REFILL_MS
    left, last = full, None
    counts, amounts = [0, 0], [0, 0]
    for _, millis, amount, *_ in lines:
        left = min(full, left + (millis - last if last is not None else 0))
        last = millis
        refused = amount * REFILL_MS > left
        if not refused:
            left -= amount * REFILL_MS
        counts[refused] += 1
        amounts[refused] += amount
    yield (*key, *counts, *amounts)


def flow_limit_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each phone's traffic an allowance of 300 that refills by one a minute would have refused."""
    lines = table(spark, tables_dir, "flow_lines")
    stamp = F.regexp_replace(F.split_part("value", F.lit("\t"), F.lit(1)), " +\\z", "")
    millis = F.when(stamp.rlike("^[0-9]+\\z"), stamp.try_cast("bigint"))
    stamped = lines.withColumn("millis", millis).where(F.col("millis").isNotNull())
    traffic = valid_traffic(stamped, keep=("file", "line_no", "millis"))
    amount = F.greatest(F.col("up_flow").cast("bigint") + F.col("down_flow"), F.lit(0))
    schema = "phone string, accepted bigint, refused bigint, accepted_amount bigint, refused_amount bigint"
    placed = traffic.select("phone", "millis", amount.alias("amount"), "file", "line_no")
    return ordered_reduce(placed, ["phone"], ["millis", "file", "line_no"], replay_allowance, schema)
