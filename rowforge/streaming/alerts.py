"""One alert per phone, raised at the traffic line that takes its running total above a limit.

Traffic files arrive in path order, in any number of micro-batches. Each batch
continues the totals that the batches before it left, so the alerts don't
depend on how the files were cut into batches, or on stops between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from rowforge.plans.traffic import valid_traffic
from rowforge.streaming.tables import earlier_batches, newest_rows, read_lines, start_batches, write_batch

ALERTS = StructType().add("phone", StringType()).add("file", StringType()).add("line_no", LongType()).add("total", LongType())
TOTALS = StructType().add("phone", StringType()).add("total", LongType())
#: Lines of one file and phone whose running sum is made by one task.
BLOCK_LINES = 1_000_000


def running_totals(traffic: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``traffic`` (phone, file, line_no, used) with ``total``: the phone's sum of ``used`` up to each line.

    Lines are in order of file and place. A phone's sum is made per file and
    block of lines, and a table with one row for each of these says what
    came before, so a phone with a third of all lines is spread over many tasks.
    """
    part = ["phone", "file", "_block"]
    blocks = traffic.withColumn("_block", F.floor(F.col("line_no") / block_lines))
    sums = blocks.groupBy(*part).agg(F.sum("used").alias("_sum"))
    earlier = Window.partitionBy("phone").orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    so_far = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = blocks.withColumn("_run", F.sum("used").over(so_far)).join(carried, part)
    return summed.select(*traffic.columns, (F.col("_carry") + F.col("_run")).alias("total"))


def alerts_writer(alerts_path: str, totals_path: str, limit: int):
    """What :func:`usage_alerts_stream` does with each micro-batch of lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alerted = earlier_batches(spark, alerts_path, ALERTS, batch_id).select("phone")
        before = newest_rows(earlier_batches(spark, totals_path, TOTALS, batch_id), ["phone"])
        used = (F.col("up_flow").cast("bigint") + F.col("down_flow")).alias("used")
        traffic = valid_traffic(batch, keep=("file", "line_no")).select("phone", "file", "line_no", used)
        watched = running_totals(traffic.join(alerted, "phone", "left_anti"))
        watched = watched.join(before.withColumnRenamed("total", "_before"), "phone", "left")
        watched = watched.withColumn("total", F.col("total") + F.coalesce("_before", F.lit(0))).persist()
        above = watched.where(F.col("total") > limit).groupBy("phone").agg(F.min(F.struct("file", "line_no", "total")).alias("_first"))
        write_batch(above.select("phone", "_first.*"), alerts_path, batch_id)
        last = watched.groupBy("phone").agg((F.sum("used") + F.coalesce(F.first("_before"), F.lit(0))).alias("total"))
        write_batch(last, totals_path, batch_id)
        watched.unpersist()

    return write


def usage_alerts_stream(
    spark: SparkSession,
    source: str,
    alerts_path: str,
    totals_path: str,
    checkpoint: str,
    limit: int = 10_000,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append an alert (phone, file, line_no, total) for each phone whose upstream and downstream traffic passes ``limit``.

    Running totals are kept at ``totals_path`` for phones without an alert.
    A batch that runs again after a stop replaces its own rows, so no alert
    is lost or doubled.
    """
    lines = read_lines(spark, source, fmt, max_files_per_trigger)
    return start_batches(lines, alerts_writer(alerts_path, totals_path, limit), checkpoint, available_now, processing_time)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(alerts_path).select(*ALERTS.names)
