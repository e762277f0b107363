import pandas as pd
from pyspark.sql import functions as F

from rowforge.operators.aggregate import sum_per_key
from rowforge.operators.custom import flat_map_rows, grouped_reduce


def test_combined_reduce_of_a_hot_key_equals_the_sum(spark):
    def total(key, pdf):
        return pd.DataFrame({"a": [pdf["a"].sum()], "b": [pdf["b"].sum()]})

    df = spark.range(0, 20000, numPartitions=6).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id").alias("a"),
        (F.col("id") % 3).alias("b"),
    )
    got = grouped_reduce(df, ["key"], total, "a bigint, b bigint", lambda pdf: pdf.groupby("key", as_index=False).sum())
    assert sorted(got.collect()) == sorted(sum_per_key(df, "key", ["a", "b"]).collect())


def test_a_row_count_is_right_for_small_and_large_groups(spark):
    df = spark.range(0, 10010, numPartitions=3).select((F.col("id") < 10).alias("small"), "id")
    got = grouped_reduce(df, ["small"], lambda key, pdf: pd.DataFrame({"n": [len(pdf)]}), "n bigint")
    assert sorted(tuple(r) for r in got.collect()) == [(False, 10000), (True, 10)]


def test_mapped_rows_keep_64_bit_integers_beside_nulls(spark):
    df = spark.createDataFrame([(2**60 + 1,), (None,)], "n bigint")
    got = [r["m"] for r in flat_map_rows(df, lambda row: [(row["n"],)], "m bigint").collect()]
    assert sorted(got, key=str) == [2**60 + 1, None]


def test_reduce_sees_whole_groups(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5)], "key string, a bigint")

    def spread(key, pdf):
        return pd.DataFrame({"n": [len(pdf)], "top": [int(pdf["a"].max())]})

    got = sorted(tuple(r) for r in grouped_reduce(df, ["key"], spread, "n bigint, top bigint").collect())
    assert got == [("x", 2, 2), ("y", 1, 5)]


def test_reduce_is_one_call_per_key(spark):
    def total(key, pdf):
        return pd.DataFrame({"a": [pdf["a"].sum()]})

    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5), ("z", 0)], "key string, a bigint")
    got = sorted(tuple(r) for r in grouped_reduce(df, ["key"], total, "a bigint").collect())
    assert got == [("x", 3), ("y", 5), ("z", 0)]


def test_ordered_reduce_reads_large_groups_row_by_row(spark):
    from rowforge.operators.custom import ordered_reduce

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        rows = spark.range(20_000).selectExpr("nullif(id % 3, 2) AS k", "20000 - id AS n")

        def first_and_steps(key, group):
            values = [n for _, n in group] if key[0] == 0 else [next(group)[1]]  # needn't read to the end
            yield (*key, values[0], len(values), values == sorted(values))

        got = ordered_reduce(rows, ["k"], ["n"], first_and_steps, "k bigint, low bigint, n bigint, ordered boolean").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in got} == {(0, 2, 6667, True), (1, 1, 1, True), (None, 3, 1, True)}
