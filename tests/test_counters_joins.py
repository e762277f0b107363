from conftest import lines_df
from rowforge.operators.aggregate import count_key_groups, count_records
from rowforge.operators.joins import keys_exist, near_texts, reduce_side_join


def test_record_counter_counts_every_line_once(spark):
    lines = lines_df(spark, ["a", "b", "a", "", "a"])
    counted, obs = count_records(lines)
    counted.select("value").distinct().collect()
    assert obs.get["input_records"] == 5


def test_key_group_counter_counts_groups_not_records(spark):
    lines = lines_df(spark, ["a", "b", "a", "", "a"])
    groups, obs = count_key_groups(lines, ["value"])
    assert sorted(r["value"] for r in groups.collect()) == ["", "a", "b"]
    assert obs.get["key_groups"] == 3


def test_shuffle_join_is_a_sort_merge_join_with_sql_semantics(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (None, "n")], "k int, a string")
    right = spark.createDataFrame([(2, "r2"), (3, "r3"), (None, "rn")], "k int, b string")
    joined = reduce_side_join(left, right, "k", shuffle=True)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in joined.collect()) == [(2, "y", "r2"), (2, "z", "r2")]
    outer = sorted(tuple(r) for r in reduce_side_join(left, right, "k", how="left").collect() if r["k"] is not None)
    assert outer == [(1, "x", None), (2, "y", "r2"), (2, "z", "r2")]
    found = {r["k"]: r["found"] for r in keys_exist(left, right, "k").collect()}
    assert found == {1: False, 2: True, None: False}


def test_near_texts_are_those_within_one_edit(spark):
    texts = ["", "a", "ab", "abc", "acb", "abcd", "xbc", "aab", "ab", "\u00e9b", "b"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {tuple(r) for r in near_texts(frame, frame).collect()}

    def edits(a, b):
        if a == b:
            return 0
        long, short = (a, b) if len(a) >= len(b) else (b, a)
        cuts = {long[:i] + long[i + 1 :] for i in range(len(long))}
        same_size = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return 1 if same_size or short in cuts and len(long) == len(short) + 1 else None

    assert got == {(a, b, edits(a, b)) for a in texts for b in texts if edits(a, b) is not None}
