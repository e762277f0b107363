from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import lines_df
from rowforge.functions.text import split_fields
from rowforge.operators.aggregate import word_count
from rowforge.operators.records import tokenize
from rowforge.operators.routing import route_by_prefix, route_by_threshold


def java_split(text: str, sep: str) -> list[str]:
    """Python model of Java's String.split with a literal separator and limit 0."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=[",", "a", "B", " ", "\t", "é"], max_size=12), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None)
@given(lines)
def test_split_and_counts_follow_the_model(spark, values):
    df = lines_df(spark, values)
    got = [r["f"] for r in df.orderBy("line_no").select(split_fields("value", ",").alias("f")).collect()]
    assert got == [java_split(v, ",") for v in values]
    counts = {r["word"]: r["n"] for r in word_count(df).collect()}
    assert sum(counts.values()) == sum(len(java_split(v, ",")) for v in values) == tokenize(df).count()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.integers(-100, 100), st.text(alphabet="1357", max_size=5)), min_size=1, max_size=30))
def test_routes_are_disjoint_and_complete(spark, values):
    nums = spark.createDataFrame([(v,) for v in values if isinstance(v, int)] or [(0,)], "v int")
    routed = nums.select(route_by_threshold("v").alias("r")).collect()
    assert all(r["r"] in (0, 1) for r in routed)
    phones = spark.createDataFrame([(v,) for v in values if isinstance(v, str)] or [("",)], "p string")
    got = phones.select("p", route_by_prefix("p").alias("r")).collect()
    for row in got:
        want = 0 if row["p"].startswith("135") else 1 if row["p"].startswith("136") else 2 if row["p"].startswith("137") else 3
        assert row["r"] == want
