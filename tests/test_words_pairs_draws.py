from conftest import lines_df
from rowforge.operators.aggregate import distinct_lines, word_count
from rowforge.plans.draws import routed_draws, threshold_split
from rowforge.plans.pairs import composite_sort, valid_pairs

WORDS = ["hello,world,hadoop", "hive,sqoop,flume,hello", "kitty,tom,jerry,world", "hadoop"]


def test_word_count_sample(spark):
    counts = {r["word"]: r["n"] for r in word_count(lines_df(spark, WORDS)).collect()}
    assert sum(counts.values()) == 12 and len(counts) == 9
    assert counts["hadoop"] == counts["hello"] == counts["world"] == 2


def test_word_count_edge_lines_and_tabs(spark):
    lines = lines_df(spark, ["", ",,", "a,A, a", "a\tb,c", "\u00e9,e\u0301"])
    counts = {r["word"]: r["n"] for r in word_count(lines).collect()}
    assert counts == {"": 1, "a": 1, "A": 1, " a": 1, "a\tb": 1, "c": 1, "\u00e9": 1, "e\u0301": 1}
    tab = {r["word"]: r["n"] for r in word_count(lines_df(spark, ["a\tb\t\t", "\t\t", "x,y"]), sep="\t").collect()}
    assert tab == {"a": 1, "b": 1, "x,y": 1}


def test_composite_sort_fixture(spark):
    pairs = ["a\t1", "a\t9", "b\t3", "a\t7", "b\t8", "b\t10", "a\t5", "a\t5", "B\t4", "z\t-2147483648", "z\t2147483647"]
    got = [tuple(r) for r in composite_sort(valid_pairs(lines_df(spark, pairs))).collect()]
    assert got == [
        (1, "B", 4), (2, "a", 1), (3, "a", 5), (4, "a", 7), (5, "a", 9), (6, "b", 3), (7, "b", 8), (8, "b", 10),
        (9, "z", -2147483648), (10, "z", 2147483647),
    ]


def draw(v):
    return f"D1\t2020-01-01\t1,2\t3\t100\t{v}\t1.5"


def test_draw_routes_and_split_counters(spark, scratch):
    lines = lines_df(spark, [draw(14), draw(15), draw(16), draw(16), draw(""), "short", draw("+20")])
    routes = {r["value"].split("\t")[5]: r["route"] for r in routed_draws(lines).collect()}
    assert routes == {"14": 0, "15": 0, "16": 1, "+20": 1}
    split, counters = threshold_split(spark, lines, scratch)
    assert sorted((r["route"], r["value"].split("\t")[5]) for r in split.collect()) == [(0, "14"), (0, "15"), (1, "+20"), (1, "16")]
    assert tuple(counters.first()) == (7, 4)
    folders = sorted(r["route"] for r in spark.read.text(scratch + "/routes").select("route").distinct().collect())
    assert folders == [0, 1]
    assert distinct_lines(lines).count() == 6
