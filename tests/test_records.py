import pytest
from pyspark.errors import PySparkException

from conftest import lines_df
from rowforge.operators.records import (
    DRAW_FIELDS,
    PAIR_FIELDS,
    TRAFFIC_FIELDS,
    bad_lines,
    parse_delimited,
    tokenize,
)

# A made-up traffic line in the 11-field layout; counters 19, 128, 1177, 16852.
SAMPLE = "1577837467921 \t13700000001\t00-11-22-33-44-55:AP\t10.0.0.1\thost.example.test\t游戏\t19\t128\t1177\t16852\t200"


def test_parse_picks_and_types_fields(spark):
    row = parse_delimited(lines_df(spark, [SAMPLE]), TRAFFIC_FIELDS, on_error="drop").first()
    assert tuple(row) == ("13700000001", 19, 128, 1177, 16852)


def test_bad_line_reasons(spark):
    base = SAMPLE.split("\t")
    def line(**repl):
        f = list(base)
        for k, v in repl.items():
            f[int(k[1:])] = v
        return "\t".join(f)
    values = [
        SAMPLE,
        "",
        "\t\t\t",
        "\t".join(base[:9]),
        "\t".join(base[:10]),  # ten fields, no status: valid
        "\t".join(base[:9]) + "\t\t\t",  # field 9 empty and dropped as trailing: short
        line(f6=" 19"),
        line(f7="１２８"),
        line(f8="1e3"),
        line(f9="4294967296"),
        line(f6="+19"),
        SAMPLE + "\t\t",
    ]
    got = {r["line_no"]: r["reason"] for r in bad_lines(lines_df(spark, values), TRAFFIC_FIELDS).collect()}
    assert got == {1: "short", 2: "short", 3: "short", 5: "short", 6: "not_integer", 7: "not_integer", 8: "not_integer", 9: "overflow"}
    valid = parse_delimited(lines_df(spark, values), TRAFFIC_FIELDS, keep=("line_no",), on_error="drop")
    assert sorted(r["line_no"] for r in valid.collect()) == [0, 4, 10, 11]


def test_fail_mode_raises_on_bad_line(spark):
    df = parse_delimited(lines_df(spark, [SAMPLE, "short\tline"]), TRAFFIC_FIELDS, on_error="fail")
    with pytest.raises(PySparkException):
        df.collect()


def test_pairs_and_draws(spark):
    pairs = parse_delimited(lines_df(spark, ["a\t1", "a\t\t1", "b", "c\t+5\textra", "d\t2147483648"]), PAIR_FIELDS, keep=("line_no",), on_error="flag")
    got = {r["line_no"]: (r["word"] if r["reason"] is None else None, r["reason"]) for r in pairs.collect()}
    assert got == {0: ("a", None), 1: (None, "not_integer"), 2: (None, "short"), 3: ("c", None), 4: (None, "overflow")}
    draws = parse_delimited(lines_df(spark, ["a\tb\tc\td\te\t16\tx", "a\tb\tc\td\te\t", "a\tb\tc\td\te\t-3"]), DRAW_FIELDS, keep=("line_no",), on_error="drop")
    assert sorted(tuple(r) for r in draws.collect()) == [(0, 16), (2, -3)]


def test_tokenize_keeps_positions_and_empty_tokens(spark):
    toks = tokenize(lines_df(spark, ["hello,world,hadoop", "", ",,", "a,,b,,"]))
    got = sorted((r["line_no"], r["pos"], r["word"]) for r in toks.collect())
    assert got == [(0, 0, "hello"), (0, 1, "world"), (0, 2, "hadoop"), (1, 0, ""), (3, 0, "a"), (3, 1, ""), (3, 2, "b")]


def test_parse_splits_each_line_once(spark):
    plan = parse_delimited(lines_df(spark, [SAMPLE]), TRAFFIC_FIELDS, on_error="drop")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
