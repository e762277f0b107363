from rowforge.functions.text import (
    decimal_or_null,
    int_or_null,
    integer_problem,
    last_component,
    parent_path,
    path_prefixes,
    split_fields,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_split_matches_java_string_split(spark):
    cases = {"": [""], ",,": [], "a,,b,,": ["a", "", "b"], ",a": ["", "a"], "a, b": ["a", " b"], "hadoop": ["hadoop"]}
    for line, tokens in cases.items():
        assert one(spark, split_fields("v", ","), line) == tokens, line


def test_split_separator_is_literal(spark):
    assert one(spark, split_fields("v", "|"), "a|b||") == ["a", "b"]
    assert one(spark, split_fields("v", "."), "1.2.") == ["1", "2"]


def test_integers_are_strict(spark):
    assert one(spark, int_or_null("v"), "+19") == 19
    assert one(spark, int_or_null("v"), "-2147483648") == -2147483648
    for bad in (" 19", "19 ", "１９", "1e3", "NaN", "-", "", "1.0"):
        assert one(spark, int_or_null("v"), bad) is None, bad
        assert one(spark, integer_problem("v"), bad) == "not_integer", bad
    assert one(spark, integer_problem("v"), "2147483648") == "overflow"
    assert one(spark, integer_problem("v"), "7") is None


def test_decimal_text(spark):
    assert one(spark, decimal_or_null("v"), "308.1") == 308.1
    assert one(spark, decimal_or_null("v"), "-25") == -25.0
    for bad in ("N/A", "", " 1", "1,000", "1."):
        assert one(spark, decimal_or_null("v"), bad) is None, bad


def test_paths(spark):
    assert one(spark, parent_path("v"), "/a/b") == "/a"
    assert one(spark, parent_path("v"), "/a") == "/"
    assert one(spark, last_component("v"), "/a/b.txt") == "b.txt"
    assert one(spark, path_prefixes("v"), "/a/b/c") == ["", "/a", "/a/b"]
    assert one(spark, path_prefixes("v"), "/a") == [""]
