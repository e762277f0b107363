import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowforge.operators import changelog as cl
from rowforge.operators.sequence import (
    max_before,
    max_before_within,
    number_within,
    previous_values,
    sum_before_within,
    with_order_chunks,
)

LOG_DDL = "seq bigint, ts timestamp, op string, path string, data string"
T0 = dt.datetime(2020, 1, 1)


def log(spark, rows):
    return spark.createDataFrame([(s, T0 + dt.timedelta(minutes=m), op, p, d) for s, m, op, p, d in rows], LOG_DDL)


# seq, minutes, op, path, data
FIXTURE = [
    (1, 1, "put", "/a", "x"),
    (2, 2, "put", "/a", "x"),
    (3, 3, "put", "/a/b", "y"),
    (4, 4, "delete", "/a/b", None),
    (5, 5, "delete", "/a/b", None),
    (6, 6, "put", "/a/b", "z"),
    (7, 7, "put", "/ab", "w"),
    (3, 3, "put", "/a/b", "y"),  # a redelivered copy
]


def test_labelled_changes(spark):
    got = sorted((r["seq"], r["change"], r["parent"]) for r in cl.labelled_changes(log(spark, FIXTURE)).collect())
    assert got == [(1, "created", "/"), (2, "changed", "/"), (3, "created", "/a"), (4, "deleted", "/a"), (6, "created", "/a"), (7, "created", "/")]


def test_snapshot_versions_and_times(spark):
    snap = {r["path"]: r for r in cl.tree_snapshot(log(spark, FIXTURE)).collect()}
    assert set(snap) == {"/a", "/a/b", "/ab"}
    assert (snap["/a"]["data_version"], snap["/a"]["created_seq"], snap["/a"]["modified_seq"]) == (1, 1, 2)
    assert (snap["/a/b"]["data_version"], snap["/a/b"]["created_seq"], snap["/a/b"]["data"]) == (0, 6, "z")
    assert snap["/a"]["ctime"] == T0 + dt.timedelta(minutes=1) and snap["/a"]["mtime"] == T0 + dt.timedelta(minutes=2)


def test_deletes_children_and_sizes(spark):
    snap = cl.tree_snapshot(log(spark, FIXTURE))
    roots = spark.createDataFrame([("/a",)], "path string")
    assert [r["path"] for r in cl.subtree_delete(snap, roots).collect()] == ["/ab"]
    assert sorted(r["path"] for r in cl.plain_delete(snap, roots).collect()) == ["/a", "/a/b", "/ab"]
    leaf = spark.createDataFrame([("/a/b",), ("/a/",)], "path string")
    assert sorted(r["path"] for r in cl.plain_delete(snap, leaf).collect()) == ["/a", "/ab"]
    sizes = {r["path"]: (r["children"], r["descendants"]) for r in cl.subtree_sizes(snap).collect()}
    assert sizes == {"/a": (1, 1), "/a/b": (0, 0), "/ab": (0, 0)}
    kids = sorted(tuple(r) for r in cl.children(snap).collect())
    assert kids == [("/", "a"), ("/", "ab"), ("/a", "b")]
    data = {r["path"]: (r["nodes"], r["data_bytes"]) for r in cl.subtree_data_bytes(snap).collect()}
    assert data == {"/a": (2, 2), "/a/b": (1, 1), "/ab": (1, 1)}


def test_sequence_names_and_child_versions(spark):
    changes = cl.labelled_changes(log(spark, FIXTURE))
    names = sorted(tuple(r) for r in cl.sequence_names(changes).collect())
    assert names == [(1, "/a", "/a0000000000"), (3, "/a/b", "/a/b0000000000"), (6, "/a/b", "/a/b0000000001"), (7, "/ab", "/ab0000000001")]
    versions = {r["parent"]: r["child_version"] for r in cl.child_versions(changes).collect()}
    assert versions == {"/": 2, "/a": 3}


def test_late_changes(spark):
    rows = [(1, 10, "put", "/x", "a"), (2, 5, "put", "/y", "b"), (3, 20, "put", "/x", "c"), (4, 15, "put", "/z", None), (4, 15, "put", "/z", None)]
    late = sorted((r["seq"], r["behind_us"]) for r in cl.late_changes(log(spark, rows)).collect())
    assert late == [(2, 5 * 60 * 1_000_000), (4, 5 * 60 * 1_000_000)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "hot", "hot", "hot"]), st.sampled_from(["put", "delete"])), min_size=1, max_size=60))
def test_chunked_helpers_equal_plain_windows(spark, rows):
    df = spark.createDataFrame([(i * 3 + 1, k, op, i % 7) for i, (k, op) in enumerate(rows)], "seq bigint, k string, op string, v bigint")
    chunked = with_order_chunks(df, "seq", n_chunks=5)
    w = Window.partitionBy("k").orderBy("seq")
    want_prev = {r["seq"]: r["p"] for r in df.select("seq", F.lag("op").over(w).alias("p")).collect()}
    got_prev = {r["seq"]: r["prev_op"] for r in previous_values(chunked, ["k"], "seq", ["op"]).collect()}
    assert got_prev == want_prev
    want_n = {r["seq"]: r["n"] for r in df.select("seq", (F.row_number().over(w) - 1).alias("n")).collect()}
    assert {r["seq"]: r["n"] for r in number_within(chunked, ["k"], "seq").collect()} == want_n
    kw = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want_kmax = {r["seq"]: r["m"] for r in df.select("seq", F.max("v").over(kw).alias("m")).collect()}
    assert {r["seq"]: r["prior"] for r in max_before_within(chunked, ["k"], "seq", "v").collect()} == want_kmax
    g = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want_max = {r["seq"]: r["m"] for r in df.select("seq", F.max("v").over(g).alias("m")).collect()}
    assert {r["seq"]: r["prior"] for r in max_before(chunked, "seq", "v").collect()} == want_max


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["/d", "/d", "/d", "/e", "/f"]), st.integers(0, 9)), min_size=1, max_size=40))
def test_running_sum_within_key_equals_a_window(spark, rows):
    df = spark.createDataFrame([(k, f"{k}/f{i:03d}", n) for i, (k, n) in enumerate(rows)], "dir string, path string, n bigint")
    w = Window.partitionBy("dir").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    want = {r["path"]: r["b"] for r in df.select("path", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("b")).collect()}
    got = {r["path"]: r["before"] for r in sum_before_within(df, ["dir"], ["path"], "n").collect()}
    assert got == want


def test_chunks_survive_extreme_ids(spark):
    df = spark.createDataFrame([(-(2**63), "a"), (0, "b"), (2**63 - 1, "c")], "seq bigint, k string")
    got = sorted(tuple(r) for r in with_order_chunks(df, "seq", n_chunks=4).select("k", "_chunk").collect())
    assert [k for k, _ in got] == ["a", "b", "c"] and got[0][1] <= got[1][1] <= got[2][1]


def test_chunk_count_grows_with_rows(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "seq")
    chunks = with_order_chunks(df, "seq", n_chunks=2, rows_per_chunk=100).select("_chunk").distinct().count()
    assert chunks == 50


def test_a_far_off_id_leaves_the_other_rows_spread(spark):
    df = spark.range(0, 10_000).select(F.when(F.col("id") == 0, 2**60).otherwise(F.col("id")).alias("seq"))
    sizes = with_order_chunks(df, "seq", n_chunks=256).groupBy("_chunk").count()
    assert sizes.agg(F.max("count")).first()[0] < 10_000 / 32


def test_version_history_shows_the_tree_at_any_transaction(spark):
    rows = {(r["path"], r["from_seq"]): (r["to_seq"], r["data"], r["data_version"]) for r in cl.version_history(log(spark, FIXTURE)).collect()}
    assert rows == {
        ("/a", 1): (2, "x", 0),
        ("/a", 2): (None, "x", 1),
        ("/a/b", 3): (4, "y", 0),
        ("/a/b", 6): (None, "z", 0),
        ("/ab", 7): (None, "w", 0),
    }


def test_subtrees_are_ranges_of_the_tree_order_however_deep(spark):
    deep = ["/r" + "/n" * i for i in range(1000)]
    paths = [*deep, "/r-", "/r/n!", "/a", "/r/n/x"]
    numbered = cl.tree_intervals(spark.createDataFrame([(p,) for p in paths], "path string"))
    got = {r["path"]: (r["pos"], r["last_pos"]) for r in numbered.collect()}
    places = {p: i for i, p in enumerate(sorted(paths, key=lambda p: p.split("/")), 1)}
    assert got == {p: (i, i + sum(q.startswith(p + "/") for q in paths)) for p, i in places.items()}
    roots = spark.createDataFrame([("/r/n/n",), ("/r/n/n/n",), ("/a",), ("/a",)], "path string")
    below = {r["path"] for r in cl.below(numbered, roots).collect()}
    assert below == {"/a", *(p for p in paths if p == "/r/n/n" or p.startswith("/r/n/n/"))}
