import datetime as dt

from pyspark.sql import functions as F

from conftest import lines_df
from rowforge.operators import changelog as cl
from rowforge.operators.aggregate import word_count
from rowforge.plans.traffic import traffic_totals
from rowforge.streaming import alerts
from rowforge.streaming import changelog as sc
from rowforge.streaming import tables as st
from test_traffic import FIXTURE

LOG_DDL = "seq bigint, ts timestamp, op string, path string, data string"


def deliver(parts, landing, start):
    """Write each part as new files, then run the stream to the end of what is there and stop."""
    for part in parts:
        part.write.mode("append").parquet(landing)
        start().awaitTermination()
    start().awaitTermination()


def test_traffic_totals_stream_equals_batch_across_restarts(spark, scratch):
    lines = lines_df(spark, FIXTURE * 3)
    parts = [lines.where(F.col("line_no") % 3 == i) for i in range(3)]
    deliver(parts, scratch + "/in", lambda: st.traffic_totals_stream(spark, scratch + "/in", scratch + "/t", scratch + "/ck"))
    assert sorted(st.read_totals(spark, scratch + "/t").collect()) == sorted(traffic_totals(lines).collect())


def test_word_count_stream_equals_batch(spark, scratch):
    lines = lines_df(spark, ["a,b,a", "", ",,", "b,c,,"] * 2)
    parts = [lines.where(F.col("line_no") < 4), lines.where(F.col("line_no") >= 4)]
    deliver(parts, scratch + "/in", lambda: st.word_count_stream(spark, scratch + "/in", scratch + "/t", scratch + "/ck"))
    assert sorted(st.read_word_counts(spark, scratch + "/t").collect()) == sorted(word_count(lines).collect())


def node_log(spark):
    t0 = dt.datetime(2020, 1, 1)
    rows = [(1, "put", "/a", "x"), (2, "put", "/a", "x"), (3, "put", "/a/b", "y"), (4, "delete", "/a/b", None),
            (5, "delete", "/a/b", None), (6, "put", "/a/b", "z"), (7, "put", "/ab", "w"), (8, "put", "/a", None)]
    return spark.createDataFrame([(s, t0 + dt.timedelta(minutes=s), op, p, d) for s, op, p, d in rows], LOG_DDL)


def test_change_feed_and_snapshot_streams_equal_batch(spark, scratch):
    log = node_log(spark)
    copy = log.where(F.col("seq") == 3)  # a redelivered copy arriving after later changes
    parts = [log.where(F.col("seq") <= 3), log.where((F.col("seq") > 3) & (F.col("seq") <= 6)).unionByName(copy), log.where(F.col("seq") > 6)]
    deliver(parts, scratch + "/in", lambda: sc.change_feed_stream(spark, scratch + "/in", scratch + "/feed", scratch + "/ck1"))
    feed = spark.read.parquet(scratch + "/feed")
    want = cl.labelled_changes(log).select("seq", "path", "parent", "change")
    assert sorted(feed.collect()) == sorted(want.collect())
    deliver([], scratch + "/in", lambda: sc.snapshot_stream(spark, scratch + "/in", scratch + "/snap", scratch + "/ck2"))
    assert sorted(sc.read_snapshot(spark, scratch + "/snap").collect()) == sorted(cl.tree_snapshot(log).collect())


def test_compaction_folds_batches_into_one_partition(spark, scratch):
    lines = lines_df(spark, FIXTURE * 2)
    parts = [lines.where(F.col("line_no") % 2 == i) for i in range(2)]
    deliver(parts, scratch + "/in", lambda: st.traffic_totals_stream(spark, scratch + "/in", scratch + "/t", scratch + "/ck"))
    merged = st.read_totals(spark, scratch + "/t")
    st.compact(merged, scratch + "/t2", batch_id=99)
    assert spark.read.parquet(scratch + "/t2").select("batch_id").distinct().count() == 1
    assert sorted(st.read_totals(spark, scratch + "/t2").collect()) == sorted(merged.collect())


def test_batches_after_a_compaction_add_up_and_replayed_ones_do_not(spark, scratch):
    lines = lines_df(spark, FIXTURE)
    deliver([lines, lines], scratch + "/in", lambda: st.traffic_totals_stream(spark, scratch + "/in", scratch + "/t", scratch + "/ck"))
    st.compact(st.read_totals(spark, scratch + "/t"), scratch + "/t2", batch_id=1)
    write = st.totals_writer(scratch + "/t2")
    write(lines, 1)  # replayed
    write(lines, 2)
    write(lines, 2)
    want = st.traffic_totals(lines.unionByName(lines).unionByName(lines))
    assert sorted(st.read_totals(spark, scratch + "/t2").collect()) == sorted(want.collect())


def test_history_stream_equals_batch_for_any_arrival_order(spark, scratch):
    log = node_log(spark)
    # Deliver later changes first and an old copy last: the order is deliberately scrambled.
    parts = [log.where(F.col("seq") >= 6), log.where(F.col("seq").isin(2, 4)), log.where(F.col("seq").isin(1, 3, 5)), log.where(F.col("seq") == 3)]
    deliver(parts, scratch + "/in", lambda: sc.history_stream(spark, scratch + "/in", scratch + "/h", scratch + "/ck", chunk_width=4))
    assert sorted(sc.read_history_changes(spark, scratch + "/h").collect()) == sorted(
        cl.labelled_changes(log).select("seq", "path", "parent", "change").collect()
    )
    assert sorted(sc.read_history_snapshot(spark, scratch + "/h").collect()) == sorted(cl.tree_snapshot(log).collect())
    sc.compact_history(spark, scratch + "/h", scratch + "/h2")
    assert spark.read.parquet(scratch + "/h2").count() == spark.read.parquet(scratch + "/h2").select("path", "chunk").distinct().count()
    assert sorted(sc.read_history_snapshot(spark, scratch + "/h2").collect()) == sorted(cl.tree_snapshot(log).collect())


def test_history_is_kept_without_a_python_call_for_each_path(spark, scratch, capsys):
    node_log(spark).write.parquet(scratch + "/in")
    query = sc.history_stream(spark, scratch + "/in", scratch + "/h", scratch + "/ck")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_totals_table_holds_the_new_total_of_each_phone_that_a_batch_touches(spark, scratch):
    first, second = lines_df(spark, FIXTURE), lines_df(spark, FIXTURE[:1])
    deliver([first, second], scratch + "/in", lambda: st.traffic_totals_stream(spark, scratch + "/in", scratch + "/t", scratch + "/ck"))
    last = spark.read.parquet(scratch + "/t").where("batch_id = 1").drop("batch_id")
    phones = traffic_totals(second).select("phone")
    want = traffic_totals(first.unionByName(second)).join(phones, "phone", "left_semi")
    assert sorted(last.collect()) == sorted(want.collect())


def usage_lines(uses):
    """Traffic lines from (phone, traffic); made up for the tests."""
    return [f"0\t{phone}\ta\tb\tc\td\t{used}\t1\t0\t0" for phone, used in uses]


def test_one_alert_per_phone_however_the_files_are_batched(spark, scratch):
    a = usage_lines([("1", 60), ("2", 98), ("3", 500), ("2", -50), ("1", 20)]) + ["bad"]
    b = usage_lines([("2", 40), ("1", 20), ("3", -900), ("1", 1)])
    c = usage_lines([("3", 900), ("2", 30), ("2", 30), ("4", 99)])
    files = [lines_df(spark, lines).withColumn("file", F.lit(name)) for name, lines in (("/a", a), ("/b", b), ("/c", c))]
    want = [("1", "/b", 1, 103), ("2", "/c", 1, 122), ("3", "/a", 2, 501)]
    for cuts in ([[0], [1], [2]], [[0, 1], [2]], [[0, 1, 2]]):
        run = f"{scratch}/{len(cuts)}"
        parts = [files[cut[0]] if len(cut) == 1 else files[cut[0]].unionByName(files[cut[1]]) for cut in cuts]
        parts = [parts[0].unionByName(files[2])] if len(cuts) == 1 else parts
        deliver(parts, run + "/in", lambda: alerts.usage_alerts_stream(spark, run + "/in", run + "/alerts", run + "/totals", run + "/ck", limit=100))
        assert sorted(tuple(r) for r in alerts.read_alerts(spark, run + "/alerts").collect()) == want
    write = alerts.alerts_writer(run + "/alerts", run + "/totals", 100)
    write(parts[0], 0)  # a batch that runs again after a stop
    assert sorted(tuple(r) for r in alerts.read_alerts(spark, run + "/alerts").collect()) == want


def test_running_totals_cross_blocks_of_lines(spark):
    rows = [("1", f, n, n % 5 - 1) for f in ("/a", "/b") for n in range(50)]
    got = alerts.running_totals(spark.createDataFrame(rows, "phone string, file string, line_no bigint, used bigint"), block_lines=7)
    total, want = 0, []
    for row in rows:
        total += row[3]
        want.append((*row, total))
    assert sorted(tuple(r) for r in got.collect()) == want
