import datetime as dt

import pytest

from rowforge.operators.changelog import labelled_changes
from rowforge.streaming import corrections

# (minute of arrival, seq, op, path), made up so that older changes turn up late
ARRIVALS = [
    (1, 2, "put", "/a"), (2, 3, "delete", "/a"), (3, 1, "put", "/a"),
    (1, 10, "put", "/b"), (2, 12, "delete", "/b"), (3, 11, "delete", "/b"), (4, 11, "delete", "/b"), (5, 13, "put", "/b"),
    (1, 21, "delete", "/c"), (2, 20, "put", "/c"), (3, 19, "put", "/c"), (3, 18, "delete", "/c"),
]
PUBLISHED = [
    (1, 0, "/a", "created"), (2, 0, "/a", "created"), (2, 1, "/a", "changed"), (3, 0, "/a", "deleted"),
    (10, 0, "/b", "created"), (11, 0, "/b", "deleted"), (12, 0, "/b", "deleted"), (12, 1, "/b", None), (13, 0, "/b", "created"),
    (19, 0, "/c", "created"), (20, 0, "/c", "created"), (20, 1, "/c", "changed"), (21, 0, "/c", "deleted"),
]


@pytest.mark.parametrize("stops", [(9,), (1, 2, 3, 9)])
def test_late_changes_correct_and_withdraw_labels(spark, scratch, stops):
    rows = [(dt.datetime(2024, 1, 1, 0, minute), *rest) for minute, *rest in ARRIVALS]
    log = spark.createDataFrame(rows, corrections.ARRIVAL_DDL)
    start = -1
    for stop in stops:
        log.where(f"minute(arrived) > {start} and minute(arrived) <= {stop}").write.mode("append").parquet(scratch + "/in")
        start = stop
        for _ in range(2):  # the second run finds nothing new
            corrections.correcting_feed_stream(spark, scratch + "/in", scratch + "/out", scratch + "/ck").awaitTermination()
    feed = spark.read.parquet(scratch + "/out")
    assert sorted(map(tuple, feed.collect()), key=str) == sorted(PUBLISHED, key=str)
    batch = labelled_changes(log.selectExpr("seq", "arrived as ts", "op", "path", "'' as data"))
    assert sorted(corrections.current_labels(feed).collect()) == sorted(batch.select("seq", "path", "change").collect())


def test_paths_that_share_a_group_are_labelled_apart(spark, scratch, monkeypatch):
    monkeypatch.setattr(corrections, "PATH_GROUPS", 1)
    log = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, minute), *rest) for minute, *rest in ARRIVALS], corrections.ARRIVAL_DDL)
    for part in ("minute(arrived) < 3", "minute(arrived) >= 3"):
        log.where(part).write.mode("append").parquet(scratch + "/in")
        query = corrections.correcting_feed_stream(spark, scratch + "/in", scratch + "/out", scratch + "/ck")
        query.awaitTermination()
        assert sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]) == 1  # however many paths there are
    assert sorted(map(tuple, spark.read.parquet(scratch + "/out").collect()), key=str) == sorted(PUBLISHED, key=str)
