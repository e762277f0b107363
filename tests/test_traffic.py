from pyspark.sql import functions as F

from conftest import lines_df
from rowforge.operators.ordering import global_position
from rowforge.plans.traffic import rank_phones, read_totals_text, totals_text, traffic_totals, with_prefix_route
from rowforge.sources.sinks import write_routed, write_text
from rowforge.operators.ordering import sort_within_route


def traffic_line(phone, up, down, upc, downc):
    # Made-up traffic line: constants in the fields the jobs do not read.
    return "\t".join(["1577837467921", phone, "00-11:AP", "10.0.0.1", "h.test", "x", str(up), str(down), str(upc), str(downc), "200"])


FIXTURE = [
    traffic_line("13700000003", 30, 1, 1, 1),
    traffic_line("13500000001", 20, 5, 6, 7),
    traffic_line("13600000002", 19, 128, 1177, 16852),
    traffic_line("13600000002", 1, 2, 3, 4),
    traffic_line("15900000004", 0, 0, 0, 0),
    "short\tline",
    traffic_line("13500000001", " 19", 0, 0, 0),
]


def test_totals_and_ranking(spark):
    ranked = rank_phones(traffic_totals(lines_df(spark, FIXTURE))).collect()
    assert [tuple(r) for r in ranked] == [
        (1, "13700000003", 30, 1, 1, 1),
        (2, "13500000001", 20, 5, 6, 7),
        (3, "13600000002", 20, 130, 1180, 16856),
        (4, "15900000004", 0, 0, 0, 0),
    ]


def test_sums_are_64_bit(spark):
    lines = lines_df(spark, [traffic_line("13500000009", 2147483647, 0, 0, 0), traffic_line("13500000009", 1, 0, 0, 0)])
    assert traffic_totals(lines).first()["up_flow"] == 2147483648


def test_prefix_routes_and_sorted_route_folders(spark, scratch):
    routed = with_prefix_route(traffic_totals(lines_df(spark, FIXTURE)))
    assert {r["phone"]: r["route"] for r in routed.collect()} == {
        "13500000001": 0, "13600000002": 1, "13700000003": 2, "15900000004": 3,
    }
    write_routed(sort_within_route(routed, "route", ["phone"]), "route", scratch + "/routes", text_cols=["phone", "up_flow"])
    back = spark.read.text(scratch + "/routes").select("route", "value")
    assert sorted((r["route"], r["value"]) for r in back.collect()) == [
        (0, "13500000001\t20"), (1, "13600000002\t20"), (2, "13700000003\t30"), (3, "15900000004\t0"),
    ]


def test_totals_text_round_trip(spark, scratch):
    totals = traffic_totals(lines_df(spark, FIXTURE))
    write_text(totals, ["phone", "up_flow", "down_flow", "up_count_flow", "down_count_flow"], scratch + "/t")
    assert sorted(read_totals_text(spark, scratch + "/t").collect()) == sorted(totals.collect())
    assert sorted(r["line"] for r in totals_text(totals).collect())[0] == "13500000001\t20\t5\t6\t7"


def test_totals_plan_combines_before_the_shuffle(spark):
    plan = traffic_totals(lines_df(spark, FIXTURE))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_global_position_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = global_position(df.repartition(5), [F.col("k").desc()]).collect()
    assert [r["position"] for r in ranked] == list(range(1, 5001))
    assert [r["k"] for r in ranked] == list(range(4999, -1, -1))


def test_upsert_adds_batches_once_and_skips_half_written_versions(spark, scratch):
    from rowforge.plans.traffic import upsert_traffic_totals

    def batch(file, rows):
        return spark.createDataFrame([(file, i, traffic_line(*r)) for i, r in enumerate(rows)], "file string, line_no bigint, value string")

    root = scratch + "/totals"
    upsert_traffic_totals(spark, root, batch("/a.log", [("13500000001", 1, 1, 1, 1), ("13600000002", 2, 2, 2, 2)]))
    second = batch("/b.log", [("13500000001", 10, 0, 0, 0), ("15900000004", 5, 5, 5, 5)])
    upsert_traffic_totals(spark, root, second)
    # A merge that stopped after writing its totals but before its file list.
    spark.createDataFrame([("13500000001", 999, 0, 0, 0)], "phone string, up_flow bigint, down_flow bigint, up_count_flow bigint, down_count_flow bigint").write.parquet(root + "/v000003/totals")
    again = upsert_traffic_totals(spark, root, second)
    assert sorted(tuple(r) for r in again.collect()) == [
        ("13500000001", 11, 1, 1, 1), ("13600000002", 2, 2, 2, 2), ("15900000004", 5, 5, 5, 5),
    ]
    third = upsert_traffic_totals(spark, root, batch("/c.log", [("13600000002", 1, 0, 0, 0)]))
    assert sorted(tuple(r) for r in third.collect())[1] == ("13600000002", 3, 2, 2, 2)
    import os
    assert sorted(d for d in os.listdir(root) if d.startswith("v")) == ["v000001", "v000002", "v000003", "v000004"]



def test_late_lines_stand_behind_an_earlier_line_of_their_file(spark):
    from rowforge.plans.traffic import late_lines

    # Made-up log lines: timestamps in field 0, one late line per file and an unreadable one.
    def line(ts):
        return f"{ts}\t13500000001\tx\tx\tx\tx\t1\t1\t1\t1\t200"

    rows = [("/f1", i, line(ts)) for i, ts in enumerate([100, "200 ", 150, "junk", 300, 250])]
    rows += [("/f2", i, line(ts)) for i, ts in enumerate([5, 4])]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    want = [("/f1", 2, 150, 50), ("/f1", 5, 250, 50), ("/f2", 1, 4, 1)]
    assert sorted(tuple(r) for r in late_lines(lines).collect()) == want


def test_daily_totals_put_an_impossible_day_under_null(spark, scratch):
    from rowforge.plans.traffic import flow_daily_totals

    # Made-up log lines: the second one's time lies beyond any calendar day.
    rest = "\t13500000001\tx\tx\tx\tx\t1\t2\t3\t4\t200"
    rows = [("/f", 0, "1577836800000" + rest), ("/f", 1, "9" * 18 + rest)]
    spark.createDataFrame(rows, "file string, line_no bigint, value string").write.parquet(scratch + "/flow_lines.parquet")
    got = {str(r["day"]): r["lines"] for r in flow_daily_totals(spark, scratch).collect()}
    assert got == {"2020-01-01": 1, "None": 1}
