"""Physical-plan checks: pruned scans, pushed filters, map-side combining, no Python in core jobs."""

import pytest

from rowforge.operators.aggregate import word_count
from rowforge.plans import filetree, nodes, traffic
from rowforge.session import table


def tab_word_count(spark, sf):
    return word_count(table(spark, sf, "word_lines"), sep="\t")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_traffic_scan_reads_only_the_line(spark, sf):
    plan = plan_of(traffic.flow_unknown_phones(spark, sf))
    assert "ReadSchema: struct<value:string>" in plan
    assert "ReadSchema: struct<phone:string>" in plan


def test_manifest_filter_reaches_the_scan(spark, sf):
    plan = plan_of(nodes.manifest_nodes(spark, sf))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,node)]" in plan


@pytest.mark.parametrize(
    "job",
    [traffic.flow_plan_totals, tab_word_count, nodes.node_child_versions, filetree.directory_usage_report],
)
def test_core_jobs_combine_before_shuffling_and_run_no_python(spark, sf, job):
    plan = plan_of(job(spark, sf))
    assert "partial_" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_ranking_sorts_in_parallel_without_a_global_window(spark, sf):
    plan = plan_of(traffic.flow_ranking_job(spark, sf))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
