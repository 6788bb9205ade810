"""Physical plans: aggregation before the person join, bounded broadcasts, pruned scans, no Python."""

import pytest

from crashlens import runs
from crashlens.plans import reports
from crashlens.plans.pipeline import silver_build
from crashlens.sources.tables import load_bronze, read_silver
from tests.conftest import tables


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [runs.severity_by_weather, runs.department_death_ranking, runs.road_category_profile,
                                 runs.person_facts, runs.cleaning_audit, runs.rejected_accidents])
def test_no_python_evaluation(spark, job):
    plan = planned(job(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_persons_are_rolled_up_per_accident_before_the_join(spark):
    plan = planned(runs.severity_by_weather(spark, tables("sf0.001")))
    rolled_up = plan.index("HashAggregate(keys=[Num_Acc")
    join = plan.index("Join [Num_Acc")
    assert rolled_up > join  # printed below the join, i.e. computed before it
    assert "partial_count(1)" in plan


def test_person_facts_broadcast_is_bounded(spark):
    plan = executed(runs.person_facts(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject(limit=1000" in plan
    assert "LeftSemi" in plan and "LeftAnti" in plan
    assert "ReusedExchange" in plan


def test_report_on_silver_reads_only_needed_columns(spark, tmp_path):
    silver = str(tmp_path / "silver")
    silver_build(spark, load_bronze(spark, tables("sf0.001")), silver).collect()
    counts = reports.department_road_counts(read_silver(spark, silver, "accidents"), read_silver(spark, silver, "roads"))
    plan = planned(counts)
    assert "ReadSchema: struct<Num_Acc:bigint,catr:int>" in plan
    assert "ReadSchema: struct<Num_Acc:bigint>" in plan  # dep comes from the partition directories
    assert "PushedFilters: [IsNotNull(Num_Acc)]" in plan


def test_no_hint_means_no_forced_broadcast(spark):
    acc = runs.clean_accidents(spark, tables("sf0.001"))
    roads = runs.clean_roads(spark, tables("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed(reports.department_road_counts(acc, roads))
        assert "BroadcastHashJoin" not in plan
        hinted = executed(reports.department_road_counts(acc, roads, hint="broadcast"))
        assert "BroadcastHashJoin" in hinted
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
