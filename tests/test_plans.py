"""Plan checks: no job pairs rows without an equi-join key, and scans read only needed columns."""

import contextlib
import io

import pytest

from rankmatch.plans import comparison, engagement, evaluation, intake, skill

JOBS = [engagement.engagement_match_batch, engagement.candidate_pairs, engagement.pool_size_sweep,
        skill.threshold_neighbor_pairs, comparison.strategy_comparison, evaluation.run_evaluation_report,
        evaluation.run_completeness, intake.bucket_demand, intake.late_message_audit]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product(spark, data, job):
    plan = physical_plan(job(spark, data))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_history_scan_is_pruned(spark, data):
    plan = physical_plan(evaluation.rating_gap_stats(spark, data))
    assert "player_history" not in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scan and all("send_seq" not in line for line in scan)


def test_wait_join_is_keyed_by_player(spark, data):
    plan = physical_plan(evaluation.player_wait_times(spark, data))
    joins = [line for line in plan.split("\n") if "Join" in line and "Inner" in line]
    assert joins and all("_pid" in line for line in joins)


def test_matches_of_one_player_are_counted_by_many_tasks(spark, data):
    plan = physical_plan(evaluation.player_churn_exposure(spark, data))
    spread = [line for line in plan.split("\n") if "hashpartitioning(player_id" in line]
    assert any("match_id" in line for line in spread) and any("opponent" in line for line in spread)
