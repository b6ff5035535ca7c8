"""Each job with reference SQL returns exactly the rows the SQL states, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from rankmatch.plans import comparison, engagement, evaluation, intake, skill
from rankmatch.plans.reference_sql import BY_QUERY

from .compare import assert_same, duck, rows_of

JOBS = {
    "player_decode": intake.player_decode,
    "player_enrichment": engagement.player_enrichment,
    "rating_buckets": intake.rating_buckets,
    "routing_drift": intake.routing_drift,
    "duplicate_request_audit": intake.duplicate_request_audit,
    "bucket_demand": intake.bucket_demand,
    "queue_delivery_audit": intake.queue_delivery_audit,
    "late_message_audit": intake.late_message_audit,
    "history_bulk_load": intake.history_bulk_load,
    "history_conflicts": intake.history_conflicts,
    "history_coverage": intake.history_coverage,
    "history_drift": evaluation.history_drift,
    "player_churn_likelihood": intake.player_churn_likelihood,
    "arrival_pools": engagement.arrival_pools_job,
    "arrival_pair_scores": engagement.arrival_pair_scores,
    "engagement_match_batch": engagement.engagement_match_batch,
    "dropped_pair_report": engagement.dropped_pair_report,
    "candidate_pairs": engagement.candidate_pairs,
    "sorted_neighbor_pairs": skill.sorted_neighbor_pairs,
    "threshold_neighbor_pairs": skill.threshold_neighbor_pairs,
    "gateway_post_scan": intake.gateway_post_scan,
    "request_validation": intake.request_validation,
    "latest_send_times": evaluation.latest_send_times,
    "player_wait_times": evaluation.player_wait_times,
    "rating_gap_stats": evaluation.rating_gap_stats,
    "match_throughput": evaluation.match_throughput,
    "latency_stats": evaluation.latency_stats,
    "logged_match_scores": evaluation.logged_match_scores,
    "churn_stats": evaluation.churn_stats,
    "player_churn_exposure": evaluation.player_churn_exposure,
    "strategy_effect_report": evaluation.strategy_effect_report,
    "run_evaluation_report": evaluation.run_evaluation_report,
    "match_log_enrichment": evaluation.match_log_enrichment,
    "wait_by_bucket": evaluation.wait_by_bucket,
    "receipt_timeline": evaluation.receipt_timeline,
    "run_completeness": evaluation.run_completeness,
    "run_log_rewrite": evaluation.run_log_rewrite,
    "region_keyed_engagement_matches": engagement.region_keyed_engagement_matches,
    "scoring_variant_disagreement": engagement.scoring_variant_disagreement,
    "bucket_engagement_quality": comparison.bucket_engagement_quality,
    "run_metric_series": evaluation.run_metric_series,
    "rejection_summary": intake.rejection_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, which):
    base = sf_dir if which == "sf" else odd_dir
    cols, rows = rows_of(JOBS[name](spark, base))
    ref_cols, ref_rows = duck(base, BY_QUERY[name])
    assert_same(cols, rows, ref_cols, ref_rows)
