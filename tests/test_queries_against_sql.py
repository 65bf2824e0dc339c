"""Compare each SQL-expressible query against its reference SQL on edge-case data."""

import pytest

from ledgermatch.queries import (
    injection,
    injection_sql,
    intake,
    intake_sql,
    matching,
    matching_sql,
    proposals,
    proposals_sql,
    reporting,
    reporting_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_equals_sql

EXPECTED_SQL_BY_QUERY = {
    runs.reconcile_run: runs_sql.RUN_SUMMARY,
    runs.reconcile_matches: runs_sql.MATCHES,
    runs.reconcile_exceptions: runs_sql.EXCEPTIONS,
    runs.reconcile: runs_sql.OUTCOMES,
    runs.all_matches: runs_sql.MATCHES,
    runs.all_exceptions: runs_sql.UNGRADED_EXCEPTIONS,
    runs.exception_severity: runs_sql.EXCEPTION_SEVERITIES,
    runs.exception_aging: runs_sql.EXCEPTION_AGES,
    runs.detections: runs_sql.DETECTIONS,
    runs.class_counts: runs_sql.CLASS_COUNTS,
    runs.row_counts: runs_sql.ROW_COUNTS,
    runs.match_rate: runs_sql.MATCH_RATE,
    runs.empty_bank_alarm: runs_sql.EMPTY_BANK_ALARM,
    runs.summarize: runs_sql.RUN_SUMMARY,
    scoring.verify_run: scoring_sql.VERIFICATION_REPORT,
    scoring.verify: scoring_sql.VERIFICATION_REPORT,
    scoring.scan_results: scoring_sql.SAVED_RESULTS,
    scoring.detection_sets: scoring_sql.DETECTION_SETS,
    scoring.class_universe: scoring_sql.CLASSES_SEEN,
    scoring.verification_details: scoring_sql.VERIFICATION_DETAILS,
    scoring.true_positives: scoring_sql.TRUE_POSITIVES,
    scoring.false_positives: scoring_sql.FALSE_POSITIVES,
    scoring.confusion_counts: scoring_sql.CONFUSION_COUNTS,
    scoring.precision_recall: scoring_sql.CLASS_SCORES,
    scoring.verification_gate: scoring_sql.QUALITY_GATE,
    scoring.detection_confusion: scoring_sql.DETECTION_CONFUSION,
    injection.ledger_views: injection_sql.CLEAN_LEDGERS,
    injection.injection_counts: injection_sql.DEFAULT_QUOTAS,
    injection.inject_reconcile_verify: injection_sql.PERFECT_CLASS_SCORES,
    injection.injection_preconditions: injection_sql.INELIGIBLE_PAYMENTS,
    injection.rule_regression_suite: injection_sql.PERFECT_CASE_SCORES,
    matching.flag_duplicates: matching_sql.DUPLICATE_FLAGS,
    matching.duplicate_keys: matching_sql.REPEATED_REFERENCES,
    matching.duplicate_groups: matching_sql.REPEATED_GROUPS,
    matching.duplicate_exceptions: matching_sql.DUPLICATE_EXCEPTIONS,
    matching.quarantined_records: matching_sql.QUARANTINED_RECORDS,
    matching.quarantine_duplicates: matching_sql.ADMITTED_RECORDS,
    matching.exact_pairs: matching_sql.EXACT_PAIRS,
    matching.exact_matches: matching_sql.EXACT_MATCHES,
    matching.mismatch_exceptions: matching_sql.MISMATCH_EXCEPTIONS,
    matching.exact_residuals: matching_sql.EXACT_RESIDUALS,
    matching.fuzzy_candidates: matching_sql.CANDIDATE_DAYS,
    matching.candidate_degrees: matching_sql.CANDIDATE_DEGREES,
    matching.candidate_shortlist: matching_sql.CANDIDATE_SHORTLIST,
    matching.best_candidate: matching_sql.BEST_CANDIDATES,
    matching.fuzzy_matches: matching_sql.FUZZY_MATCHES,
    matching.ambiguous_exceptions: matching_sql.AMBIGUOUS_EXCEPTIONS,
    matching.consumed_records: matching_sql.RECORDS_WITH_CANDIDATES,
    matching.fuzzy_residuals: matching_sql.RECORDS_WITHOUT_CANDIDATES,
    matching.missing_exceptions: matching_sql.MISSING_EXCEPTIONS,
    matching.missing_in_bank: matching_sql.MISSING_IN_BANK,
    matching.missing_in_switch: matching_sql.MISSING_IN_SWITCH,
    intake.scan_ledger: intake_sql.LEDGER_ROWS,
    intake.normalize_ledger: intake_sql.TYPED_DELIVERIES,
    intake.normalize_feed: intake_sql.CURRENT_FEED_RECORDS,
    intake.feed_rejects: intake_sql.FEED_REJECTS,
    intake.reconcile_raw_feed: intake_sql.FEED_OUTCOMES,
    intake.ledger_profile: intake_sql.LEDGER_PROFILE,
    intake.batch_control_totals: intake_sql.BATCH_CONTROL_TOTALS,
    intake.settlement_file_alarms: intake_sql.SETTLEMENT_FILE_ALARMS,
    upkeep.apply_corrections: upkeep_sql.CORRECTED_RECORDS,
    upkeep.ledger_version_history: upkeep_sql.VERSION_HISTORY,
    upkeep.reconcile_daily_increments: upkeep_sql.MATCH_LIFETIMES,
    upkeep.exception_queue_merge: upkeep_sql.MERGED_QUEUE,
    upkeep.restate_changed_dates: upkeep_sql.RESTATED_DATES,
    upkeep.reconcile_point_in_time: upkeep_sql.QUEUE_AT_CLOSINGS,
    upkeep.apply_review_decisions: upkeep_sql.DECISION_OUTCOMES,
    reporting.rule_sensitivity: reporting_sql.RULE_SENSITIVITY,
    reporting.rule_change_impact: reporting_sql.RULE_CHANGE_IMPACT,
    reporting.fuzzy_match_audit: reporting_sql.FUZZY_MATCH_AUDIT,
    reporting.match_conflicts: reporting_sql.MATCH_CONFLICTS,
    reporting.record_disposition: reporting_sql.RECORD_DISPOSITION,
    reporting.balance_proof: reporting_sql.BALANCE_PROOF,
    reporting.daily_match_trend: reporting_sql.DAILY_MATCH_TREND,
    reporting.counterparty_scorecard: reporting_sql.COUNTERPARTY_SCORECARD,
    reporting.exception_aging_report: reporting_sql.EXCEPTION_AGING_REPORT,
    reporting.exception_worklist: reporting_sql.EXCEPTION_WORKLIST,
    reporting.exception_exposure: reporting_sql.EXCEPTION_EXPOSURE,
    reporting.exception_spikes: reporting_sql.EXCEPTION_SPIKES,
    reporting.amount_mismatch_causes: reporting_sql.AMOUNT_MISMATCH_CAUSES,
    reporting.duplicate_causes: reporting_sql.DUPLICATE_CAUSES,
    reporting.counterparty_running_gap: reporting_sql.COUNTERPARTY_RUNNING_GAP,
    reporting.unpaired_backlog: reporting_sql.UNPAIRED_BACKLOG,
    reporting.settlement_lag_profile: reporting_sql.SETTLEMENT_LAG_PROFILE,
    proposals.duplicate_pairing: proposals_sql.DUPLICATE_PAIRING,
    proposals.split_settlements: proposals_sql.SPLIT_SETTLEMENTS,
    proposals.missing_near_misses: proposals_sql.NEAR_MISSES,
    proposals.canonical_reference_pass: proposals_sql.CANONICAL_PAIRS,
    proposals.truncated_reference_pairs: proposals_sql.TRUNCATED_PAIRS,
    proposals.reference_typo_pairs: proposals_sql.TYPO_PAIRS,
    proposals.netted_settlements: proposals_sql.NETTED_SETTLEMENTS,
    proposals.ambiguity_clusters: proposals_sql.AMBIGUITY_CLUSTERS,
    proposals.counterparty_alias_groups: proposals_sql.ALIAS_GROUPS,
    streams.stream_feed_ingest: intake_sql.VALID_MESSAGES,
    streams.stream_reference_state: streams_sql.REFERENCE_STATES,
    streams.stream_provisional_matches: streams_sql.PROVISIONAL_MATCHES,
    streams.stream_overdue_alerts: streams_sql.OVERDUE_ALERTS,
    streams.stream_duplicate_alerts: streams_sql.DUPLICATE_ALERTS,
    streams.stream_failure_windows: streams_sql.FAILURE_WINDOWS,
    streams.stream_daily_totals: streams_sql.DAILY_TOTALS,
    streams.stream_exception_queue: runs_sql.EXCEPTIONS,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, odd_book, query):
    row_count = assert_equals_sql(
        query(spark, odd_book), EXPECTED_SQL_BY_QUERY[query], odd_book
    )
    assert row_count > 0


@pytest.mark.parametrize(
    ("query", "lines"),
    [
        (runs.reconcile_run, 1),
        (scoring.verification_gate, 1),
        (injection.inject_reconcile_verify, 0),
        (injection.rule_regression_suite, 0),
        (intake.ledger_profile, 18),
        (reporting.rule_sensitivity, 12),
        (reporting.exception_aging_report, 1),
    ],
)
def test_report_returns_fixed_rows_on_empty_input(spark, empty_book, query, lines):
    assert (
        assert_equals_sql(
            query(spark, empty_book), EXPECTED_SQL_BY_QUERY[query], empty_book
        )
        == lines
    )
