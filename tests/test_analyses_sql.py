"""Every analysis and audit of the registry export against its reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from trialrisk.plans import analyses as A
from trialrisk.plans import audits as AU
from trialrisk.plans import jobs as J

ORDERED = [
    ("termination_by_area", A.TERMINATION_BY_AREA_SQL),
    ("termination_by_phase", A.TERMINATION_BY_PHASE_SQL),
    ("termination_by_area_phase", A.TERMINATION_BY_AREA_PHASE_SQL),
    ("duration_by_area_phase", A.DURATION_BY_AREA_PHASE_SQL),
    ("stop_reasons", A.STOP_REASONS_SQL),
    ("termination_by_sponsor_class", A.TERMINATION_BY_SPONSOR_CLASS_SQL),
    ("termination_by_enrollment", A.TERMINATION_BY_ENROLLMENT_SQL),
    ("trials_started_by_year", A.TRIALS_STARTED_BY_YEAR_SQL),
    ("kpi_summary", A.KPI_SUMMARY_SQL),
    ("duration_by_area", A.DURATION_BY_AREA_SQL),
    ("termination_by_area_enrollment", A.TERMINATION_BY_AREA_ENROLLMENT_SQL),
    ("termination_by_phase_enrollment", A.TERMINATION_BY_PHASE_ENROLLMENT_SQL),
    ("termination_by_area_sponsor_class", A.TERMINATION_BY_AREA_SPONSOR_CLASS_SQL),
    ("termination_by_start_year", A.TERMINATION_BY_START_YEAR_SQL),
    ("termination_by_area_year", A.TERMINATION_BY_AREA_YEAR_SQL),
    ("stop_reasons_by_area", A.STOP_REASONS_BY_AREA_SQL),
    ("stop_reasons_by_phase", A.STOP_REASONS_BY_PHASE_SQL),
    ("stop_reasons_multilingual", A.STOP_REASONS_MULTILINGUAL_SQL),
    ("unclassified_stop_reasons", A.UNCLASSIFIED_STOP_REASONS_SQL),
    ("stop_reason_keyword_hits", A.STOP_REASON_KEYWORD_HITS_SQL),
    ("duration_by_enrollment", A.DURATION_BY_ENROLLMENT_SQL),
    ("duration_by_sponsor_class", A.DURATION_BY_SPONSOR_CLASS_SQL),
    ("enrollment_by_area_phase", A.ENROLLMENT_BY_AREA_PHASE_SQL),
    ("status_by_area", A.STATUS_BY_AREA_SQL),
    ("sponsor_portfolio", A.SPONSOR_PORTFOLIO_SQL),
    ("termination_by_condition", A.TERMINATION_BY_CONDITION_SQL),
    ("condition_counts", A.CONDITION_COUNTS_SQL),
    ("trials_completed_by_year", A.TRIALS_COMPLETED_BY_YEAR_SQL),
    ("cleaning_stats", AU.CLEANING_STATS_SQL),
    ("cleaning_stats_by_area", AU.CLEANING_STATS_BY_AREA_SQL),
    ("quality_report", AU.QUALITY_REPORT_SQL),
    ("phase_value_counts", AU.PHASE_VALUE_COUNTS_SQL),
    ("non_interventional_by_type", AU.NON_INTERVENTIONAL_BY_TYPE_SQL),
    ("sponsor_name_variants", AU.SPONSOR_NAME_VARIANTS_SQL),
    ("code_variants", AU.CODE_VARIANTS_SQL),
]

UNORDERED = [
    ("termination_effects_adjusted", A.TERMINATION_EFFECTS_ADJUSTED_SQL),
    ("duplicate_ids", AU.DUPLICATE_IDS_SQL),
    ("clean_trials", AU.CLEAN_TRIALS_SQL),
    ("normalize_na_tokens", AU.NORMALIZE_NA_TOKENS_SQL),
    ("null_profile", AU.NULL_PROFILE_SQL),
    ("date_parse_failures", AU.DATE_PARSE_FAILURES_SQL),
    ("duration_outliers", AU.DURATION_OUTLIERS_SQL),
    ("enrollment_invalid", AU.ENROLLMENT_INVALID_SQL),
    ("trial_features", A.TRIAL_FEATURES_SQL),
    ("classify_stop_reasons", A.CLASSIFY_STOP_REASONS_SQL),
    ("terminated_trials_list", A.TERMINATED_TRIALS_LIST_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_ordered_matches_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_mid), sql, sf_mid, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
def test_rows_match_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_mid), sql, sf_mid, ordered=False)


@pytest.mark.parametrize("name,sql", ORDERED + UNORDERED, ids=[n for n, _ in ORDERED + UNORDERED])
def test_odd_tables_match_sql(spark, name, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(J, name)(spark, odd), sql, odd, ordered=True if (name, sql) in ORDERED else False)
