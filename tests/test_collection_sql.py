"""Page-chain collection and its reports against the reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from trialrisk.plans import collection as CO
from trialrisk.plans import jobs as J

ORDERED = [
    ("limit_page_chain", CO.LIMIT_PAGE_CHAIN_SQL),
    ("page_counts", CO.PAGE_COUNTS_SQL),
    ("page_chain_audit", CO.PAGE_CHAIN_AUDIT_SQL),
    ("failed_pages", CO.FAILED_PAGES_SQL),
    ("pull_summary", CO.PULL_SUMMARY_SQL),
    ("dedup_counts", CO.DEDUP_COUNTS_SQL),
    ("area_overlap", CO.AREA_OVERLAP_SQL),
    ("termination_by_pull", CO.TERMINATION_BY_PULL_SQL),
    ("termination_by_area_phase_pull", CO.TERMINATION_BY_AREA_PHASE_PULL_SQL),
]
UNORDERED = [
    ("multi_area_trials", CO.MULTI_AREA_TRIALS_SQL),
    ("study_hits", CO.STUDY_HITS_SQL),
    ("collect_trials", CO.COLLECT_TRIALS_SQL),
    ("clean_trials_from_pages", CO.CLEAN_TRIALS_FROM_PAGES_SQL),
]
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_ordered_matches_sql(spark, folder, name, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(J, name)(spark, d), sql, d, ordered=True)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
def test_rows_match_sql(spark, folder, name, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(J, name)(spark, d), sql, d, ordered=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r[0]: r[1] for r in J.approx_distinct_trials_by_term(spark, d).collect()}
    _, exact = duckdb_rows(d, CO.APPROX_DISTINCT_TRIALS_BY_TERM_SQL)
    assert set(got) == {r[0] for r in exact}
    for term, n in exact:
        assert abs(got[term] - n) <= 0.05 * n, (term, got[term], n)
