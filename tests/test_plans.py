"""Plan shape: no Python evaluation anywhere, no shuffle in cleaning, pruned scans."""

from __future__ import annotations

import pytest

from trialrisk.plans import jobs as J

BATCH_QUERIES = [
    "termination_by_area", "termination_by_phase", "termination_by_area_phase", "duration_by_area_phase",
    "stop_reasons", "termination_by_sponsor_class", "termination_by_enrollment", "trials_started_by_year",
    "kpi_summary", "cleaning_stats", "clean_trials", "collect_trials", "study_hits", "page_chain_audit",
    "sponsor_portfolio", "termination_by_condition", "area_overlap", "status_transitions", "duplicate_ids",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, sf_small, name):
    plan = plan_text(getattr(J, name)(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_is_one_stage_with_pushed_filter(spark, sf_small):
    from trialrisk.operators import cleaning as CL
    from trialrisk.sources import readers as R

    plan = plan_text(CL.clean_trials(R.read_registry_export(spark, sf_small)))
    assert "Exchange" not in plan
    assert "EqualTo(study_type,INTERVENTIONAL)" in plan


def test_analysis_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_text(J.termination_by_area(spark, sf_small))
    read = plan[plan.index("ReadSchema") :].split("\n")[0] if "ReadSchema" in plan else ""
    for unused in ("brief_title", "why_stopped", "lead_sponsor,", "conditions"):
        assert unused not in read


def test_study_scan_skips_long_texts(spark, sf_small):
    from trialrisk.operators import ingest as I
    from trialrisk.sources import readers as R

    text = plan_text(I.collect_trials(R.read_study_pages(spark, sf_small), R.read_search_terms(spark, sf_small)))
    assert "briefSummary" not in text and "officialTitle" not in text


def test_per_study_choice_is_partially_aggregated_before_the_shuffle(spark, sf_small):
    from trialrisk.operators import ingest as I
    from trialrisk.sources import readers as R

    plan = plan_text(I.collect_trials(R.read_study_pages(spark, sf_small), R.read_search_terms(spark, sf_small)))
    assert "partial_min" in plan


@pytest.mark.parametrize("by_pull", [False, True])
def test_studies_are_shuffled_once_and_never_sorted_before(spark, sf_small, by_pull):
    from trialrisk.operators import ingest as I
    from trialrisk.sources import readers as R

    plan = plan_text(I.collect_trials(R.read_study_pages(spark, sf_small), R.read_search_terms(spark, sf_small), by_pull=by_pull))
    from_top = plan[: plan.index("Generate posexplode")]
    assert from_top.count("Exchange") == 1
    assert "Sort" not in from_top[from_top.index("Exchange") :]


def test_saved_pages_are_never_shuffled(spark, sf_mid):
    from trialrisk.operators import ingest as I
    from trialrisk.sources import readers as R

    plan = plan_text(I.hits_with_copies(R.read_study_pages(spark, sf_mid)))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["termination_by_area", "sponsor_portfolio", "termination_by_condition"])
def test_group_rates_are_partially_aggregated(spark, sf_small, name):
    plan = plan_text(getattr(J, name)(spark, sf_small))
    assert "partial_count" in plan or "partial_sum" in plan


def test_pull_time_join_never_shuffles_study_rows_by_pull(spark, sf_small):
    plan = plan_text(J.status_transitions(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
