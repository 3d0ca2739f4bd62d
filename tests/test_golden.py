"""A hand-worked case: eleven raw rows covering every cleaning boundary."""

from __future__ import annotations

import pytest

from trialrisk.operators import cleaning as CL
from trialrisk.plans import analyses as A
from trialrisk.schemas import RAW_SCHEMA

# Made-up rows for the test; three pass-through columns hold any text.
ROWS = [
    ("E01", "oncology", "COMPLETED", "PHASE2", "2020-01-15", "2021-01-15", None, "49", "INTERVENTIONAL", "INDUSTRY"),
    ("E02", "oncology", "TERMINATED", "PHASE2", "2020-03", "2020-09", "Slow ACCRUAL during COVID", "50",
     "INTERVENTIONAL", "INDUSTRY"),
    ("E03", "oncology", "WITHDRAWN", "PHASE1", "2021-06-01", "2021-06-01", "No safety concerns", "0",
     "INTERVENTIONAL", None),
    ("E04", "cardiology", "SUSPENDED", "PHASE3", "2000-01-01", "2020-01-01", "Refund requested", "199",
     "INTERVENTIONAL", "NIH"),
    ("E05", "cardiology", "COMPLETED", "PHASE3", "2000-01-01", "2020-01-02", None, "200", "INTERVENTIONAL", "NIH"),
    ("E06", "cardiology", None, "NA", "2019-05-10", "2019-05-09", None, "499", "INTERVENTIONAL", "OTHER"),
    ("E07", "neurology", "TERMINATED", "EARLY_PHASE1", "unknown", "2022-01", "N/A", "500", "INTERVENTIONAL", "OTHER"),
    ("E08", "neurology", "RECRUITING", "PHASE5", None, "2023-02-30", "Business reasons", "many", "INTERVENTIONAL",
     "OTHER"),
    ("E09", "immunology", "TERMINATED", "PHASE4", "2018-07", None, "PI left", "-5", "INTERVENTIONAL", "INDUSTRY"),
    ("E10", "immunology", "TERMINATED", None, "2018-01-01", "2017-01-01", "futility", "0", "OBSERVATIONAL", None),
    ("E11", "immunology", "COMPLETED", "PHASE1", "2018-01-01", "2019-01-01", None, "10", None, "OTHER"),
]


@pytest.fixture(scope="module")
def raw(spark):
    full = [
        (r[0], "Title " + r[0], r[1], "Condition A", r[2], r[3], r[4], r[5], r[6], r[7], r[8], "Sponsor", r[9])
        for r in ROWS
    ]
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.fixture(scope="module")
def trials(raw):
    return CL.clean_trials(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_table(trials):
    got = {r["nct_id"]: r for r in trials.collect()}
    assert sorted(got) == [f"E0{i}" for i in range(1, 10)]
    assert {k for k, r in got.items() if r["terminated_flag"] == 1} == {"E02", "E03", "E04", "E07", "E09"}
    assert {k for k, r in got.items() if r["phase_clean"] == "Not Applicable"} == {"E06", "E08"}
    assert {k for k, r in got.items() if r["enrollment_count"] is None} == {"E03", "E08", "E09"}
    durations = {k: r["duration_months"] for k, r in got.items() if r["duration_months"] is not None}
    assert durations == pytest.approx({"E01": 366 / 30.44, "E02": 184 / 30.44, "E03": 0.0, "E04": 7305 / 30.44})
    assert got["E03"]["lead_sponsor_class"] == "UNKNOWN"


def test_counters(raw):
    got = tuple(CL.cleaning_stats(raw).first())
    assert got == (11, 3, 1, 1, 2, 1, 3, 2, 2, 9, 81.8)


def test_counters_without_tokens(raw):
    assert CL.cleaning_stats(raw, na_tokens=()).first()["phase_unmapped"] == 2


def test_stop_reasons_without_tokens(raw):
    out = dict(rows(A.stop_reasons(CL.clean_trials(raw, na_tokens=()))))
    assert out["Other/unspecified"] == 2


EXPECTED = {
    "termination_by_area": [
        ("immunology", 1, 1, 100.0), ("oncology", 3, 2, 66.7), ("neurology", 2, 1, 50.0), ("cardiology", 3, 1, 33.3),
    ],
    "termination_by_phase": [
        ("Early Phase 1", 1, 100.0), ("Phase 1", 1, 100.0), ("Phase 2", 2, 50.0), ("Phase 3", 2, 50.0),
        ("Phase 4", 1, 100.0),
    ],
    "termination_by_area_phase": [
        ("cardiology", "Phase 3", 2, 50.0), ("immunology", "Phase 4", 1, 100.0),
        ("neurology", "Early Phase 1", 1, 100.0), ("oncology", "Phase 1", 1, 100.0), ("oncology", "Phase 2", 2, 50.0),
    ],
    "duration_by_area_phase": [
        ("cardiology", "Phase 3", 240.0, 1), ("oncology", "Phase 1", 0.0, 1), ("oncology", "Phase 2", 9.0, 2),
    ],
    "stop_reasons": [
        ("Funding issue", 1), ("Low enrollment/recruitment", 1), ("Other/unspecified", 1), ("Safety concern", 1),
    ],
    "termination_by_sponsor_class": [
        ("UNKNOWN", 1, 100.0), ("INDUSTRY", 3, 66.7), ("NIH", 2, 50.0), ("OTHER", 3, 33.3),
    ],
    "termination_by_enrollment": [("<50", 1, 0.0), ("50-199", 2, 100.0), ("200-499", 2, 0.0), ("500+", 1, 100.0)],
    "trials_started_by_year": [
        ("cardiology", "2000", 2), ("immunology", "2018", 1), ("cardiology", "2019", 1), ("oncology", "2020", 2),
        ("oncology", "2021", 1),
    ],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_analyses(trials, name):
    assert rows(A.REPORT_ANALYSES[name](trials)) == EXPECTED[name]


def test_empty_input_gives_zero_counters(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    got = CL.cleaning_stats(empty).first()
    assert tuple(got)[:10] == (0,) * 10 and got["pct_rows_retained"] is None
    kpi = A.kpi_summary(CL.clean_trials(empty)).first()
    assert (kpi["total_trials"], kpi["terminated_trials"], kpi["termination_rate_pct"]) == (0, 0, None)


def test_clean_and_write_returns_counters(spark, raw, tmp_path):
    stats = CL.clean_and_write(raw, str(tmp_path / "trials"))
    assert tuple(stats.first()) == (11, 3, 1, 1, 2, 1, 3, 2, 2, 9, 81.8)
    assert stats.inputFiles() == []  # counted while writing, not by another scan
    stored = spark.read.parquet(str(tmp_path / "trials"))
    assert sorted(r["nct_id"] for r in stored.collect()) == [f"E0{i}" for i in range(1, 10)]


def test_counter_schema(raw):
    from trialrisk.schemas import CLEANING_STATS_SCHEMA

    got = [(f.name, f.dataType) for f in CL.cleaning_stats(raw).schema]
    assert got == [(f.name, f.dataType) for f in CLEANING_STATS_SCHEMA]


def test_null_profile_of_empty_table(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    got = [tuple(r) for r in CL.null_profile(empty).collect()]
    assert got == [(c, 0) for c in RAW_SCHEMA.fieldNames()]


def test_null_profile_counts_tokens(raw):
    got = dict(tuple(r) for r in CL.null_profile(raw).collect())
    # E01, E05, E06 and E11 have no reason; E07 has the token N/A
    assert got["why_stopped"] == 5 and got["phase"] == 2 and got["study_type"] == 1
