"""Column rules on small, odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialrisk import rules
from trialrisk.functions import columns as C


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens_exact_and_idempotent(spark):
    values = ["NA", " NA", "na", "NONE", "None", "", "nan", "-nan", "#N/A N/A", None, "ok"]
    once = one_col(spark, values, C.null_tokens)
    assert once == [None, " NA", "na", "NONE", None, None, None, None, None, None, "ok"]
    assert one_col(spark, once, C.null_tokens) == once


def test_partial_dates(spark):
    values = ["2020-01-15", "2020-03", "2019", "2020-1-5", "2021-02-30", "2019-13", "0000-00-00", " 2020-01-01",
              "2023-05-01T00:00:00", "15.03.2018", "March 2021", "2020/05/01", "2024-02-29", None]
    got = one_col(spark, values, C.parse_partial_date)
    assert got == [dt.date(2020, 1, 15), dt.date(2020, 3, 1), dt.date(2019, 1, 1), dt.date(2020, 1, 5),
                   None, None, None, None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_numbers(spark):
    values = ["12", "12.0", "  28 ", "1.5e2", "-5", "0", "+3", ".5", "5.", "inf", "NaN", "1,200", "many", "1e400",
              "\t7\n", None]
    got = one_col(spark, values, C.coerce_numeric)
    assert got == [12.0, 12.0, 28.0, 150.0, -5.0, 0.0, 3.0, 0.5, 5.0, None, None, None, None, None, 7.0, None]


def test_stop_reason_rules_ascii_case_only(spark):
    values = ["Slow ACCRUAL", "Covid", "No safety concerns; sponsor decision", "Refunding not approved",
              "futility", "Strategic", "PI left", "Arrêt pour raisons FINANCIÈRES", "Rekrutierung zu langsam", None]
    got = one_col(spark, values, C.classify_keywords)
    assert got == ["Low enrollment/recruitment", "COVID-19/pandemic-related", "Safety concern", "Funding issue",
                   "Lack of efficacy", "Business/sponsor decision", "Other/unspecified", "Funding issue",
                   "Other/unspecified", None]


def test_buckets_edges(spark):
    got = one_col(spark, [1.0, 49.9, 50.0, 199.0, 200.0, 499.0, 500.0, None], C.bucketize, "double")
    assert got == ["<50", "<50", "50-199", "50-199", "200-499", "200-499", "500+", None]


def test_phase_labels_exact(spark):
    got = one_col(spark, ["PHASE1", "phase1", "Phase 2", "EARLY_PHASE1", "NA", "PHASE5", "", None], C.recode)
    assert got == ["Phase 1", "Not Applicable", "Not Applicable", "Early Phase 1", "Not Applicable",
                   "Not Applicable", "Not Applicable", "Not Applicable"]


def test_stopped_flag(spark):
    got = one_col(spark, ["TERMINATED", "terminated", "TERMINATED ", "WITHDRAWN", "SUSPENDED", None], C.flag_in)
    assert got == [1, 0, 0, 1, 1, 0]


def test_rounding_halves_away_from_zero_and_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (5, 6)], "p long, t long")
    assert [r[0] for r in df.select(C.percent("p", "t")).collect()] == [12.5, 6.3, 83.3]
    assert [r[0] for r in df.select(C.percent("p", "t", half_even=True)).collect()] == [12.5, 6.2, 83.3]


def test_whitespace_normalisation(spark):
    got = one_col(spark, ["  Low   accrual.\nSite closed. ", "\tA\r\nB"], lambda c: C.ascii_lower(C.normalize_whitespace(c)))
    assert got == ["low accrual. site closed.", "a b"]


def test_first_and_join(spark):
    df = spark.createDataFrame(
        [(["PHASE1", "PHASE2"], ["A", None, "B"]), ([], []), (None, None)], "ph array<string>, co array<string>"
    )
    got = [tuple(r) for r in df.select(C.first_or_default("ph"), C.join_or_default("co")).collect()]
    assert got == [("PHASE1", "A; B"), ("NA", "UNSPECIFIED"), ("NA", "UNSPECIFIED")]


@pytest.mark.parametrize("tokens", [rules.NA_TOKENS])
def test_token_list_has_nineteen_entries(tokens):
    assert len(tokens) == 19 and "" in tokens


def test_dates_with_a_trailing_line_terminator_are_not_dates(spark):
    from trialrisk.functions import columns as C

    texts = ["2020-05-17", "2020-05-17\n", "2020-05-17\r", "2020-05\u2028", "2020-05-17\u2028", "2020\u0085", "2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_partial_date("t").cast("string").alias("d"))
    assert [r["d"] for r in df.collect()] == ["2020-05-17", None, None, None, None, None, "2020-01-01"]
