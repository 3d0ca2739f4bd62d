"""The end-to-end report and the CSV exports, checked against direct computation."""

from __future__ import annotations

import os

import pytest

from trialrisk.operators import cleaning as CL
from trialrisk.operators.tables import exact_mean
from trialrisk.plans import analyses as A
from trialrisk.plans.collection import pull_times
from trialrisk.sources import readers as R


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_scan_equals_the_single_analyses(spark, folder):
    trials = CL.clean_trials(R.read_registry_export(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)))
    for name, result in A.report_results(trials).items():
        expected = A.REPORT_ANALYSES[name](trials)
        assert result.columns == expected.columns and rows(result) == rows(expected), name


def test_means_do_not_depend_on_the_order_of_rows(spark):
    values = [(0.1 * i,) for i in range(1, 2_000)] + [(1e13,), (None,), (0.05,)]
    means = {
        spark.createDataFrame(part, "v double").repartition(n).agg(exact_mean("v", 12).alias("m")).first()["m"]
        for n, part in ((1, values), (3, values[::-1]), (7, values))
    }
    assert len(means) == 1
    huge = spark.createDataFrame([(1e300,), (2.0,)], "v double")
    assert huge.agg(exact_mean("v")).first()[0] == 5e299
    assert huge.limit(0).agg(exact_mean("v")).first()[0] is None
