"""The termination risk model: held-out ranking quality on rows with a known signal."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

import pytest
from trialrisk.operators import cleaning as CL
from trialrisk.plans import model as M
from trialrisk.schemas import RAW_SCHEMA


def true_risk(phase: str, size: str) -> float:
    """Made-up ground truth: phase 2 and small trials each raise the odds of stopping."""
    logit = -3.0 + 2.0 * (phase == "PHASE2") + 2.0 * (size == "20") + 0.5 * (size == "120")
    return 1.0 / (1.0 + math.exp(-logit))


def synthetic_raw(spark, n=4000, seed=7):
    """Made-up rows drawn from ``true_risk``."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        phase = rnd.choice(["PHASE1", "PHASE2", "PHASE3", "PHASE4"])
        size = rnd.choice(["20", "120", "300", "900"])
        stopped = rnd.random() < true_risk(phase, size)
        rows.append((f"NCT{i:08d}", "t", rnd.choice(["oncology", "cardiology"]), "c",
                     "TERMINATED" if stopped else "COMPLETED", phase, "2020-01-01", "2021-01-01", None, size,
                     "INTERVENTIONAL", "s", rnd.choice(["INDUSTRY", "OTHER", None])))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_held_out_auc(spark):
    trials = CL.clean_trials(synthetic_raw(spark))
    train, test = trials.randomSplit([0.7, 0.3], seed=11)
    model = M.fit_risk_model(train)
    scored = M.score_trials(model, test)
    labels = {"Phase 1": "PHASE1", "Phase 2": "PHASE2", "Phase 3": "PHASE3", "Phase 4": "PHASE4"}
    sizes = {"<50": "20", "50-199": "120", "200-499": "300", "500+": "900"}
    truth_rows = {(p, b): true_risk(labels[p], sizes[b]) for p in labels for b in sizes}
    truth = spark.createDataFrame(
        [(p, b, r) for (p, b), r in truth_rows.items()], "phase_clean string, enrollment_bucket string, r double"
    )
    oracle = scored.join(truth, ["phase_clean", "enrollment_bucket"]).withColumn("termination_risk", F.col("r"))
    assert M.auc(scored) >= M.auc(oracle) - 0.03
    worst = scored.filter("phase_clean = 'Phase 2' AND enrollment_bucket = '<50'").agg(F.avg("termination_risk"))
    best = scored.filter("phase_clean = 'Phase 4' AND enrollment_bucket = '500+'").agg(F.avg("termination_risk"))
    assert worst.first()[0] > 0.5 > best.first()[0]


def test_registered_model_scores_every_trial(spark):
    from trialrisk.plans import jobs as J

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scored = J.termination_risk_model(spark, d)
    n_trials = J.clean_trials(spark, d).count()
    assert scored.count() == n_trials
    assert scored.filter("termination_risk < 0 OR termination_risk > 1 OR termination_risk IS NULL").count() == 0


def test_weighted_fit_on_counts_equals_fit_on_trials(spark):
    trials = CL.clean_trials(synthetic_raw(spark, n=1500, seed=3)).cache()
    on_counts = M.score_trials(M.fit_risk_model(trials, max_iter=300), trials)
    per_trial = M.fit_risk_model_per_trial(trials, max_iter=300).transform(M.risk_features(trials))
    from pyspark.ml.functions import vector_to_array

    a = {r["nct_id"]: r["termination_risk"] for r in on_counts.collect()}
    b = {r["nct_id"]: r["p"] for r in per_trial.select("nct_id", vector_to_array("probability")[1].alias("p")).collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-4


def test_evaluation_matches_a_plain_count(spark):
    blocks = [("a", 0.1, 7, 1), ("a", 0.3, 9, 3), ("a", 0.3, 4, 2), ("a", 0.8, 3, 3), ("b", 0.5, 2, 0)]
    frame = spark.createDataFrame(blocks, "therapeutic_area_search_term string, risk double, n long, stopped long")
    got = [r for r in M.evaluate_risks(frame).orderBy("therapeutic_area_search_term", "decile").collect()]
    a = [r for r in got if r[0] == "a"]
    assert [r["n_trials"] for r in a] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert sum(r["terminated_trials"] for r in a) == 9
    assert sum(r["predicted_pct"] * r["n_trials"] for r in a) == pytest.approx(100 * (0.7 + 3.9 + 2.4))
    trials = [(risk, i < stopped) for area, risk, n, stopped in blocks if area == "a" for i in range(n)]
    pairs = [(x > y) + (x == y) / 2 for x, flag in trials for y, other in trials if flag and not other]
    assert a[0]["auc"] == pytest.approx(sum(pairs) / len(pairs))
    assert [(r["decile"], r["n_trials"], r["auc"]) for r in got if r[0] == "b"] == [(1, 1, None), (2, 1, None)]
