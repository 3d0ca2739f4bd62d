"""Precedents of running trials against a comparison of every pair."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from trialrisk.plans import jobs as J

COLUMNS = "nct_id string, brief_title string, conditions string, overall_status string, terminated_flag int, why_stopped string"


def best_similarities(trials, most=5):
    """Per running trial, its highest similarities to ended trials, in descending order."""
    words = {}
    for t in trials:
        conditions = None if t["conditions"] == "UNSPECIFIED" else t["conditions"]
        text = f"{t['brief_title'] or ''} {conditions or ''}"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words[t["nct_id"]] = set(re.split(r"[\x09-\x0d\x20-\x2f:-@\[-`{-~]+", text)) - {""}
    counts = Counter(w for own in words.values() for w in own)
    weight = {w: math.log(len(trials) / n) for w, n in counts.items()}
    total = {i: sum(map(weight.get, own)) for i, own in words.items()}
    ended = {t["nct_id"] for t in trials if t["terminated_flag"] == 1 or t["overall_status"] == "COMPLETED"}
    best = {}
    for i in words.keys() - ended:
        common = ((j, sum(map(weight.get, words[i] & words[j]))) for j in ended)
        alike = sorted((c / (total[i] + total[j] - c) for j, c in common if c > 0), reverse=True)
        if alike:
            best[i] = alike[:most]
    return best


def found_similarities(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["nct_id"]].append(r["similarity"])
    return {i: sorted(s, reverse=True) for i, s in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_precedent_is_missed(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    trials = J.refresh_trials(spark, data_dir, runs=1)
    got, expected = found_similarities(J.trial_precedents(spark, data_dir).collect()), best_similarities(trials.collect())
    assert expected and got.keys() == expected.keys()
    for trial, alike in expected.items():
        assert got[trial] == pytest.approx(alike, abs=1e-9)
