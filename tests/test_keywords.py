"""Suggested keywords against a plain greedy cover that compares every word with every text."""

from __future__ import annotations

import os
import re
import string
from fractions import Fraction

import pytest

from trialrisk.plans import jobs as J
from trialrisk.plans.keywords import suggest_keywords

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SEPARATORS = re.compile("[ \t\n\x0b\f\r" + re.escape(string.punctuation) + "]+")


def plain_cover(rows, most=20):
    texts = [(t.translate(LOWER), c == "Other/unspecified") for t, c in rows if t is not None]
    unknown, settled = [t for t, o in texts if o], [t for t, o in texts if not o]

    def share(word, group):
        return Fraction(sum(word in t for t in group), max(1, len(group)))

    words = {w for t in unknown for w in SEPARATORS.split(t) if len(w) >= 4}
    words = {w for w in words if share(w, unknown) > share(w, settled)}
    left, out = list(unknown), []
    while len(out) < most and words:
        n, word = min((-sum(w in t for t in left), w) for w in words)
        if n == 0:
            break
        left = [t for t in left if word not in t]
        out.append((len(out) + 1, word, -n, 100 * (len(unknown) - len(left)) / len(unknown)))
    return out


def assert_covers(got, expected):
    assert [tuple(r)[:3] for r in got] == [e[:3] for e in expected]
    assert all(abs(r["covered_pct"] - e[3]) <= 0.0501 for r, e in zip(got, expected))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_equal_a_plain_cover(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = J.classify_stop_reasons(spark, d).select("why_stopped", "stop_reason_category").collect()
    assert_covers(J.stop_keyword_suggestions(spark, d).collect(), plain_cover(rows))


def test_keywords_match_inside_words_and_common_ones_are_left_out(spark):
    other, known = "Other/unspecified", "Funding issue"
    # Reasons made up for the test.
    rows = [
        ("Site closed", other), ("SITE closed", other), ("campsite flooded", other), ("sites/moved", other), ("ÜBER-closed", other),
        ("new", other), ("", other), (None, other), ("no funds, moved", known), ("funds moved away", known), ("site funds", known),
    ]
    got = suggest_keywords(spark.createDataFrame(rows, "why_stopped string, stop_reason_category string")).collect()
    assert_covers(got, plain_cover(rows))
    assert got[0]["keyword"] == "site" and got[0]["n_trials"] == 4


def test_no_unrecognised_reason_gives_no_suggestion(spark):
    rows = spark.createDataFrame([("no funds", "Funding issue")], "why_stopped string, stop_reason_category string")
    assert suggest_keywords(rows).collect() == []
    assert suggest_keywords(rows.limit(0)).collect() == []
