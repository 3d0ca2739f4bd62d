"""Toxicity classifier over the words of a text, learnt from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from trialrisk.llm import pu_learning
from trialrisk.llm.staging import WORD_BYTES


def words(text: bytes) -> set[bytes]:
    """The distinct words of a UTF-8 text and, with a dash, how longer ones begin, so that rare forms of a word count too.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.
    """
    found = set(text.translate(WORD_BYTES).split())
    return found | {w[:5] + b"-" for w in found if len(w) > 5}


def fit_toxicity(documents: DataFrame, labels: DataFrame, **limits) -> pu_learning.PuModel:
    """Learn toxicity from ``labels`` (``doc_id``, ``label``: 1 is toxic) of some documents; see :func:`pu_learning.fit`."""
    return pu_learning.fit(documents, labels, words, **limits)


def toxicity_score(text: Column, model: pu_learning.PuModel) -> Column:
    """Score of each text, 0 to 1, higher is more toxic; empty and null texts share one score."""
    return pu_learning.score(text, model, words)
