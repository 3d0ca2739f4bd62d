"""Quality classifier over the shape of a text: what it is made of, not what it says."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame

from trialrisk.llm import pu_learning

SYMBOLS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def shape(text: bytes) -> set[bytes]:
    """Named levels of a UTF-8 text: letters, digits and symbols per word, and how much repeats."""
    words = text.split()
    if not words:
        return {b"empty"}
    n, counts = len(words), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, int(counts[65:91].sum() + counts[97:123].sum()))
    lines = [line for line in text.split(b"\n") if line.strip()]
    shares = {
        b"capitals": counts[65:91].sum() / letters,
        b"digits": counts[48:58].sum() / len(text),
        b"long words": min(1.0, len(text) / n / 40),
        b"repeated at once": sum(map(bytes.__eq__, words[1:], words)) / n,
        b"most common word": max(Counter(words).values()) / n if n >= 20 else 0,
        b"repeated lines": 1 - len(set(lines)) / len(lines),
    }
    found = {b"%s %d" % (name, round(12 * share**0.5)) for name, share in shares.items()}
    for symbol in SYMBOLS:
        if counts[symbol]:
            found.add(b"%c %d" % (symbol, round(6 * min(1.0, counts[symbol] / n) ** 0.5)))
    return found


def fit_quality(documents: DataFrame, labels: DataFrame, **limits) -> pu_learning.PuModel:
    """Learn quality from ``labels`` (``doc_id``, ``label``: 1 is good) of some documents; see :func:`pu_learning.fit`."""
    return pu_learning.fit(documents, labels, shape, **limits)


def quality_score(text: Column, model: pu_learning.PuModel) -> Column:
    """Score of each text, 0 to 1, higher is better; empty and null texts share one score."""
    return pu_learning.score(text, model, shape)
