"""Quality rules: statistics of each text, and an isolation forest that finds texts with unusual ones."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.staging import staged, utf8

SYMBOLS = b"#*$%&|<>"
NOT_IN_WORDS = bytes([*range(9, 14), 32])
CONTINUED = bytes(range(0x80, 0xC0))
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
RATIOS = ("word_chars", "n_symbols", "n_capitals")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of ``WINDOW`` words that occurs twice or more, the first occurrence included.

    Runs are numbered by doubling: equal pairs get equal numbers, then equal
    pairs of pairs, so the comparison is exact.
    """
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    width = 1
    while width < WINDOW:
        ids = np.unique(ids[:-width] * len(words) + ids[width:], return_inverse=True)[1]
        width *= 2
    repeats = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.bincount(repeats, minlength=len(words) + 1) - np.bincount(repeats + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a UTF-8 text; words are split at ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, NOT_IN_WORDS + CONTINUED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text) - len(text.translate(None, bytes(range(65, 91)))),
    )


def rule_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row; a null text has no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_counts(t) for t in utf8(batch.column(1))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T)], names=["doc_id", *COUNTS])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(counted, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass(frozen=True)
class IsolationForest:
    """Random trees as arrays: per node its column (-1: a leaf), cut, left child and path length."""

    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    length: np.ndarray
    roots: list[int]
    scale: float

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int, tree_rows: int, seed: int) -> IsolationForest:
        """Grow ``trees`` trees, each over ``tree_rows`` of ``rows`` drawn at random, by random cuts of random columns."""
        random, nodes, roots = np.random.default_rng(seed), [], []
        tree_rows = min(tree_rows, len(rows))
        deepest = math.ceil(math.log2(max(2, tree_rows)))
        for _ in range(trees):
            roots.append(len(nodes))
            nodes.append(None)
            todo = [(roots[-1], rows[random.choice(len(rows), tree_rows, replace=False)], 0)]
            while todo:
                at, part, depth = todo.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                varied = np.flatnonzero(high > low)
                if depth == deepest or not len(varied):
                    nodes[at] = (-1, 0.0, at, depth + usual_path(len(part)))
                    continue
                column = random.choice(varied)
                cut = random.uniform(low[column], high[column])
                under = part[:, column] <= cut
                nodes[at] = (column, cut, len(nodes), 0.0)
                todo += [(len(nodes), part[under], depth + 1), (len(nodes) + 1, part[~under], depth + 1)]
                nodes += [None, None]
        column, cut, left, length = (np.array(x) for x in zip(*nodes, strict=True))
        return cls(column, cut, left, length, roots, usual_path(tree_rows) or 1.0)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: the shorter the mean path that isolates a row, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.column[at] >= 0).any():
                above = rows[every, self.column[at]] > self.cut[at]
                at = np.where(inner, self.left[at] + above, at)
            total += self.length[at]
        return 2 ** (-total / len(self.roots) / self.scale)


def ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest sees: the counts per word, as square roots."""
    return np.column_stack([np.sqrt(counts[c] / np.maximum(1, counts["n_words"])) for c in RATIOS])


def judge_rules(
    documents: DataFrame,
    labels: DataFrame,
    trees: int = 100,
    tree_rows: int = 256,
    good_loss: float = 0.005,
    seed: int = 7,
) -> DataFrame:
    """Apply the base rules and the forest to every row.

    Returns ``doc_id``, the ``COUNTS``, ``anomaly`` (0 to 1), ``base_failed``
    (under 20 words, or over 30 % of the words in repeated runs) and ``kept``.
    The forest is grown from about ``trees * tree_rows`` rows, which is all that
    the method uses at any size: documents with ``label`` 1 (``labels``:
    ``doc_id``, ``label``) and a tenth of all others, drawn by the hash of their
    id, so that odd rows stay rare in it.  A row passes if its anomaly is not
    above the threshold: the quantile that ``good_loss`` of all documents with
    label 1 exceed.  Only rows that pass the base rules count for either.
    Without labels the forest sees all rows and only the base rules decide.
    Null and empty texts fail the base rules; repeated rows stay; an empty table
    gives no rows; other columns are ignored.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = staged(rule_statistics(documents).withColumn("base_failed", base_failed), "rule-statistics")
    good = labels.where("label = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    passed = rows.where("NOT base_failed").join(good, "doc_id", "left")
    n_good, n = passed.agg(F.count("good"), F.count("*")).first()
    usual = F.col("good") | (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(10)) == 0) if n_good else F.lit(True)
    passed = passed.where(usual)
    share = F.lit(math.ceil(2**40 * min(1, trees * tree_rows / max(1, passed.count() if n_good else n))))
    drawn = passed.where(F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(2**40)) < share)
    sample = drawn.select(*COUNTS).toArrow()
    if not sample.num_rows:
        return rows.select("*", F.lit(0.5).alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    forest = IsolationForest.grow(ratios({c: sample.column(c).to_numpy() for c in COUNTS}), trees, tree_rows, seed)
    shared = documents.sparkSession.sparkContext.broadcast(forest)
    names = [*rows.columns, "anomaly"]

    def isolated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.anomaly(ratios({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=names)

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, anomaly double"
    scored = staged(rows.mapInArrow(isolated, schema), "anomalies")
    good = scored.where("NOT base_failed").join(good, "doc_id", "left_semi")
    threshold = good.agg(F.percentile_approx("anomaly", 1 - good_loss, 10_000)).first()[0]
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= F.lit(1.0 if threshold is None else threshold)))
