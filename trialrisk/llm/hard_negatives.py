"""Hard negatives for contrastive training, from exact integer products of whole blocks of vectors.

Several candidates share one wide integer: their components are made
non-negative by a bias and put into fields wide enough for any sum.  One
multiplication by an anchor's component then serves all of them, and the
fields of the total are their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialrisk.llm.staging import staged
from trialrisk.llm.vectors import matrix, usable_vectors

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
LOWEST = np.iinfo(np.int64).min
EXACT_BITS = 53
ANCHOR_STEP, FIRST_ROWS, MOST_ROWS = 256, 128, 2048


def fixed_point(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; Python integers where 64 bits could not hold a sum of products."""
    whole = np.floor(vectors * scale)
    return whole.astype(np.int64) if np.abs(whole).max(initial=0) < 2**24 else np.vectorize(int, otypes=[object])(whole)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all integer vectors in ``anchors`` with all in ``rows``, a row per anchor.

    Doubles hold the wide integers while they stay below 2 to the 53, where
    they are exact and multiply fastest; greater ones are Python integers.  A
    product beyond 64 bits raises ``OverflowError``.
    """
    bias = -min(0, rows.min(initial=0))
    most = int(np.abs(anchors).sum(axis=1).max(initial=0)) * int(rows.max(initial=0) + bias)
    width = (2 * most + 1).bit_length()
    fields, kind = (EXACT_BITS // width, np.float64) if width <= EXACT_BITS else (2, object)
    room = -len(rows) % fields
    biased = np.concatenate([rows + bias, np.zeros((room, rows.shape[1]), rows.dtype)]).astype(kind)
    per_field = len(biased) // fields
    wide = reduce(lambda held, f: held * 2**width + biased[f * per_field : (f + 1) * per_field], range(fields), 0)
    total = anchors.astype(kind) @ wide.T + sum(most << width * f for f in range(fields))
    total = total if kind is object else total.astype(np.int64)
    parts = [total >> width * f & (1 << width) - 1 for f in reversed(range(fields))]
    scores = np.concatenate(parts, axis=1)[:, : len(rows)] - (most + bias * anchors.sum(axis=1))[:, None]
    return scores.astype(np.int64)


class Leaders:
    """The ``k`` best rows of every list seen so far: highest score first, ties to the smaller id."""

    def __init__(self, lists: int, k: int):
        self.k = k
        self.at = self.score = self.row = np.empty(0, np.int64)
        self.least, self.last = np.full(lists, LOWEST), np.full(lists, np.iinfo(np.int64).max)

    def offer(self, at: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        better = (score > self.least[at]) | (row < self.last[at])
        at, score, row = (np.concatenate([a, b[better]]) for a, b in ((self.at, at), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, at))
        at, score, row = at[order], score[order], row[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        self.at, self.score, self.row = (x[rank < self.k] for x in (at, score, row))
        full = rank == self.k - 1
        self.least[at[full]], self.last[at[full]] = score[full], row[full]


@dataclass(frozen=True)
class Wanted:
    """Lists to fill for a block of anchors: ``low`` to ``high`` bound the scores, one column per list of an anchor."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    k: int


def best_rows(rows: DataFrame, wanted: Wanted, length: int, scale: int) -> DataFrame:
    """For every list of ``wanted``: its place (``at``), and ``vec_id``, ``score`` and ``rank`` of its best rows.

    Every task keeps only the leaders of each list, so what meets in the
    shuffle depends on the number of tasks, not of rows.
    """
    context, width = rows.sparkSession.sparkContext, wanted.low.shape[1]
    shared = context.broadcast(wanted)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, step = shared.value, FIRST_ROWS
        leaders = Leaders(w.low.size, w.k)
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            vectors, begin = fixed_point(matrix(batch.column(2), length), scale), 0
            while begin < len(ids):
                part, begin, step = slice(begin, begin + step), begin + step, min(2 * step, MOST_ROWS)
                for a in range(0, len(w.ids), ANCHOR_STEP):
                    few = slice(a, a + ANCHOR_STEP)
                    scores = packed_products(w.vectors[few], vectors[part])
                    fits = (w.labels[few, None] == labels[part]) == w.same_label
                    fits &= w.ids[few, None] != ids[part]
                    for column in range(width):
                        at = np.arange(a, a + len(scores)) * width + column
                        low = np.maximum(w.low[few, column], leaders.least[at])
                        hit, row = np.nonzero(fits & (scores >= low[:, None]) & (scores <= w.high[few, column, None]))
                        if len(hit):
                            leaders.offer(at[hit], scores[hit, row], ids[part][row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(leaders.at), pa.array(leaders.row), pa.array(leaders.score)], names=["at", "vec_id", "score"]
        )

    found = rows.select("vec_id", "label", "embedding").coalesce(context.defaultParallelism)
    found = found.mapInArrow(searched, "at long, vec_id long, score long")
    order = Window.partitionBy("at").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.k)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_anchors: int = 4096,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score in a band below it.

    ``rows`` and ``anchors`` have ``vec_id``, ``label`` and ``embedding``.  A
    score is the inner product of the vectors ``floor(scale * x)``.  Positives
    are the anchor's ``positives`` best other rows of its label; negatives the
    ``negatives`` best rows of other labels that score from ``band[0]`` to
    ``band[1]`` percent of the positive.  Higher scores come first, ties go to
    the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Null ids, labels and vectors and
    non-finite components take no part.  A repeated row counts as often as it
    occurs, a repeated anchor once.  An empty table gives no rows; other columns
    are ignored.

    All rows are compared with all anchors, about ``block_anchors`` at a time:
    that many vectors are sent to the tasks at once, whatever the table's size.
    """
    rows, length = usable_vectors(rows.where("label IS NOT NULL").select("vec_id", "label", "embedding"))
    anchors, anchor_length = usable_vectors(anchors.where("label IS NOT NULL").select("vec_id", "label", "embedding"))
    anchors = staged(anchors.where(F.lit(anchor_length == length)).dropDuplicates(["vec_id"]), "anchors")
    blocks = -(-anchors.count() // block_anchors)
    found = rows.sparkSession.createDataFrame([], MINED)
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not part.num_rows:
            continue
        ids, labels = (part.column(i).to_numpy().astype(np.int64) for i in (0, 1))
        vectors, every = fixed_point(matrix(part.column(2), length), scale), np.full((len(ids), 1), LOWEST)
        wanted = Wanted(ids, labels, vectors, True, every, -1 - every, positives)
        best = best_rows(rows, wanted, length, scale).toArrow()
        at, rank = best["at"].to_numpy(), best["rank"].to_numpy() - 1
        positive, score = np.zeros((2, len(ids), positives), np.int64)
        low, high = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), -1, np.int64)
        positive[at, rank], score[at, rank] = best["vec_id"].to_numpy(), best["score"].to_numpy()
        bounds = [(-(-band[0] * s // 100), band[1] * s // 100) for s in best["score"].to_pylist()]
        low[at, rank], high[at, rank] = np.array(bounds, np.int64).reshape(-1, 2).T
        wanted = Wanted(ids, labels, vectors, False, low, high, negatives)
        columns = [np.arange(low.size), np.repeat(ids, positives), positive.ravel(), score.ravel()]
        lists = pa.table(columns, names=["at", "anchor_id", "positive_id", "positive_score"])
        mined = best_rows(rows, wanted, length, scale).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        mined = mined.join(F.broadcast(rows.sparkSession.createDataFrame(lists)), "at")
        found = found.union(staged(mined.select(found.columns), "hard-negatives"))
    return found
