"""Text classifiers learnt from trusted positives and unlabelled text.

Only label 1 is trusted, and no other label is used.  A sample of all texts
serves as unlabelled text: a mixture that holds positives in the share of the
class prior, which is estimated from how the two samples score.  A linear model
over named features minimises the non-negative unbiased risk

    prior * E_pos[loss(g)] + max(0, E_unl[loss(-g)] - prior * E_pos[loss(-g)])

with the logistic loss, so its sigmoid estimates the chance of label 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.staging import staged, utf8

Features = Callable[[bytes], set[bytes]]


@dataclass(frozen=True)
class PuModel:
    """Weights by feature, and the weight that every text has."""

    weights: dict[bytes, float]
    bias: float

    def score(self, features: set[bytes]) -> float:
        """Chance of label 1, from 0 to 1."""
        logit = self.bias + sum(self.weights[f] for f in self.weights.keys() & features)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def numbered(features: pa.ListArray, names: pa.Array) -> pa.ListArray:
    """Each list of features as the places they have in ``names``; others are left out.

    No feature becomes a Python object: a batch of texts has millions of them.
    """
    ends, places = features.offsets.to_numpy(), pc.index_in(features.values, names)
    kept = np.concatenate([[0], np.cumsum(places.is_valid().to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(kept[ends] - kept[ends[0]], pa.int32()), places[ends[0] : ends[-1]].drop_null())


def minimise_risk(
    active: list[np.ndarray],
    positive: np.ndarray,
    unlabelled: np.ndarray,
    n_features: int,
    prior: float | None,
    steps: int = 400,
    decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights and bias of the smallest non-negative risk, by full-batch Adam steps.

    ``active`` lists each text's feature numbers; a text can be both positive
    and unlabelled.  Without a prior the model tells positives from unlabelled
    text, which ranks texts like the chance of label 1.  When the risk of the
    negatives hidden in the unlabelled text falls below zero, the model has
    begun to learn the positives by heart, and the step undoes that part.
    """
    sizes = np.array([len(a) for a in active])
    cells, rows = np.concatenate([*active, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(active)), sizes)
    share_pos, share_all = positive / max(1, positive.sum()), unlabelled / max(1, unlabelled.sum())
    theta, first, second = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    theta[-1] = 0 if prior is None else math.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        logit = theta[-1] + np.bincount(rows, theta[cells], len(active))
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if prior is None:
            slope = share_all * chance - share_pos * (1 - chance)
        else:
            as_negative = np.logaddexp(0, logit)
            hidden = share_all @ as_negative - prior * (share_pos @ as_negative)
            slope = (share_all - prior * share_pos) * chance
            slope = slope - prior * share_pos * (1 - chance) if hidden >= 0 else -slope
        gradient = np.append(np.bincount(cells, slope[rows], n_features) + decay * theta[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def class_prior(active: list[np.ndarray], positive: np.ndarray, unlabelled: np.ndarray, n_features: int) -> float:
    """Share of positives in the unlabelled text.

    Above any score, the share of the unlabelled texts is at least the prior
    times the share of the positives, and equals it where no negative scores as
    high.  So the smallest ratio of the two is the prior, taken where sampling
    error allows the tightest bound.  Each half of the texts is scored by a
    model of the other half.
    """
    half, logit = np.arange(len(active)) % 2 == 1, np.zeros(len(active))
    for side in (half, ~half):
        own = [active[i] for i in np.flatnonzero(side)]
        theta, bias = minimise_risk(own, positive[side], unlabelled[side], n_features, None, steps=150)
        for i in np.flatnonzero(~side):
            logit[i] = theta[active[i]].sum() + bias
    order = np.argsort(-logit, kind="stable")
    last = np.append(np.diff(logit[order]) != 0, True)
    n_pos, n_all = positive.sum(), unlabelled.sum()
    above_pos, above_all = np.cumsum(positive[order])[last] / n_pos, np.cumsum(unlabelled[order])[last] / n_all
    some = above_pos > 0
    above_pos, above_all = above_pos[some], above_all[some]
    error = np.sqrt(above_all * (1 - above_all) / n_all + 1 / n_all**2) + np.sqrt(above_pos * (1 - above_pos) / n_pos + 1 / n_pos**2)
    best = np.argmin((above_all + 2 * error) / above_pos)
    return float(min(0.999, max(0.001, above_all[best] / above_pos[best])))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    features: Features,
    max_rows: int = 60_000,
    max_features: int = 5_000,
    least_texts: int = 5,
    least_deviation: float = 4.0,
) -> PuModel:
    """Fit a model on about ``max_rows`` texts: half confirmed positives, half drawn from all documents.

    ``labels`` has ``doc_id`` and ``label``; only rows with an id and label 1
    count.  The class prior comes from features whose shares among positives and
    unlabelled texts differ.  The model uses the features of at least
    ``least_texts`` sampled texts whose share of positives, estimated with the
    prior, is ``least_deviation`` standard deviations or more from the prior,
    the strongest ``max_features`` of them; so its size is bounded.  Without positives, or if
    nothing tells them from other text, the model has no weights and every text
    scores 0.5.
    """
    constant = PuModel({}, 0.0)
    confirmed = labels.where("doc_id IS NOT NULL AND label = 1").select("doc_id").distinct()
    n_confirmed, n_documents = confirmed.count(), documents.count()
    if not n_confirmed or not n_documents:
        return constant

    def drawn(key: Column, n: int) -> Column:
        return F.pmod(key, F.lit(1_000_000)) < math.ceil(1_000_000 * min(1, max_rows / 2 / n))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 200) for batch in batches for at in range(0, len(batch), 200)):
            sets = [list(features(t)) for t in utf8(part.column(2))]
            columns = [part.column(0), part.column(1), pa.array(sets, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["positive", "unlabelled", "features"])

    known = confirmed.where(drawn(F.xxhash64("doc_id"), n_confirmed)).withColumn("positive", F.lit(1))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts = texts.withColumn("unlabelled", drawn(F.xxhash64("text", "doc_id"), n_documents).cast("int"))
    texts = texts.join(F.broadcast(known), "doc_id", "left").select(F.coalesce("positive", F.lit(0)).alias("positive"), "unlabelled", "text")
    texts = texts.where("positive + unlabelled > 0")
    sample = staged(texts.mapInArrow(described, "positive int, unlabelled int, features array<binary>"), "sampled-features")
    n_pos, n_all = sample.agg(F.sum("positive"), F.sum("unlabelled")).first()
    if not n_pos or not n_all:
        return constant
    counted = sample.select("positive", "unlabelled", F.explode("features").alias("feature")).groupBy("feature")
    counted = counted.agg(F.count("*").alias("n"), F.sum("positive").alias("k"), F.sum("unlabelled").alias("u"))
    counted = staged(counted.where(F.col("n") >= least_texts), "feature-counts")

    def chosen(deviation: Column) -> dict[bytes, int]:
        strong = counted.select("feature", deviation.alias("z")).where(F.col("z") >= least_deviation)
        return {bytes(r["feature"]): i for i, r in enumerate(strong.orderBy(F.desc("z"), "feature").limit(max_features).collect())}

    def sampled(number: dict[bytes, int]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, int]:
        names = pa.array(list(number), pa.binary())

        def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [batch.column(0), batch.column(1), numbered(batch.column(2), names)]
                yield pa.RecordBatch.from_arrays(columns, names=["positive", "unlabelled", "active"])

        rows = sample.mapInArrow(reduced, "positive int, unlabelled int, active array<int>").toArrow()
        active = [np.array(a, np.int64) for a in rows.column("active").to_pylist()]
        positive, unlabelled = (rows.column(name).to_numpy().astype(np.float64) for name in ("positive", "unlabelled"))
        return active, positive, unlabelled, len(number)

    share = (F.col("k") + F.col("u")) / (n_pos + n_all)
    spread = F.sqrt(share * (1 - share) * (1 / n_pos + 1 / n_all))
    number = chosen(F.when(spread > 0, F.abs(F.col("k") / n_pos - F.col("u") / n_all) / spread))
    if not number:
        return constant
    prior = class_prior(*sampled(number))
    hidden = F.col("k") * (prior * n_all / n_pos)
    among = F.greatest(F.col("u").cast("double"), hidden)
    number = chosen(F.abs(hidden - among * prior) / F.sqrt(among * prior * (1 - prior)))
    if not number:
        return constant
    texts = sampled(number)
    # Every estimate bounds the prior from above, and features chosen with it rank better.
    weights, bias = minimise_risk(*texts, min(prior, class_prior(*texts)))
    return PuModel(dict(zip(number, weights.tolist(), strict=True)), bias)


def score(text: Column, model: PuModel, features: Features) -> Column:
    """The model's chance of label 1 for each text; null counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(features(t)) for t in utf8(texts)], pa.float64())

    return scored.asNondeterministic()(text.cast("binary"))
