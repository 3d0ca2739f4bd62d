"""Neighbour search, phrase mining and hard negatives against plain computations, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import spark
from trialrisk.llm import hard_negatives, neighbour_graph, phrases

ODD_VECTORS = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [], [1.0, 2.0]]
SCHEMA = "embedding array<float>, vec_id long, label int, score string, node string, part int, rank string"


def vectors(spark, n=400, equal=120, seed=3):
    """Random vectors, a third of them equal, unusable ones, a repeated row, and columns with clashing names."""
    dice = np.random.default_rng(seed)
    table = [[float(x) for x in v] for v in dice.normal(size=(n, 8)).astype(np.float32)]
    table[:equal] = [table[0]] * equal
    table += [*ODD_VECTORS, table[-1]]
    ids = [*range(len(table) - 1), n - 1]
    rows = [(v, i, i % 3 if i % 11 else None, "clash", "clash", 1, "clash") for i, v in zip(ids, table, strict=True)]
    return spark.createDataFrame([*rows, (table[5], None, 1, "", "", 1, "")], SCHEMA).repartition(3)


def usable(rows):
    kept = {r["vec_id"]: r for r in rows if r["vec_id"] is not None and r["embedding"] and len(r["embedding"]) == 8}
    return {i: r for i, r in kept.items() if all(x is not None and np.isfinite(x) for x in r["embedding"])}


def test_search_finds_the_nearest_vectors(spark):
    table = vectors(spark)
    index = neighbour_graph.build_graph(table, neighbours=12, sample=6, rounds=2)
    outside = spark.createDataFrame([(10_000, [0.5] * 8), (10_001, None)], "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 4 = 0").select("vec_id", "embedding").union(outside)
    found = defaultdict(dict)
    for r in neighbour_graph.search(index, queries.withColumnRenamed("vec_id", "query_id")).collect():
        found[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    rows = {i: np.array(r["embedding"], float) for i, r in usable(table.collect()).items() if any(r["embedding"])}
    unit = {i: v / np.linalg.norm(v) for i, v in rows.items()}
    wanted = {i: v for i, v in unit.items() if i % 4 == 0} | {10_000: np.full(8, 8**-0.5)}
    assert found.keys() == wanted.keys()
    hits = 0
    for query, v in wanted.items():
        scores = {i: float(u @ v) for i, u in unit.items() if i != query}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:5]
        ids, got = zip(*(found[query][rank] for rank in range(1, 6)), strict=True)
        assert np.allclose(got, [scores[i] for i in ids], atol=1e-12)
        assert len(set(ids)) == 5
        hits += len({*ids} & {*best})
    assert hits >= 0.95 * 5 * len(wanted)


def test_mining_operators_answer_for_empty_tables(spark):
    table = vectors(spark).limit(0)
    assert hard_negatives.mine_hard_negatives(table, table).count() == 0
    index = neighbour_graph.build_graph(table)
    assert neighbour_graph.search(index, table.withColumnRenamed("vec_id", "query_id")).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("block_anchors", [4096, 10])
def test_hard_negatives_match_a_plain_search(spark, block_anchors):
    table = vectors(spark, equal=1).dropDuplicates(["vec_id"])
    anchors = table.where("vec_id % 20 = 0")
    mined = hard_negatives.mine_hard_negatives(table, anchors, block_anchors=block_anchors)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = {i: r for i, r in usable(table.collect()).items() if r["label"] is not None}
    whole = {i: [int(np.floor(256 * float(x))) for x in r["embedding"]] for i, r in rows.items()}
    expected = []
    for a in (i for i in rows if i % 20 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], v, strict=True)) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i]["label"] == rows[a]["label"]][:5]:
            fits = [i for i in order if rows[i]["label"] != rows[a]["label"] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:10], 1)]
    assert sorted(map(tuple, mined.collect())) == sorted(expected)


@pytest.mark.parametrize("most", [3, 300, 2**20, 2**27])
def test_packed_products_are_exact_at_every_width(most):
    dice = np.random.default_rng(most)
    anchors, rows = (dice.integers(-most, most, (n, 16)) for n in (5, 23))
    kind = object if most > 2**24 else np.int64
    expected = anchors.astype(object) @ rows.astype(object).T
    assert (hard_negatives.packed_products(anchors.astype(kind), rows.astype(kind)) == expected).all()


def phrases_slowly(texts, least, top):
    """Count every phrase of every piece, then score, drop and rank."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in texts:
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(n)), strict=False))
    for lang, f in counts.items():
        found, outer, rows = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, Counter(), []
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    outer[p[i : i + n]] = max(outer[p[i : i + n]], a)
        for p, a in found.items():
            if not outer[p] or 100 * outer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        ranked = enumerate(sorted(rows)[:top], 1)
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in ranked]
    return sorted(out)


@pytest.mark.parametrize("filter_bits", [25, 7])
def test_phrases_match_a_plain_count(spark, filter_bits):
    dice = np.random.default_rng(5)
    texts = [(" ".join(f"W{x}{'.' if x == 7 else ''}" for x in dice.zipf(1.3, 60) % 90), "en" if i % 3 else None) for i in range(150)]
    texts += [(None, "en"), ("", "de"), (" ;,\n\t", "en"), ("ÄB é c " * 4_000, "de"), ("same words over again", "und")]
    texts += [("the very same passage, repeated; word for word in every copy of it", "en")] * 90
    table = spark.createDataFrame([(*t, "clash", 1, "clash") for t in texts], "text string, lang string, phrase string, n int, rank string")
    mined = phrases.mine_phrases(table.repartition(4), least=5, top=60, filter_bits=filter_bits)
    assert mined.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, mined.collect())) == phrases_slowly(texts, 5, 60)


def test_only_frequent_phrases_are_counted_by_text(spark):
    texts = [(f"often seen by {' '.join(f'{i}x{j} often seen' for j in range(50))}", "en") for i in range(40)]
    dictionary = phrases.chunk_dictionary(spark.createDataFrame(texts, "text string, lang string"), 3)
    short = phrases.frequent_hashes(dictionary, 1, 2, 30, 20)
    long = phrases.frequent_hashes(dictionary, 3, 4, 30, 20, short)
    counted = {r["phrase"]: r["f"] for r in phrases.count_phrases(dictionary, [short, short, long, long]).collect()}
    assert {p: f for p, f in counted.items() if f >= 30} == {"often": 2040, "seen": 2040, "by": 40, "often seen": 2040, "seen by": 40, "often seen by": 40}
    assert len(counted) < 60


def test_sums_of_hashes_stop_at_the_count_that_matters():
    keys = np.array([5 << 5 | 20, 7 << 5 | 1, 5 << 5 | 20, 7 << 5 | 2], np.uint64)
    assert phrases.summed(keys, 30).tolist() == [5 << 5 | 30, 7 << 5 | 3]
