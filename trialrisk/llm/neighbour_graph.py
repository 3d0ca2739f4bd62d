"""Approximate nearest neighbours by cosine: a neighbour graph grown by descent, and greedy search in it.

The graph starts from the closest vectors that share a cell of random
rotations.  In every round of the descent, Spark joins each vector with the
neighbours of its neighbours, and the closer ones take the places of the
farther ones.  Vectors travel as codes of one byte a component; final scores
come from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialrisk.llm.staging import staged
from trialrisk.llm.vectors import matrix, usable_vectors

CELL_NODES, GROUP_NODES, GROUP_QUERIES = 1024, 4096, 256
GRAPH = "node long, code binary, near array<long>, score array<float>, fresh array<boolean>, young array<long>, aged array<long>"
FOUND = "node long, near array<long>, score array<float>"
BEAM = "query_id long, code binary, near array<long>, score array<float>, open array<boolean>"


@dataclass(frozen=True)
class NeighbourGraph:
    """``vectors``: ``node``, ``vec_id`` and ``embedding``, a few ids for each distinct vector; ``graph``: the neighbours of every node."""

    vectors: DataFrame
    graph: DataFrame
    length: int
    copies: int


def encoded(vectors: np.ndarray) -> pa.Array:
    """Each row as bytes, scaled so that its greatest component becomes 127 or -127."""
    codes = np.round(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)
    return pa.array([row.tobytes() for row in codes], pa.binary())


def decoded(codes: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes as a matrix with a last row of zeros, and the inverse of each row's norm."""
    held = codes.to_pylist()
    rows = np.frombuffer(b"".join(held), np.int8).reshape(len(held), -1)
    rows = np.concatenate([rows, np.zeros((1, rows.shape[1]), np.int8)]).astype(np.float32 if rows.shape[1] <= 1024 else np.float64)
    return rows, 1 / np.maximum(1, np.linalg.norm(rows, axis=1)).astype(np.float32)


def lists(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The items of a column of lists, and the row each belongs to."""
    column = values.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def as_lists(of: np.ndarray, rows: int, *columns: np.ndarray) -> list[pa.Array]:
    """Columns of lists again: ``of`` says to which of the ``rows`` each item belongs, in order."""
    ends = pa.array(np.searchsorted(of, np.arange(rows + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]


def closest(of: np.ndarray, near: np.ndarray, score: np.ndarray, fresh: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` items of highest score for each ``of``, each neighbour once and as known before if it was."""
    order = np.lexsort((fresh, near, -score, of))
    of, near, score, fresh = of[order], near[order], score[order], fresh[order]
    once = np.r_[True, (of[1:] != of[:-1]) | (near[1:] != near[:-1])][: len(of)]
    of, near, score, fresh = of[once], near[once], score[once], fresh[once]
    kept = np.arange(len(of)) - np.searchsorted(of, of) < k
    return of[kept], near[kept], score[kept], fresh[kept]


def group_of(column: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(groups)).alias("part")


def neighbours_in_cells(nodes: DataFrame, n: int, length: int, rotations: int, k: int, seed: int) -> DataFrame:
    """For each node and random rotation, its ``k`` closest nodes with the same greatest components.

    A cell of more than twice ``CELL_NODES`` nodes is split at random.
    """
    places = 0
    while (2 * length) ** places * CELL_NODES < n:
        places += 1
    rotations = rotations if places else 1

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = [np.linalg.qr(np.random.default_rng(seed + t).normal(size=(length, length)))[0] for t in range(rotations)]
        for batch in batches:
            rows = decoded(batch.column(1))[0][:-1]
            for number, turn in enumerate(turns):
                turned, cell = rows @ turn, np.full(len(rows), number)
                for top in np.argsort(-np.abs(turned), axis=1)[:, :places].T:
                    cell = cell * 2 * length + 2 * top + (turned[np.arange(len(rows)), top] > 0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell * rotations + number)], names=["node", "code", "cell"])

    def compared(cell: pa.Table) -> pa.Table:
        ids, (rows, inverse) = cell["node"].to_numpy(), decoded(cell["code"])
        rows, inverse, most = rows[:-1], inverse[:-1], min(k, len(ids) - 1)
        scores = rows @ rows.T * np.multiply.outer(inverse, inverse)
        np.fill_diagonal(scores, -2)
        best = np.argpartition(-scores, max(0, most - 1), axis=1)[:, :most]
        of = np.repeat(np.arange(len(ids)), most)
        found = as_lists(of, len(ids), ids[best.ravel()], np.take_along_axis(scores, best, 1).ravel().astype(np.float32))
        return pa.table([pa.array(ids), *found], names=["node", "near", "score"])

    cells = staged(nodes.select("node", "code").mapInArrow(placed, "node long, code binary, cell long"), "cells")
    large = cells.groupBy("cell").count().where(F.col("count") > 2 * CELL_NODES)
    large = large.select("cell", F.ceil(F.col("count") / CELL_NODES).alias("splits"))
    split = F.pmod(F.xxhash64("node", "cell"), F.coalesce("splits", F.lit(1)))
    cells = cells.join(large, "cell", "left").select("node", "code", "cell", split.alias("split"))
    return cells.groupBy("cell", "split").applyInArrow(compared, FOUND)


def merged(graph: DataFrame, found: DataFrame, groups: int, k: int, sample: int) -> DataFrame:
    """The graph with what was ``found``, and the neighbours each node names in the next round: new (``young``) and known ones."""

    def merge(known: pa.Table, found: pa.Table) -> pa.Table:
        ids = known["node"].to_numpy()
        order = np.argsort(ids)
        (near, of), (score, _), (fresh, _) = (lists(known[c]) for c in ("near", "score", "fresh"))
        (more, at), (scores, _) = (lists(found[c]) for c in ("near", "score"))
        at = order[np.searchsorted(ids, found["node"].to_numpy(), sorter=order)][at]
        of, near, score, fresh = closest(
            np.r_[of, at], np.r_[near, more].astype(np.int64), np.r_[score, scores].astype(np.float32), np.r_[fresh, at >= 0].astype(bool), k
        )
        drawn = np.lexsort((np.random.default_rng(len(of)).random(len(of)), fresh, of))
        key = 2 * of[drawn] + fresh[drawn]
        chosen = np.zeros(len(of), bool)
        chosen[drawn] = np.arange(len(of)) - np.searchsorted(key, key) < sample
        young, aged = chosen & fresh, chosen & ~fresh
        columns = as_lists(of, len(ids), near, score, fresh & ~chosen)
        columns += as_lists(of[young], len(ids), near[young]) + as_lists(of[aged], len(ids), near[aged])
        names = ["node", "code", "near", "score", "fresh", "young", "aged"]
        return pa.Table.from_arrays([known["node"], known["code"], *columns], names)

    part = group_of("node", groups)
    return graph.select("*", part).groupBy("part").cogroup(found.select("*", part).groupBy("part")).applyInArrow(merge, GRAPH)


def neighbours_of_neighbours(graph: DataFrame, groups: int, k: int, sample: int) -> DataFrame:
    """Compare the neighbours of every node with one another, and list for each the closest it lacked.

    Only pairs with a new neighbour count, the others have met before.  A node
    that very many name as a neighbour hears of ``2 * sample`` of them a round.
    """

    def compare(links: pa.Table, nodes: pa.Table) -> pa.Table:
        ids, (codes, inverse), least = nodes["node"].to_numpy(), decoded(nodes["code"]), nodes["least"].to_numpy()
        sort = np.argsort(ids)
        node, fresh = links["node"].to_numpy(), links["fresh"].to_numpy()
        other = sort[np.searchsorted(ids, links["other"].to_numpy(), sorter=sort)]
        order = np.argsort(node, kind="stable")
        node, fresh, other = np.unique(node[order], return_inverse=True)[1], fresh[order], other[order]
        place, found = np.arange(len(node)) - np.searchsorted(node, node), []
        for begin in range(0, node[-1] + 1 if len(node) else 0, 256):
            a, b = np.searchsorted(node, [begin, begin + 256])
            members = np.full((node[b - 1] - begin + 1, place[a:b].max() + 1), -1)
            new = np.zeros(members.shape, bool)
            at = node[a:b] - begin, place[a:b]
            members[at], new[at] = other[a:b], fresh[a:b]
            rows = codes[members]
            scores = rows @ rows.transpose(0, 2, 1) * (inverse[members][:, :, None] * inverse[members][:, None, :])
            one, two = members[:, :, None], members[:, None, :]
            closer = (new[:, :, None] | new[:, None, :]) & (scores > least[one]) & (one != two) & (one >= 0) & (two >= 0)
            which, i, j = np.nonzero(closer)
            found.append((members[which, i], members[which, j], scores[which, i, j].astype(np.float32)))
        of, near, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.empty((3, 0), np.int64)
        of, near, score, _ = closest(of, near, score, np.ones(len(of), bool), k)
        rows, of = np.unique(of, return_inverse=True)
        return pa.table([pa.array(ids[rows]), *as_lists(of, len(rows), ids[near], score.astype(np.float32))], names=["node", "near", "score"])

    named = graph.select("node", F.explode("young").alias("other"), F.lit(True).alias("fresh"))
    named = named.union(graph.select("node", F.explode("aged").alias("other"), F.lit(False).alias("fresh")))
    order = Window.partitionBy("other", "fresh").orderBy(F.xxhash64("node", "other"), "node")
    heard = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
    heard = heard.select(F.col("other").alias("node"), F.col("node").alias("other"), "fresh")
    links = staged(named.union(heard).groupBy("node", "other").agg(F.max("fresh").alias("fresh")).select("*", group_of("node", groups)), "links")
    least = F.when(F.size("score") >= k, F.array_min("score")).otherwise(F.lit(-2)).cast("float")
    nodes = graph.select("node", "code", least.alias("least"))
    wanted = links.select(F.col("part").alias("for_part"), F.col("other").alias("node")).distinct()
    nodes = wanted.join(nodes, "node")
    return links.groupBy("part").cogroup(nodes.groupBy("for_part")).applyInArrow(compare, FOUND)


def build_graph(
    rows: DataFrame, neighbours: int = 40, sample: int = 16, rotations: int = 12, rounds: int = 3, copies: int = 6, seed: int = 7
) -> NeighbourGraph:
    """Index every row of ``rows`` (``vec_id``, ``embedding``); equal vectors are one node, with its ``copies`` smallest ids.

    Null ids and vectors, zero vectors and those with null or non-finite
    components take no part.  Repeated rows count once.
    """
    rows, length = usable_vectors(rows.select("vec_id", "embedding"))
    rows = rows.where(F.exists("embedding", lambda x: x != 0)).distinct()
    same = Window.partitionBy("embedding")
    few = rows.withColumn("place", F.row_number().over(same.orderBy("vec_id"))).where(F.col("place") <= copies)
    vectors = staged(few.select(F.min("vec_id").over(same).alias("node"), "vec_id", "embedding"), "vectors")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0), encoded(matrix(batch.column(1), length))], names=["node", "code"])

    nodes = vectors.where("node = vec_id").select("node", "embedding").dropDuplicates(["node"])
    nodes = staged(nodes.mapInArrow(code, "node long, code binary"), "nodes")
    n = nodes.count()
    groups = max(1, round(n / GROUP_NODES))
    empty = [F.array().cast(kind).alias(name) for name, kind in (x.split() for x in GRAPH.split(", ")[2:])]
    found = neighbours_in_cells(nodes, n, length, rotations, neighbours // 2, seed)
    graph = staged(merged(nodes.select("*", *empty), found, groups, neighbours, sample), "graph")
    for _ in range(rounds):
        found = neighbours_of_neighbours(graph, groups, neighbours, sample)
        graph = staged(merged(graph, found, groups, neighbours, sample), "graph")
    return NeighbourGraph(vectors, graph.select("node", "code", "near"), length, copies)


def search(index: NeighbourGraph, queries: DataFrame, k: int = 5, beam: int = 80) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``queries`` (``query_id``, ``embedding``), its own id left out.

    A query starts at its own vector if the index has it, else at 64 random
    ones.  Every hop visits the neighbours of all its ``beam`` closest nodes not
    yet visited, until none is left.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine of the original vectors; nearest first,
    ties to the smaller id.  Queries without a usable vector give no rows.
    """
    if k >= index.copies:
        raise ValueError("the index keeps too few ids of equal vectors for so many neighbours")
    queries = queries.select(F.col("query_id").alias("vec_id"), "embedding")
    queries = usable_vectors(queries)[0].where((F.size("embedding") == index.length) & F.exists("embedding", lambda x: x != 0)).distinct()
    graph, length, groups = index.graph, index.length, max(1, round(queries.count() / GROUP_QUERIES))
    entries = [r["node"] for r in graph.select("node").orderBy(F.xxhash64("node")).limit(64).collect()]
    own = index.vectors.where("node = vec_id").select("node", "embedding")
    starts = F.when(F.col("node").isNull(), F.array(*map(F.lit, entries)).cast("array<long>")).otherwise(F.array("node"))
    queries = staged(queries.join(own, "embedding", "left").select("vec_id", "embedding", starts.alias("near")), "queries")

    def begun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, near = encoded(matrix(batch.column(1), length)), batch.column(2)
                flat = len(near.flatten())
                score, opened = (pa.ListArray.from_arrays(near.offsets, x) for x in (pa.array(np.full(flat, -2, np.float32)), pa.array(np.ones(flat, bool))))
                yield pa.RecordBatch.from_arrays([batch.column(0), codes, near, score, opened], names=[c.split()[0] for c in BEAM.split(", ")])

    def hop(state: pa.Table, nodes: pa.Table) -> pa.Table:
        names = [c.split()[0] for c in BEAM.split(", ")]
        if not len(nodes):  # every search of this group has ended
            return state.select(names)
        ids, (codes, inverse) = nodes["node"].to_numpy(), decoded(nodes["code"])
        sort, reached = np.argsort(ids), dict(zip(ids.tolist(), nodes["near"].to_pylist(), strict=True))
        wanted, own = decoded(state["code"])
        rows = []
        for i, (near, score, opened) in enumerate(zip(*(state[c].to_pylist() for c in ("near", "score", "open")), strict=True)):
            known = {x: s for x, s, o in zip(near, score, opened, strict=True) if not o}
            visit = {x for x, o in zip(near, opened, strict=True) if o}
            seen = np.array(sorted(visit.union(*(reached[x] or () for x in visit)) - known.keys()), np.int64)
            at = sort[np.searchsorted(ids, seen, sorter=sort)]
            scores = codes[at] @ wanted[i] * inverse[at] * own[i]
            found = [*((s, x, False) for x, s in known.items()), *((s, x, x not in visit) for x, s in zip(seen.tolist(), scores.tolist(), strict=True))]
            rows.append(sorted(found, key=lambda f: (-f[0], f[1]))[:beam])
        columns = [pa.array([[f[i] for f in row] for row in rows], kind) for i, kind in
                   ((1, pa.list_(pa.int64())), (0, pa.list_(pa.float32())), (2, pa.list_(pa.bool_())))]
        return pa.Table.from_arrays([state["query_id"], state["code"], *columns], names)

    state = staged(queries.mapInArrow(begun, BEAM), "beams")
    part = group_of("query_id", groups)
    while state.where(F.exists("open", lambda x: x)).count():
        visits = state.select(part, F.explode(F.expr("filter(near, (x, i) -> open[i])")).alias("node")).distinct()
        visits = staged(visits.join(graph.select("node", "near"), "node"), "visits")
        seen = visits.select("part", F.explode(F.concat("near", F.array("node"))).alias("node")).distinct()
        nodes = seen.join(graph.select("node", "code"), "node").join(visits, ["part", "node"], "left")
        state = staged(state.select("*", part).groupBy("part").cogroup(nodes.groupBy("part")).applyInArrow(hop, BEAM), "beams")
    pairs = state.select("query_id", F.explode("near").alias("node"))
    pairs = pairs.join(index.vectors, "node").where("vec_id != query_id")
    pairs = pairs.join(queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("wanted")), "query_id")
    product = "aggregate(zip_with({0}, {1}, (x, y) -> cast(x as double) * y), 0D, (s, x) -> s + x)"
    cosine = F.expr(f"{product.format('wanted', 'embedding')} / (sqrt({product.format('wanted', 'wanted')}) * sqrt({product.format('embedding', 'embedding')}))")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = pairs.select("query_id", "vec_id", cosine.alias("score")).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
