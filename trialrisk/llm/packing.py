"""Pack documents into training sequences of a fixed length with a grouping genetic algorithm."""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.staging import staged
from trialrisk.llm.token_ids import ENCODED_ROWS, encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
Bins = list[list[int]]


def cut_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of every row: one, or more of ``capacity`` ids if the text with its closing id is longer."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_column
        for batch in (b.slice(at, ENCODED_ROWS) for b in batches for at in range(0, len(b), ENCODED_ROWS)):
            tokens, rows = encode(batch.column(1), end_id), []
            ends, ids = tokens.offsets.to_pylist(), tokens.values.to_numpy()
            for doc_id, first, end in zip(batch.column(0).to_pylist(), ends, ends[1:], strict=False):
                for piece, at in enumerate(range(first, end, capacity)):
                    part = ids[at : min(at + capacity, end)]
                    rows.append((doc_id, piece, at - first, len(part), zlib.crc32(part)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[c.split()[0] for c in PIECES.split(", ")]
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(bins: Bins, pieces: list[int], lengths: list[int], capacity: int) -> Bins:
    """Put each piece, in the given order, into the fullest bin that has room for it."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for bin_ in bins:
        room = capacity - sum(lengths[i] for i in bin_)
        by_room[room].append(bin_)
        rooms |= 1 << room
    bins = list(bins)
    for piece in pieces:
        length = lengths[piece]
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, []
            bins.append(bin_)
        bin_.append(piece)
        by_room[room - length].append(bin_)
        rooms |= 1 << (room - length)
    return bins


def fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Smaller is better: fewer bins, then space gathered in few of them."""
    size = lengths.__getitem__
    return len(bins), -sum([sum(map(size, b)) ** 2 for b in bins])


def crossover(one: Bins, other: Bins, lengths: list[int], capacity: int, dice: random.Random) -> Bins:
    """Inject about half of the full bins of ``other`` into ``one``, and keep the full bins of ``one`` that they leave whole.

    All other pieces are put back by best fit, longest first with the order
    shaken: mostly a little, now and then a lot.
    """
    size = lengths.__getitem__
    injected = [b for b in other if dice.random() < 0.5 and sum(map(size, b)) == capacity]
    taken = {i for b in injected for i in b}
    whole, displaced = [], []
    for b in one:
        if sum(map(size, b)) == capacity and taken.isdisjoint(b):
            whole.append(b)
        else:
            displaced += b
    noise = 0.2 * capacity * dice.random() ** 4
    displaced = sorted([i for i in displaced if i not in taken], key=lambda i: noise * dice.random() - lengths[i])
    return injected + whole + best_fit([], displaced, lengths, capacity)


def evolve(elites: list[Bins], lengths: list[int], capacity: int, population: int, generations: int, seed: int) -> Bins:
    """The best solution of one island, from ``elites`` and fresh best-fit solutions.

    The first of island 0 takes the pieces longest first, so the result is never
    worse than plain best fit; all others start from shaken orders.  The island
    ends early only with a solution that no other can beat.  Pieces that fill a
    bin by themselves stay out of the search.
    """
    dice = random.Random(seed)
    alone = [[i] for i, length in enumerate(lengths) if length == capacity]
    shared = [i for i, length in enumerate(lengths) if length < capacity]
    least = math.ceil(sum(lengths) / capacity) - len(alone)
    people = [[b for b in bins if lengths[b[0]] < capacity] for bins in elites]
    while len(people) < population and all(len(bins) > least for bins in people):
        noise = 0.02 * capacity if people or seed else 0
        people.append(best_fit([], sorted(shared, key=lambda i: noise * dice.random() - lengths[i]), lengths, capacity))
    people = [(fitness(bins, lengths), bins) for bins in people]
    people.sort(key=itemgetter(0))
    for _ in range(generations):
        if len(people[0][1]) <= least:
            break
        (_, one), (_, other) = dice.sample(people, 2)
        child = crossover(one, other, lengths, capacity, dice)
        people = sorted([*people, (fitness(child, lengths), child)], key=itemgetter(0))[:population]
    return people[0][1] + alone


def pack_sequences(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 0,
    block_pieces: int = 4096,
    islands: int = 3,
    population: int = 8,
    generations: int = 100,
) -> DataFrame:
    """Pack all rows (``doc_id``, ``text``) into as few sequences of ``capacity`` token ids as it can.

    Each text is closed by ``end_id``; a null text is only that.  Only longer
    texts are cut.  Returns per piece: ``doc_id``, ``piece``, ``start`` (ids of
    the text before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence.  Repeated rows are packed each; an empty table
    gives no rows.

    The pieces are dealt at random into blocks of about ``block_pieces``, which
    costs a partly filled sequence per block.  Every block is evolved on
    ``islands`` islands for up to ``generations`` children each; their best
    solutions then migrate to one another and evolve together as long.
    """
    pieces = staged(cut_pieces(documents, vocabulary, capacity, end_id), "pieces")
    blocks = max(1, round(pieces.count() / block_pieces))
    row = F.monotonically_increasing_id()
    pieces = staged(pieces.withColumn("row", row).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))), "blocks")

    def island(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lengths = rows.sort_by("row").column("length").to_pylist()
        best = evolve([], lengths, capacity, population, generations, key[1].as_py())
        where = np.empty(len(lengths), np.int32)
        for number, bin_ in enumerate(best):
            where[bin_] = number
        return pa.table({"block": [key[0].as_py()], "bins": pa.array([where], pa.list_(pa.int32()))})

    def migrate(key: tuple[pa.Scalar, ...], rows: pa.Table, elites: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        lengths, people = rows.column("length").to_pylist(), []
        for where in elites.column("bins").to_pylist():
            bins: Bins = [[] for _ in range(max(where) + 1)]
            for i, number in enumerate(where):
                bins[number].append(i)
            people.append(bins)
        best = evolve(people, lengths, capacity, max(population, islands), generations, islands)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for number, bin_ in enumerate(best):
            sizes = [lengths[i] for i in bin_]
            sequence[bin_], offset[bin_] = key[0].as_py() << 32 | number, np.cumsum(sizes) - sizes
        rows = rows.drop_columns(["row", "block"])
        return rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.select("block", F.explode(F.array(*map(F.lit, range(islands)))).alias("island"), "row", "length")
    elites = staged(dealt.groupBy("block", "island").applyInArrow(island, "block long, bins array<int>"), "elites")
    packed = pieces.groupBy("block").cogroup(elites.groupBy("block"))
    return packed.applyInArrow(migrate, PIECES + ", sequence_id long, offset long")
