"""Shards of near-equal bytes, cut by a histogram sort."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.staging import running_total, staged

FIRST_BITS, MORE_BITS = 16, 8


def byte_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``rows`` (``_key`` long, ``_size``) into ``shards`` parts of near-equal size.

    Each pass counts the exact bytes below every candidate boundary: 65,536 of
    them in the first pass, 256 for each open cut after it.  A cut whose range
    still holds more than ``tolerance`` of a shard is probed more finely in the
    next pass.
    """
    total = rows.agg(F.sum("_size")).first()[0] or 0
    targets = {cut: total * cut / shards for cut in range(1, shards)}
    splitters: dict[int, int] = {}
    bits, opened = FIRST_BITS, {}
    while len(splitters) < len(targets):
        part = rows.where(F.shiftright("_key", 64 - bits + MORE_BITS).isin(list(opened))) if opened else rows
        sizes = part.groupBy(F.shiftright("_key", 64 - bits).alias("at")).agg(F.sum("_size").alias("size")).collect()
        parents, opened = opened, {}
        for parent, inside in groupby(sorted(sizes), key=lambda r: r["at"] >> MORE_BITS if parents else None):
            below = parents.get(parent, 0)
            for at, size in inside:
                for cut, target in targets.items():
                    if cut not in splitters and below <= target < below + size:
                        if size > tolerance * total / shards and bits + MORE_BITS <= 64:
                            opened[at] = below
                        else:
                            splitters[cut] = (at + (2 * (target - below) > size)) << (64 - bits)
                below += size
        if not opened:
            break
        bits += MORE_BITS
    return [min(splitters.get(cut, 0), (1 << 63) - 1) for cut in targets]


def shard_by_bytes(rows: DataFrame, size: str, shards: int = 40, tolerance: float = 0.001, seed: int = 42) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Rows are ordered by a hash of ``doc_id``, so a shard is a random mix.
    Rows that share an id, or have none, are told apart by their place in the
    input, so many of them can still be cut.  The shards' sums of column
    ``size`` differ by ``tolerance`` and one row at most.  After the cuts are
    known, the rows move once.  An empty table gives no rows.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(0xFFFF))
    key = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit(~0xFFFF)).bitwiseOR(place)
    rows = staged(rows.select("*", key.alias("_key"), F.col(size).cast("long").alias("_size"), F.lit(1).alias("_one")), "keys")
    splitters = byte_splitters(rows, shards, tolerance)
    shard = sum((F.col("_key") >= F.lit(s)).cast("int") for s in splitters) if splitters else F.lit(0)
    placed = running_total(rows.withColumn("shard", shard), ["_key"], "_one", "_place")
    starts = {r["shard"]: r["start"] for r in placed.groupBy("shard").agg(F.min("_place").alias("start")).collect()}
    start = F.array(*[F.lit(starts.get(s, 0)).cast("long") for s in range(shards)])[F.col("shard")]
    return placed.withColumn("slot", F.col("_place") - start).drop("_key", "_size", "_one", "_place")
