"""Near-duplicate documents: SimHash fingerprints linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.components import connected_components
from trialrisk.llm.staging import staged, utf8

HASH_SEED = 42
HASH_BLOCK = 65_536


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased; words are split at ASCII white space.  A bit is 1 if
    it is set in over half the hashes of the shingles, repeats included.  A
    text of fewer words is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + size + 1))
    starts = [0, *(end + 1 for end in ends)]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        bits = np.unpackbits(hashes[at : at + HASH_BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """A metric tree over fingerprints: children are keyed by their Hamming distance to the parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node, children = self.root
        while distance := (node ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            node, children = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All stored fingerprints at ``radius`` or fewer bits, following only edges that can lead to one."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            node, children = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            open_nodes += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        return found


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` bits among the fingerprints of one shard: one per member at most."""
    tree, parent = BKTree(members[0]), {members[0]: members[0]}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in members[1:]:
        near = {root(other) for other in tree.within(value, radius)}
        parent[value] = least = min({value, *near})
        for other in near:
            parent[other] = least
        tree.add(value)
    return [(x, root(x)) for x in members if root(x) != x]


def near_duplicate_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) whose closure equals that of all pairs within ``radius`` bits.

    Two fingerprints at ``radius`` bits differ in ``radius`` of their eight
    bytes at most.  Each is dealt to one shard for every choice of that many
    bytes, keyed by the other bytes, so a pair always meets, and a shard holds
    65,536 fingerprints at most with a radius of 2, however large a group of
    near copies is.  Every shard searches its own BK-tree.
    """
    if not 1 <= radius <= 3:
        raise ValueError("the radius is 1 to 3 bits")
    keys = []
    for number, left_out in enumerate(combinations(range(8), radius)):
        mask = (1 << 64) - 1
        for byte in left_out:
            mask ^= 0xFF << 8 * byte
        tag = number << 8 * left_out[0]
        signed = [x - (1 << 64) if x >> 63 else x for x in (mask, tag)]
        keys.append(F.col("fingerprint").bitwiseAND(F.lit(signed[0])).bitwiseOR(F.lit(signed[1])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 2), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            rows = np.concatenate([rest, rows])
            last = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            yield linked(rows[:last])
            rest = rows[last:]
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(rows)]
        values, out = rows[:, 1].view(np.uint64), []
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            out += shard_links(values[a:b].tolist(), radius)
        pairs = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    dealt = fingerprints.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def grouped_copies(documents: DataFrame, shingle_words: int = 3, radius: int = 2, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint``, the ``carried`` columns (of type long), ``root`` and ``component_id`` of every row.

    Rows of one group share ``root``, the least fingerprint that their links
    reach, also where ids are null or repeated; ``component_id`` is the group's
    smallest id.
    """
    names = ["doc_id", "fingerprint", *carried]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), *batch.columns[2:]], names=names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *carried)
    rows = staged(rows.mapInArrow(hashed, ", ".join(f"{name} long" for name in names)), "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(near_duplicate_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    members = staged(distinct.join(members, "fingerprint"), "linked-fingerprints")
    named = members.groupBy("root").agg(F.min("first_id").alias("least_id"))
    members = members.join(named, "root").select("fingerprint", "root", "least_id")
    groups = distinct.join(members, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("least_id", "first_id").alias("component_id")
    )
    return rows.join(staged(groups, "groups"), "fingerprint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``radius`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of the group.  Null
    and empty texts have fingerprint zero and are linked like any other.  A
    null id gets the group of its text and never names one; equal rows stay.
    An empty table gives no rows.  Other columns are ignored.
    """
    return grouped_copies(documents, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
