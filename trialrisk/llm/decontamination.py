"""Benchmark decontamination: find the words of a corpus that repeat a passage of a benchmark."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.staging import WORD_BYTES, utf8

HITS = "struct<n_words:int,hits:array<int>,items:array<bigint>>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


@dataclass(frozen=True)
class WindowIndex:
    """The item windows of one block, found by the rarest word of each.

    ``numbers`` numbers the words.  Windows are rows of word numbers, padded
    with -2, sorted by the number of their rarest word; ``first`` gives the
    rows of a word, ``place`` where it stands in the window.
    """

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    place: np.ndarray
    items: np.ndarray
    named: np.ndarray
    first: np.ndarray

    @classmethod
    def build(cls, texts: list[tuple[int | None, list[bytes]]], window: int, counts: dict[bytes, int]) -> WindowIndex:
        """Index the windows of ``texts`` (item id, words); ``counts`` says how common a word is in the corpus."""
        numbers = {w: i for i, w in enumerate(sorted({w for _, words in texts for w in words}))}
        found = {}
        for item, words in texts:
            for at in range(max(1, len(words) - window + 1)) if words else ():
                part = words[at : at + window]
                place = min(range(len(part)), key=lambda i: (counts.get(part[i], 0), part[i]))
                found[(item, *(numbers[w] for w in part))] = (numbers[part[place]], place)
        rows = sorted(found, key=lambda k: found[k][0])
        windows = np.full((len(rows), window), -2, np.int32)
        for i, (_, *part) in enumerate(rows):
            windows[i, : len(part)] = part
        rarest = np.array([found[k][0] for k in rows], np.int64)
        return cls(
            numbers,
            windows,
            np.array([len(k) - 1 for k in rows], np.int64),
            np.array([found[k][1] for k in rows], np.int64),
            np.array([k[0] or 0 for k in rows], np.int64),
            np.array([k[0] is not None for k in rows], bool),
            np.searchsorted(rarest, np.arange(len(numbers) + 1)),
        )

    def search(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words inside any occurrence of a window, and the ids of the items that occur."""
        width = self.windows.shape[1]
        text = np.full(len(words) + width, -1, np.int32)
        text[: len(words)] = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        known = np.flatnonzero(text >= 0)
        begin, end = self.first[text[known]], self.first[text[known] + 1]
        known, begin, n = known[end > begin], begin[end > begin], (end - begin)[end > begin]
        row = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = np.repeat(known, n) - self.place[row]
        fits = (start >= 0) & (start + self.lengths[row] <= len(words))
        row, start = row[fits], start[fits]
        same = np.ones(len(row), bool)
        for i in range(width):
            same[same] = (text[start[same] + i] == self.windows[row[same], i]) | (self.lengths[row[same]] <= i)
        row, start = row[same], start[same]
        edges = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + self.lengths[row], minlength=len(words) + 1)
        return np.flatnonzero(np.cumsum(edges) > 0), np.unique(self.items[row][self.named[row]])


def corpus_counts(documents: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents; absent words are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = Counter(), shared.value
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(filter(known.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )

    rows = documents.select(F.col("text").cast("binary")).mapInArrow(counted, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32_000_000) -> Column:
    """Where each text of ``documents`` repeats a text of ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window, one without words none.  The result is a column over
    ``documents``: a struct of ``n_words``, ``hits`` (positions of the words
    inside any occurrence of a window) and ``items`` (ids of the items with
    such a window).  A null text has no words; an item without an id marks
    words but is not listed; repeated items count once.

    Only the rarest word of a window, by its count in the whole corpus, is
    looked up; its place fixes where the window would begin and whether the
    text is long enough, and all words are then compared.  The benchmark is
    sent to the tasks in blocks of about ``block_bytes``, which they hold
    together, so it has to fit in their memory.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = rows.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toArrow()
        texts = [(i, words_of(t)) for i, t in zip(rows.column(0).to_pylist(), utf8(rows.column(1)), strict=True)]
        counts = corpus_counts(documents, {w for _, words in texts for w in words})
        index = WindowIndex.build(texts, window, counts)
        found.append(_search(documents.sparkSession.sparkContext.broadcast(index))(F.col("text").cast("binary")))
    hits, items = found[0]["hits"], found[0]["items"]
    for other in found[1:]:
        hits, items = F.array_union(hits, other["hits"]), F.array_union(items, other["items"])
    return found[0] if blocks == 1 else F.struct(found[0]["n_words"].alias("n_words"), hits.alias("hits"), items.alias("items"))


def _search(shared):
    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        sizes, hits, items = [], [], []
        for text in utf8(texts):
            words = words_of(text)
            at, which = shared.value.search(words)
            sizes.append(len(words))
            hits.append(at)
            items.append(which)
        columns = [pa.array(sizes, pa.int32()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, names=["n_words", "hits", "items"])

    return search.asNondeterministic()
