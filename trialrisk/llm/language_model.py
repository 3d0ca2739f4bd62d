"""A maximum-entropy language model over words, with hashed context features and a class-factored softmax.

The chance of a word is the chance of its class, given the words before it,
times the chance of the word within its class, given the same words:

    P(word | context) = P(class | context) * P(word | class, context)

Both factors are chains of choices among at most 8 outcomes, and each choice is
a softmax over its bias plus the weights of all context features.  The 64
classes form 8 groups of 8; a word's class comes from its last two bytes, so
any word has one.  The words of a class form a Huffman tree, so common words
cost few choices.  Context features are the word before (a bigram) and the
words two to four places before (skips), hashed together with the choice into
a table whose size follows the number of distinct words.

The words beyond the most common ones are one outcome of their class, and share
its chance by their counts; words never seen in training get a share too, so
the chances sum to 1.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.staging import Known, staged, utf8

END = b"\n"
CLASSES, LAGS = 64, 4
GROUP = 8
STEP_TOKENS = 8_192
SLICE_ROWS = 8_192
UNSEEN = 0.1
#: Odd factors that spread the word at each place before, and the choice, over the table.
PLACE_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
CHOICE_FACTOR = np.uint32(0x165667B1)


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-cased words, split at ASCII white space, and one end mark."""
    return [*text.lower().split(), END]


def class_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


class Vocabulary:
    """The choices that lead to each symbol: first one symbol per class for its rarer words, then the common words.

    ``counts`` has the common words, and ``class_sums`` the counts of all words
    of each class, with ``UNSEEN`` added for every word and for the unseen ones.
    """

    def __init__(self, counts: dict[bytes, int], class_sums: np.ndarray):
        self.symbols = {word: number for number, word in enumerate(counts, CLASSES)}
        self.rest = class_sums.astype(np.float64)
        leaves = [[] for _ in range(CLASSES)]
        for word, number in self.symbols.items():
            leaves[class_of(word)].append((counts[word] + UNSEEN, number))
        for c, own in enumerate(leaves):
            self.rest[c] = max(UNSEEN, self.rest[c] - sum(n for n, _ in own))
            own.append((self.rest[c], c))
        nodes = [[] for _ in range(1 + CLASSES // GROUP)]
        for c, own in enumerate(leaves):
            nodes[1 + c // GROUP].append(_tree(own, nodes))
        nodes[0] = [(sum(n for n, _ in nodes[1 + g]), -2 - g) for g in range(CLASSES // GROUP)]
        self.bias = np.full((len(nodes), GROUP), -60, np.float32)
        paths, reached = [()] * (CLASSES + len(counts)), [(0, ())]
        while reached:
            node, path = reached.pop()
            total = sum(n for n, _ in nodes[node])
            for outcome, (n, child) in enumerate(nodes[node]):
                self.bias[node, outcome] = np.log(n / total)
                longer = (*path, node * GROUP + outcome)
                if child < 0:
                    reached.append((-1 - child, longer))
                else:
                    paths[child] = longer
        self.length = np.fromiter(map(len, paths), np.int64, len(paths))
        self.start = np.cumsum(self.length) - self.length
        self.steps = np.fromiter((x for path in paths for x in path), np.int64, self.length.sum())

    def coded(self, word: bytes) -> int:
        """Symbol and hash of a word in one number."""
        number = self.symbols.get(word)
        return (class_of(word) if number is None else number) << 32 | zlib.crc32(word)

    def choices(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all choices that lead to the symbols: the symbol's place, the choice's number and what was chosen."""
        length = self.length[symbols]
        of = np.repeat(np.arange(len(symbols)), length)
        steps = self.steps[np.arange(len(of)) + np.repeat(self.start[symbols] - np.cumsum(length) + length, length)]
        return of, steps // GROUP, steps % GROUP


def _tree(leaves: list[tuple[float, int]], nodes: list) -> tuple[float, int]:
    """Join the rarest first until one is left; a new node ``k`` of ``nodes`` is named ``-1 - k``."""
    heapify(leaves)
    width = (len(leaves) - 2) % (GROUP - 1) + 2
    while len(leaves) > 1:
        nodes.append([heappop(leaves) for _ in range(width)])
        heappush(leaves, (sum(n for n, _ in nodes[-1]), -len(nodes)))
        width = GROUP
    return leaves[0]


@dataclass
class WordModel:
    """Weights of the hashed context features, a power of two of rows, and then of each choice's bias."""

    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def from_counts(cls, vocabulary: Vocabulary, table_bits: int) -> WordModel:
        """The model that ignores the context and knows the counts."""
        return cls(vocabulary, np.concatenate([np.zeros((1 << table_bits, GROUP), np.float32), vocabulary.bias]))

    def rows(self, features: np.ndarray, of: np.ndarray, choice: np.ndarray) -> list[np.ndarray]:
        """The rows of the weights that vote on each choice: one per context feature, and the bias."""
        size = len(self.weights) - len(self.vocabulary.bias)
        shift, mixed = np.uint32(33 - size.bit_length()), choice.astype(np.uint32) * CHOICE_FACTOR
        return [*(((f[of] + mixed) >> shift).astype(np.int64) for f in features), size + choice]

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        """Unscaled log-chance of each outcome of each choice, from -60 to 60."""
        logits = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            logits += self.weights.take(row, axis=0)
        return np.clip(logits, -60, 60, out=logits)

    def log10_chances(self, features: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Log-chance of the symbol that came, for each column of ``features`` (a row per lag)."""
        of, choice, came = self.vocabulary.choices(symbols)
        logits = self.logits(self.rows(features, of, choice))
        chosen = logits[np.arange(len(came)), came].astype(np.float64)
        chosen -= np.log(np.exp(logits, out=logits) @ np.ones(GROUP, np.float32))
        return np.bincount(of, chosen, len(symbols)) / np.log(10)

    def learn(self, features: np.ndarray, symbols: np.ndarray, squares: np.ndarray, rate: float) -> None:
        """One adaptive gradient step along the touched weights; ``squares`` holds the squared slopes of each row so far."""
        of, choice, came = self.vocabulary.choices(symbols)
        rows = self.rows(features, of, choice)
        error = self.logits(rows)
        np.exp(error, out=error)
        error /= (error @ np.ones(GROUP, np.float32))[:, None]
        error[np.arange(len(came)), came] -= 1
        places, last = np.arange(len(came), dtype=np.int32), np.empty(len(self.weights), np.int32)
        whole_rows = self.weights.view(f"V{GROUP * 4}")[:, 0]
        for row in rows:
            # The last choice that a row of weights votes on gathers the slopes of the others.
            last[row] = places
            heir = last.take(row)
            other, kept = np.flatnonzero(heir != places), np.flatnonzero(heir == places)
            slope = error.copy()
            cells = heir.take(other).astype(np.int64)[:, None] * GROUP + np.arange(GROUP)
            np.add.at(slope.reshape(-1), cells.reshape(-1), error.take(other, axis=0).reshape(-1))
            slope, seen = slope.take(kept, axis=0), row.take(kept)
            squares[seen] = square = squares.take(seen) + np.einsum("ij,ij->i", slope, slope)
            slope *= (rate / np.sqrt(square))[:, None]
            moved = self.weights.take(seen, axis=0) - slope
            np.put(whole_rows, seen, moved.view(whole_rows.dtype)[:, 0])


def contexts(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Context features and symbols of all tokens of some texts; places before a text's start are hash 0."""
    gap = np.full(LAGS, -1, np.int64)
    line = np.concatenate([x for code in codes for x in (gap, code)])
    at = np.flatnonzero(line >= 0)
    hashes = np.where(line >= 0, line, 0).astype(np.uint32)
    return np.stack([hashes[at - lag] * PLACE_FACTORS[lag - 1] for lag in range(1, LAGS + 1)]), line[at] >> 32


def coded(texts: Iterator[bytes], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The tokens of each text as numbers of symbol and hash."""
    codes = Known(vocabulary.coded, 150_000)
    for text in texts:
        words = tokens_of(text)
        yield np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def gathered(codes: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and symbols of coded texts, in steps of about ``STEP_TOKENS`` tokens."""
    held, n = [], 0
    for code in codes:
        held.append(code)
        n += len(code)
        if n >= STEP_TOKENS:
            yield from _steps(*contexts(held))
            held, n = [], 0
    if held:
        yield from _steps(*contexts(held))


def _steps(features: np.ndarray, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(symbols), 2 * STEP_TOKENS):
        yield features[:, at : at + 2 * STEP_TOKENS], symbols[at : at + 2 * STEP_TOKENS]


def train_words(documents: DataFrame, vocabulary: Vocabulary, table_bits: int, rounds: int = 2, rate: float = 0.3) -> WordModel:
    """Fit the model on every row of ``documents``, each seen once.

    The rows are dealt to ``rounds`` rounds by the hash of their id.  In a
    round two tasks per core follow the gradient over their own texts from the
    shared weights.  They return the weights they moved in slices of the table,
    and each slice is averaged by itself, so no task holds the results of
    others whole.  What is averaged follows the cluster, not the corpus, and
    the driver gets one set of weights.
    """
    model, context = WordModel.from_counts(vocabulary, table_bits), documents.sparkSession.sparkContext
    words = context.broadcast(vocabulary)
    for turn in range(rounds):
        shared = context.broadcast(model.weights)

        def learnt(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, squares = WordModel(words.value, shared.value.copy()), np.ones(len(shared.value), np.float32)
            texts = (t for batch in batches for t in utf8(batch.column(0)))
            for features, symbols in gathered(coded(texts, words.value)):
                own.learn(features, symbols, squares, rate)
            squares -= 1
            for at in range(0, len(squares), SLICE_ROWS):
                part = squares[at : at + SLICE_ROWS]
                if part.any():
                    moved = own.weights[at : at + SLICE_ROWS].astype(np.float16)
                    columns = [pa.array([at], pa.int32()), pa.array([moved.tobytes()]), pa.array([part.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, names=["at", "weights", "squares"])

        rows = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select(F.col("text").cast("binary"))
        slices = rows.coalesce(2 * context.defaultParallelism).mapInArrow(learnt, "at int, weights binary, squares binary")
        means = slices.groupBy("at").applyInArrow(mean_slice, "at int, weights binary").toArrow()
        for at, weights in zip(*means.columns, strict=True):
            mean = np.frombuffer(weights.as_buffer(), np.float16).reshape(-1, GROUP)
            np.copyto(model.weights[at.as_py() : at.as_py() + len(mean)], mean, where=~np.isnan(mean))
        shared.unpersist()
    return model


def mean_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One slice of the weights from all tasks' versions of it, each row in proportion to its squared slopes.

    Rows that no task has moved are not a number.
    """
    total = weighted = at = None
    for batch in batches:
        for place, weights, squares in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            share = np.frombuffer(squares, np.float32).astype(np.float64)[:, None]
            own = np.frombuffer(weights, np.float16).reshape(-1, GROUP) * share
            at, total, weighted = place, share if total is None else total + share, own if weighted is None else weighted + own
    mean = np.divide(weighted, total, out=np.full(weighted.shape, np.nan), where=total > 0)
    yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([mean.astype(np.float16).tobytes()])], names=["at", "weights"])


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every distinct token of all rows, the end marks included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(tokens_of(text))
                if len(counts) > 300_000:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    rows = documents.select(F.col("text").cast("binary")).mapInArrow(counted, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, training: DataFrame, head_words: int = 100_000, most_table_bits: int = 20) -> DataFrame:
    """Score every row of ``documents`` with a model learnt from all rows of ``training``.

    Returns per row ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    smoothed word counts) and ``score`` (under the model).  Null and empty
    texts are only an end mark.  Repeated rows stay, an empty table gives no
    rows, and without training text every word is unseen.

    The ``head_words`` most common words have outcomes of their own, and their
    counts are sent to the tasks; the tokens of all others meet their counts in
    a join, one row per text and word.  The table of context weights has a row
    for every two to four distinct words, up to 2 to the power
    ``most_table_bits``: each task holds it in memory, 32 bytes a row.
    """
    counts = staged(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    group = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(CLASSES))
    sums = {r["c"]: r["n"] for r in counts.groupBy(group.alias("c")).agg(F.sum(F.col("n") + UNSEEN).alias("n")).collect()}
    head = {bytes(w): n for w, n in counts.orderBy(F.desc("n"), "word").limit(head_words).collect()}
    vocabulary = Vocabulary(head, np.array([sums.get(c, 0.0) + UNSEEN for c in range(CLASSES)]))
    model = train_words(training, vocabulary, min(most_table_bits, max(14, int(distinct).bit_length() - 2)))
    head_log, rest_log = np.log10(np.array([*head.values()]) + UNSEEN), np.log10(vocabulary.rest)
    shared = documents.sparkSession.sparkContext.broadcast((model, head_log, rest_log))
    schema = "doc_id long, n_tokens long, n_head long, head_log double, model_log double, tail array<struct<h:long,k:int>>"
    names = ["doc_id", "n_tokens", "n_head", "head_log", "model_log", "tail"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, head_log, rest_log = shared.value
        known = Known(model.vocabulary.coded, 150_000)
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                ids, rows, codes = batch.column(0).slice(start, 1_000), [], []
                for text in utf8(batch.column(1).slice(start, 1_000)):
                    words = tokens_of(text)
                    code = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    codes.append(code)
                    symbols = code >> 32
                    common = symbols >= CLASSES
                    tail = Counter([words[i] for i in np.flatnonzero(~common).tolist()])
                    hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in tail], np.uint64).view(np.int64)
                    heads, rest = float(head_log[symbols[common] - CLASSES].sum()), float(rest_log[symbols[~common]].sum())
                    rows.append((len(words), int(common.sum()), heads, rest, hashes, list(tail.values())))
                logs = np.concatenate([model.log10_chances(f, s) for f, s in gathered(codes)])
                n, n_head, heads, rest, hashes, times = zip(*rows, strict=True)
                own = np.add.reduceat(logs, np.cumsum([0, *n[:-1]])) - np.array(rest)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(hashes)), pa.array(list(chain.from_iterable(times)), pa.int32())], names=["h", "k"]
                )
                tails = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, times)]), pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (n, n_head, heads, own)), tails], names=names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scored, schema)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    tail = rows.select("row", F.inline("tail")).join(counts.select(F.xxhash64("word").alias("h"), "n"), "h", "left")
    times = tail.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("k"))).alias("n_tail"),
        F.sum(F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("tail_log"),
    )
    tail_log = F.coalesce("tail_log", F.lit(0.0))
    return rows.drop("tail").join(times, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_log") + tail_log - F.col("n_tokens") * float(np.log10(total + UNSEEN * (distinct + 1)))).alias("base_score"),
        (F.col("model_log") + tail_log).alias("score"),
    )
