"""Phrases whose words keep company more than their parts do, counted in a dictionary of repeated chunks.

Texts are cut into chunks at trigger words, which are chosen by their hash
alone, so a passage gives the same chunks wherever it stands.  Each chunk
carries on into the next one by as many words as the longest phrase needs,
and counts only the phrases that begin before that overlap.  Every distinct
chunk is kept once with its number of occurrences, and phrases are counted in
the distinct chunks, weighted by that number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialrisk.llm.staging import Known, staged, utf8

STOP = b"."
#: Lower-cases A-Z and turns whatever ends a piece of text into a stop.
PIECE_BYTES = bytes(46 if b in b".,;:!?\n\v\f\r" else b for b in bytes(range(256)).lower())
CHUNK_WORDS = 32
HELD_BYTES, STEP_TOKENS, MOST_WORDS = 24_000_000, 1_500_000, 400_000
WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with a stop wherever a piece ends."""
    return text.translate(PIECE_BYTES).replace(STOP, b" . ").split()


def chunks_of(tokens: list[bytes], triggers: dict[bytes, bool], overlap: int) -> Iterator[tuple[bytes, int, int]]:
    """Chunks of ``tokens`` and how many of their tokens and words are their own; the rest is the start of what follows."""
    starts = [0, *(i for i, word in enumerate(tokens) if i and triggers[word]), len(tokens)]
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end > start:
            yield b" ".join(tokens[start : end + overlap]), end - start, end - start - tokens[start:end].count(STOP)


def chunk_dictionary(documents: DataFrame, overlap: int) -> DataFrame:
    """Every distinct chunk of the texts of a language, with the number of its own tokens and words and of its occurrences."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triggers, held, size = Known(lambda w: w != STOP and zlib.crc32(w) % CHUNK_WORDS == 0), Counter(), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                held.update((lang, *chunk) for chunk in chunks_of(tokens_of(text), triggers, overlap))
                size += len(text)
                if size > HELD_BYTES:
                    yield from rows(held)
                    held, size = Counter(), 0
        yield from rows(held)

    def rows(held: Counter) -> Iterator[pa.RecordBatch]:
        found = list(held.items())
        for at in range(0, len(found), 50_000):
            (keys, times) = zip(*found[at : at + 50_000], strict=True)
            lang, chunk, own, words = zip(*keys, strict=True)
            columns = [pa.array(lang), pa.array(chunk, pa.binary()), pa.array(own, pa.int32()), pa.array(words, pa.int32()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "own", "own_words", "n"])

    rows_of = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("binary"))
    found = rows_of.mapInArrow(parsed, "lang string, chunk binary, own int, own_words int, n long")
    return found.groupBy("lang", "chunk", "own", "own_words").agg(F.sum("n").alias("n"))


class WordNumbers:
    """Numbers for the words of each language, with a hash of each word; a stop is -1."""

    def __init__(self):
        self.words, self.hashes, self.by_lang = [], [], {}

    def of(self, lang: str) -> dict[bytes, int]:
        return self.by_lang.get(lang) or self.by_lang.setdefault(lang, Numbered(self, lang.encode() + b" "))


class Numbered(dict):
    """The numbers of one language's words; a new word gets the next number."""

    def __init__(self, numbers: WordNumbers, lang: bytes):
        super().__init__({STOP: -1})
        self.numbers, self.lang = numbers, lang

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.numbers.words)
        self.numbers.words.append(word)
        self.numbers.hashes.append(xxhash.xxh64_intdigest(self.lang + word))
        return number


def extended(hashes: np.ndarray | np.uint64, words: np.ndarray) -> np.ndarray:
    """The hash of each phrase with one more word, from the hash of the phrase (0 if empty) and of the word."""
    mixed = (hashes ^ words) * WORD_FACTOR
    return mixed ^ mixed >> np.uint64(32)


class HashFilter:
    """Knows every hash it was made from, and few others; ``bits`` has two to some power of them, one for each first part of a hash."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.shift = bits, np.uint64(65 - (8 * len(bits)).bit_length())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


@dataclass
class Line:
    """The tokens of some chunks in one line, with gaps between the chunks: word numbers, -1 for stops and gaps.

    ``at`` lists the places of the chunks' own words, ``times`` and ``chunk``
    say for every place how often its chunk occurs and which one it is.
    """

    ids: np.ndarray
    at: np.ndarray
    times: np.ndarray
    chunk: np.ndarray
    langs: list[str]
    words: list[bytes]
    hashes: np.ndarray


def lines(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Line]:
    """The chunks of a dictionary (``lang``, ``chunk``, ``own``, ``n``), about ``STEP_TOKENS`` tokens at a time."""
    numbers, held, size = WordNumbers(), [], 0
    for batch in batches:
        for lang, chunk, own, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tokens = chunk.split()
            held.append((np.fromiter(map(numbers.of(lang).__getitem__, tokens), np.int64, len(tokens)), lang, own, n))
            size += len(tokens) + 1
            if size > STEP_TOKENS:
                yield _line(held, numbers, longest)
                held, size = [], 0
                numbers = numbers if len(numbers.words) < MOST_WORDS else WordNumbers()
    if held:
        yield _line(held, numbers, longest)


def _line(held: list[tuple[np.ndarray, str, int, int]], numbers: WordNumbers, longest: int) -> Line:
    codes, langs, own, times = zip(*held, strict=True)
    lengths = np.array([len(c) + 1 for c in codes])
    ends = np.cumsum(lengths)
    ids = np.full(ends[-1] + longest, -1)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    ids[: ends[-1]][inside] = np.concatenate(codes)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    at = np.flatnonzero((place < np.repeat(own, lengths)) & (ids[: ends[-1]] >= 0))
    return Line(ids, at, np.repeat(times, lengths), np.repeat(np.arange(len(held)), lengths), langs, numbers.words, np.array(numbers.hashes, np.uint64))


def summed(keys: np.ndarray, most: int) -> np.ndarray:
    """Add up the counts that ``keys`` hold in their last bits, for each hash in the bits before; sums stop at ``most``."""
    keys, mask = np.sort(keys), np.uint64((1 << most.bit_length()) - 1)
    if not len(keys):
        return keys
    first = np.flatnonzero(np.r_[True, keys[1:] & ~mask != keys[:-1] & ~mask])
    return keys[first] & ~mask | np.minimum(np.add.reduceat(keys & mask, first), np.uint64(most))


def known_phrases(line: Line, longest: int, known: list[HashFilter | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the phrases of 1, 2 and up to ``longest`` words.

    ``known`` has a filter for each length or None; a phrase that it lacks is
    left out, and so are the longer ones that begin with it or hold such a pair.
    """
    at, hashes, linked = line.at, np.uint64(0), np.ones(len(line.ids), bool)
    if known[1]:
        one, two = line.ids[:-1], line.ids[1:]
        pairs = np.flatnonzero((one >= 0) & (two >= 0))
        linked[pairs] = known[1].holds(extended(extended(np.uint64(0), line.hashes[one[pairs]]), line.hashes[two[pairs]]))
    for length in range(1, longest + 1):
        last = line.ids[at + length - 1]
        on = last >= 0 if length == 1 else (last >= 0) & linked[at + length - 2]
        at, hashes = at[on], extended(hashes if length == 1 else hashes[on], line.hashes[last[on]])
        if known[length - 1] and length != 2:
            on = known[length - 1].holds(hashes)
            at, hashes = at[on], hashes[on]
        yield at, hashes


def frequent_hashes(dictionary: DataFrame, shortest: int, longest: int, least: int, filter_bits: int, known: HashFilter | None = None) -> HashFilter:
    """A filter of the hashes of all phrases of ``shortest`` to ``longest`` words that occur ``least`` times.

    With ``known`` words and pairs, phrases that hold others are left out.  The
    hashes are dealt to parts by their first bits.  A task sends each part one
    row with its hashes and counts, of which no more than ``least`` matters, and
    the part returns its own piece of the filter.
    """
    part_bits, count = max(0, min(10, filter_bits - 3)), least.bit_length()
    kept, own_bits = 32 + part_bits, filter_bits - part_bits
    shared = dictionary.sparkSession.sparkContext.broadcast([known, known, *[None] * longest])
    count_type = np.min_scalar_type(least)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in lines(batches, longest):
            times = np.minimum(line.times, least).astype(np.uint64)
            found = list(known_phrases(line, longest, shared.value))[shortest - 1 :]
            keys = summed(np.concatenate([h >> np.uint64(64 - kept) << np.uint64(count) | times[at] for at, h in found]), least)
            hashes, times = keys >> np.uint64(count), (keys & np.uint64((1 << count) - 1)).astype(count_type)
            part, rest = (hashes >> np.uint64(32)).astype(np.int32), hashes.astype(np.uint32)
            ends = np.searchsorted(part, np.arange((1 << part_bits) + 1, dtype=np.int32)).tolist()
            spans = [(p, a, b) for p, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
            columns = [[p for p, _, _ in spans], [rest[a:b].tobytes() for _, a, b in spans], [times[a:b].tobytes() for _, a, b in spans]]
            types = (pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "hashes", "times"])

    def frequent(rows: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint32).astype(np.uint64)
        times = np.frombuffer(b"".join(rows["times"].to_pylist()), count_type)
        keys = summed(hashes << np.uint64(count) | times, least)
        found = keys[keys & np.uint64((1 << count) - 1) == least] >> np.uint64(count)
        bits = np.zeros(1 << own_bits, bool)
        bits[found >> np.uint64(32 - own_bits)] = True
        return pa.table([rows["part"][:1], pa.array([np.packbits(bits, bitorder="little").tobytes()])], names=["part", "bits"])

    rows = dictionary.select("lang", "chunk", "own", "n").mapInArrow(counted, "part int, hashes binary, times binary")
    pieces = np.zeros((1 << part_bits, 1 << own_bits - 3), np.uint8)
    for part, bits in zip(*rows.groupBy("part").applyInArrow(frequent, "part int, bits binary").toArrow().to_pydict().values(), strict=True):
        pieces[part] = np.frombuffer(bits, np.uint8)
    return HashFilter(pieces.reshape(-1))


def count_phrases(dictionary: DataFrame, known: list[HashFilter]) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of all phrases in the filters ``known``, one for each number of words."""
    shared = dictionary.sparkSession.sparkContext.broadcast(known)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in lines(batches, len(known)):
            number = np.full(len(line.ids), 0)
            for length, (at, _) in enumerate(known_phrases(line, len(known), shared.value), 1):
                _, first, same = np.unique(number[at] * len(line.words) + line.ids[at + length - 1], return_index=True, return_inverse=True)
                number[at] = same
                if len(at):
                    f = np.bincount(same, line.times[at]).astype(np.int64)
                    named = zip(*(map(line.words.__getitem__, line.ids[at[first] + i].tolist()) for i in range(length)), strict=True)
                    langs = pa.array([line.langs[i] for i in line.chunk[at[first]].tolist()])
                    columns = [langs, pa.array([b" ".join(w) for w in named], pa.binary()), pa.array(f)]
                    yield from pa.table(columns, names=["lang", "phrase", "f"]).to_batches(100_000)

    rows = dictionary.select("lang", "chunk", "own", "n").mapInArrow(counted, "lang string, phrase binary, f long")
    counts = rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))
    return counts.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "f")


def frequent_phrases(documents: DataFrame, least: int, most_words: int, filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words that occur ``least`` times, and the words of each language (``n``).

    Phrases are first summed by their hash, and only those that reach ``least``
    in that sum are then counted by their text.  A phrase is at most as frequent
    as its parts, so words and pairs come first, and longer phrases are summed
    only if all their pairs are frequent.
    """
    dictionary = staged(chunk_dictionary(documents, most_words - 1), "chunks")
    totals = staged(dictionary.groupBy("lang").agg(F.sum(F.col("n") * F.col("own_words")).alias("n")), "word-totals")
    short = frequent_hashes(dictionary, 1, 2, least, filter_bits)
    long = frequent_hashes(dictionary, 3, most_words, least, filter_bits, short) if most_words > 2 else None
    phrases = count_phrases(dictionary, [short, short, *[long] * (most_words - 2)])
    return staged(phrases.where(F.col("f") >= least), "phrases"), totals


def mine_phrases(
    documents: DataFrame, least: int = 30, most_words: int = 4, top: int = 2000, inside_percent: int = 80, filter_bits: int = 25
) -> DataFrame:
    """The strongest phrases of each language of ``documents`` (``text``, ``lang``).

    Candidates are phrases of 2 to ``most_words`` words that occur ``least``
    times within pieces of text.  Cut in two, with ``l`` and ``r`` occurrences
    of the parts and ``a`` of the whole, a phrase scores
    ``floor(2000000 * a / (l + r))``; its lowest-scoring cut counts, the first
    of equal ones.  A candidate that lies inside a longer one with
    ``inside_percent`` of its occurrences is dropped.

    Returns the ``top`` phrases of each language by score, then occurrences,
    then text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``.  Null and empty texts have no words, a null
    ``lang`` is ``und``, repeated rows count as often as they occur, an empty
    table gives no rows, and other columns are ignored.  ``filter_bits`` bounds
    what the tasks know of frequent phrases; fewer bits cost time, never counts.
    """
    frequent, totals = frequent_phrases(documents, least, most_words, filter_bits)
    found = frequent.where("words > 1").withColumnRenamed("f", "a")
    part = frequent.select("lang", "phrase", "f")
    cuts = found.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "*",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"),
    )
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, s), ' '))))"
    )
    longer = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("f"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    inside = F.expr(f"100 * cast(f as decimal(20, 0)) >= {inside_percent} * cast(a as decimal(20, 0))")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
    kept = kept.select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(16))).orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
