"""Token ids of whole texts with a public vocabulary, and token files in ORC."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from trialrisk.llm.staging import Known, running_total, staged

#: Printable Latin-1 characters: each is one code point before and after normalisation.
PLAIN = regex.compile("[!-~¡-¬®-ÿ]*")
KEPT_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Texts encoded at a time: more share more parts, fewer need less memory.
ENCODED_ROWS = 2_500
#: How byte-level vocabularies write each byte: printable ones as themselves, the others from code point 256 on.
BYTE_CHARS = {b: chr(b) for b in KEPT_BYTES} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*KEPT_BYTES}))}


class TextEncoder:
    """Encodes texts with a word-level byte-pair vocabulary that drops white space.

    The ids equal those of the library's ``encode``.  As no token spans white
    space, texts are encoded by their space-separated parts, and each different
    part of a column only once: parts of plain Latin characters by the
    vocabulary's merges alone, all others by the full tokenizer.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.model = BPE(
            spec["model"]["vocab"], merges, cache_capacity=0, end_of_word_suffix=spec["model"]["end_of_word_suffix"]
        )
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words = Known(self._word, 150_000)

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = "".join(map(BYTE_CHARS.__getitem__, word.encode()))
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(word)])

    def _part(self, part: str) -> bytes:
        plain = part.isascii() and part.isprintable() or PLAIN.fullmatch(part)
        if not plain or "<|" in part:
            return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        # Most parts are one word, or one and the character that ends a clause.
        if part.isalpha():
            return self.words[part.lower()]
        if part[:-1].isalpha():
            return self.words[part[:-1].lower()] + self.words[part[-1]]
        return b"".join(map(self.words.__getitem__, self.split(part.lower())))

    def encode(self, text: str | None) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers; null gives none."""
        return self.encode_column(pa.array([text], pa.string()), 0).values[:-1].to_numpy().tobytes()

    def encode_column(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, closed by ``end_id``; a null text is only that."""
        parts = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        different = parts.flatten().dictionary_encode()
        ids = [self._part(part) for part in different.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        ids = ids.take(different.indices)
        ends = ids.offsets.to_numpy()[parts.offsets.to_numpy()]
        closed = np.insert(ids.values.to_numpy(), ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(closed))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> TextEncoder:
    """The encoder of a vocabulary (the text of its JSON file), made once in each Python process."""
    return TextEncoder(vocabulary)


def write_token_files(documents: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> None:
    """Write ``doc_id`` and ``tokens`` of every row to ORC files in ascending ``doc_id`` order.

    Each text is closed by ``end_id``; a null text is only that.  Rows without
    an id come first, rows with the same id together.  ORC packs the ids as
    run-length encoded integers; every stripe has row indexes and a Bloom
    filter on ``doc_id``, so a reader takes whole stripes in parallel or skips
    those that cannot hold an id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_column
        for batch in batches:
            for at in range(0, len(batch), ENCODED_ROWS):
                rows = batch.slice(at, ENCODED_ROWS)
                yield pa.RecordBatch.from_arrays([rows.column(0), encode(rows.column(1), end_id)], names=["doc_id", "tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encoded, "doc_id long, tokens array<int>")
    rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 10_000).orc(path)


def token_file_index(tokens: DataFrame) -> DataFrame:
    """Where each document of token files stands among all ids, their number and their checksum."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = [batch.column(0), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_crc32"])

    rows = tokens.select("doc_id", "tokens").mapInArrow(summed, "doc_id long, n_tokens long, ids_crc32 long")
    return running_total(staged(rows, "token-sums"), ["doc_id"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")
