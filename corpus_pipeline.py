"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``,
works on every document that the stage before it kept, and returns documents
with the same columns; the last returns the packed pieces.  ``run`` writes the
result of each stage as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrisk.llm import decontamination, packing, quality, simhash, toxicity
from trialrisk.llm.queries import GOOD_QUALITY, TOXIC, vocabulary
from trialrisk.llm.staging import row_places, staged, table, without_rows


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; one that has learnt nothing rejects none."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_score(docs["text"], model) >= GOOD_QUALITY) if model.weights else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; one that has learnt nothing rejects none."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(docs["text"], model) < TOXIC) if model.weights else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, or any if all ids are null.

    Rows are told apart by the file and place they are read from, so ids may be
    null or repeated, and only the places of the rows to drop are sent around.
    """
    docs, file, place = row_places(docs)
    rows = docs.select("doc_id", "text", file.alias("file"), place.alias("place"))
    copies = staged(simhash.grouped_copies(rows, shingle_words=3, radius=2, carried=("file", "place")), "copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "place"))
    kept = copies.groupBy("root").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("root", "first.file", "first.place")
    kept = staged(kept, "kept-copies").withColumnsRenamed({"file": "kept_file", "place": "kept_place"})
    dropped = copies.join(kept, "root").where("file != kept_file OR place != kept_place")
    return without_rows(docs, staged(dropped.select("file", "place"), "dropped-rows"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    hits = decontamination.benchmark_hits(docs, table(spark, data_dir, "benchmark"), window=10)
    return docs.where(F.size(hits["hits"]) == 0)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packing.pack_sequences(docs, vocabulary(), capacity=2048, end_id=0)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
