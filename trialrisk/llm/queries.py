"""Each corpus operator applied to the stored tables of a folder, with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrisk.llm import (
    decontamination,
    hard_negatives,
    language_model,
    neighbour_graph,
    packing,
    phrases,
    quality,
    sharding,
    simhash,
    text_rules,
    token_ids,
    toxicity,
    warc,
)
from trialrisk.llm.staging import in_fold, staged, table
from trialrisk.session import run_dir

GOOD_QUALITY = 0.7
TOXIC = 0.5


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near copies."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out quarter."""
    documents, held_out = table(spark, data_dir, "documents"), in_fold(4, 2)
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality.quality_score(F.col("text"), quality.fit_quality(documents, labels))
    predicted = (F.col("score") >= GOOD_QUALITY).cast("int")
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).select(
        "*", predicted.alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fifth."""
    documents, held_out = table(spark, data_dir, "documents"), in_fold(5, 0)
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    score = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(documents, labels))
    predicted = (F.col("score") >= TOXIC).cast("int")
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).select(
        "*", predicted.alias("predicted")
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it passes the base rules and the isolation forest."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return text_rules.judge_rules(table(spark, data_dir, "documents"), labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words repeat a ten-word passage of a benchmark item, and which items."""
    documents = table(spark, data_dir, "documents")
    hits = decontamination.benchmark_hits(documents, table(spark, data_dir, "benchmark"), window=10)
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return documents.select("doc_id", hits.alias("found")).select(
        "doc_id",
        F.col("found.n_words").cast("long").alias("n_words"),
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shard_by_bytes(rows, "size", shards=40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    records = warc.read_records(staged(warc.index_archives(spark, path), "archive-index"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vocabulary() -> str:
    """The tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in training sequences of 2,048 tokens."""
    return packing.pack_sequences(table(spark, data_dir, "documents"), vocabulary(), capacity=2048, end_id=0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and checksum, as read back from the ORC token files."""
    path = run_dir(spark, "token-files")
    token_ids.write_token_files(table(spark, data_dir, "documents"), vocabulary(), path, end_id=1)
    return token_ids.token_file_index(spark.read.schema("doc_id long, tokens array<int>").orc(path))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, under word counts and under the language model, learnt outside the held-out tenth."""
    documents, held_out = table(spark, data_dir, "documents"), in_fold(10, 0)
    scores = language_model.score_documents(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector counts under the next of the ten labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.mine_phrases(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows found for every fiftieth vector."""
    rows = table(spark, data_dir, "embeddings")
    queries = rows.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return neighbour_graph.search(neighbour_graph.build_graph(rows), queries)
