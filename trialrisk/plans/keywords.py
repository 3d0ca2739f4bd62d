"""Suggest keywords for the stop-reason rules: a greedy cover of the reasons that no rule recognises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from trialrisk import rules
from trialrisk.functions import columns as C
from trialrisk.operators.tables import stored

#: A keyword's first characters, by which it is looked up inside longer words.
HEAD = 4
SUGGESTIONS = "position int, keyword string, n_trials long, covered_pct double"


def _words(text: str):
    """Distinct words of ``HEAD`` or more characters, split at ASCII white space and punctuation."""
    return F.filter(F.array_distinct(F.split(text, r"[\s\p{Punct}]+")), lambda w: F.length(w) >= HEAD)


def keywords_inside(words: DataFrame, keywords: DataFrame) -> DataFrame:
    """``word`` and every ``keyword`` it contains anywhere; both tables hold distinct values.

    A keyword can only start where its first ``HEAD`` characters stand, so each
    word is looked up once per place instead of being compared with every keyword.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("word") - (HEAD - 1)))
    places = words.where(F.length("word") >= HEAD).select("word", at.alias("at"))
    places = places.withColumn("head", F.substring("word", F.col("at"), F.lit(HEAD)))
    heads = keywords.withColumn("head", F.substring("keyword", 1, HEAD))
    found = F.substring("word", F.col("at"), F.length("keyword")) == F.col("keyword")
    return places.join(heads, "head").where(found).select("word", "keyword").distinct()


def suggest_keywords(reasons: DataFrame, most: int = 20) -> DataFrame:
    """Up to ``most`` keywords that together match as many unrecognised reasons as possible.

    ``reasons`` has ``why_stopped`` and ``stop_reason_category``, one row per
    stopped trial.  Candidates are words of unrecognised reasons that match a
    greater share of them than of the recognised ones.  Each suggestion matches
    the most trials that the ones before it leave; ties go to the first in code
    point order.  Equal texts are counted first, and each step brings one
    keyword to the driver.  Without unrecognised reasons there are no rows.
    """
    spark = reasons.sparkSession
    is_open = F.col("stop_reason_category") == rules.STOP_REASON_DEFAULT
    texts = reasons.where("why_stopped IS NOT NULL").groupBy(C.ascii_lower("why_stopped").alias("text"), is_open.alias("open"))
    texts = stored(texts.agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id()), "reason_texts")
    totals = {r["open"]: r["n"] for r in texts.groupBy("open").agg(F.sum("n").alias("n")).collect()}
    if True not in totals:
        return spark.createDataFrame([], SUGGESTIONS)

    in_texts = stored(texts.select("id", "open", "n", F.explode(_words("text")).alias("word")), "reason_words")
    candidates = in_texts.where("open").select(F.col("word").alias("keyword")).distinct()
    inside = stored(keywords_inside(in_texts.select("word").distinct(), candidates), "keywords_inside")
    matches = stored(in_texts.join(inside, "word").select("id", "open", "n", "keyword").distinct(), "keyword_matches")

    # Shares are compared as whole numbers: both sides times both totals.
    def scaled(count, total: int):
        return F.coalesce(count, F.lit(0)).cast(DecimalType(19, 0)) * F.lit(total).cast(DecimalType(19, 0))

    counts = matches.groupBy("keyword").agg(
        F.sum(F.when(F.col("open"), F.col("n"))).alias("n_open"), F.sum(F.when(~F.col("open"), F.col("n"))).alias("n_settled")
    )
    telling = counts.where(scaled(F.col("n_open"), totals.get(False, 0) or 1) > scaled(F.col("n_settled"), totals[True]))
    matches = matches.where("open").join(telling.select("keyword"), "keyword")
    rows = stored(matches.groupBy("id", "n").agg(F.collect_list("keyword").alias("keywords")), "open_matches")

    chosen, suggestions, covered = [], [], 0
    while len(chosen) < most:
        left = rows.where(~F.arrays_overlap("keywords", F.array(*map(F.lit, chosen)))) if chosen else rows
        best = left.select("n", F.explode("keywords").alias("keyword")).groupBy("keyword").agg(F.sum("n").alias("n"))
        best = best.orderBy(F.desc("n"), "keyword").first()
        if best is None:
            break
        chosen.append(best["keyword"])
        covered += best["n"]
        suggestions.append((len(chosen), best["keyword"], best["n"], covered))
    out = spark.createDataFrame(suggestions, "position int, keyword string, n_trials long, covered long")
    return out.select("position", "keyword", "n_trials", C.percent("covered", F.lit(totals[True])).alias("covered_pct"))
