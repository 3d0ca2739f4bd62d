"""Cleaning of raw study rows into the ``trials`` analysis table, with its audit.

The cleaning is one narrow projection: every rule is a column expression, so
the whole step runs inside the scan's stage with no shuffle.  ``annotate``
keeps the values before nulling and filtering next to the clean ones, so the
clean table (a filter and projection of it) and every audit counter (one
global aggregate of it) come from the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trialrisk import rules
from trialrisk.functions import columns as C
from trialrisk.operators.tables import normalize_na_tokens
from trialrisk.schemas import RAW_COLUMNS, TRIAL_COLUMNS

STATS_COLUMNS: tuple[str, ...] = (
    "raw_row_count",
    "phase_unmapped",
    "start_dates_unparseable",
    "completion_dates_unparseable",
    "duration_negative_nulled",
    "duration_extreme_nulled",
    "enrollment_invalid_nulled",
    "sponsor_class_filled_unknown",
    "non_interventional_dropped",
    "clean_row_count",
    "pct_rows_retained",
)


def annotate(raw: DataFrame) -> DataFrame:
    """Raw columns plus every cleaned value and the intermediate values the audit needs.

    Added columns: ``phase_clean``, ``phase_unmapped``, ``start_date_parsed``,
    ``completion_date_parsed``, ``duration_raw`` (before nulling),
    ``duration_months``, ``terminated_flag``, ``enrollment_numeric`` (before
    nulling), ``enrollment_clean``, ``sponsor_class_clean`` and ``kept``.
    """
    start = C.parse_partial_date("start_date")
    completion = C.parse_partial_date("completion_date")
    out = raw.withColumns(
        {
            "phase_clean": C.recode("phase"),
            "phase_unmapped": F.col("phase").isNull() | ~F.col("phase").isin(list(rules.PHASE_MAP)),
            "start_date_parsed": start,
            "completion_date_parsed": completion,
            "terminated_flag": C.flag_in("overall_status"),
            "enrollment_numeric": C.coerce_numeric("enrollment_count"),
            "sponsor_class_clean": C.fill_missing("lead_sponsor_class"),
            "kept": F.coalesce(F.col("study_type") == F.lit(rules.KEPT_STUDY_TYPE), F.lit(False)),
        }
    )
    out = out.withColumns(
        {"duration_raw": C.duration_months("start_date_parsed", "completion_date_parsed")}
    )
    return out.withColumns(
        {
            "duration_months": C.null_outside("duration_raw"),
            "enrollment_clean": C.null_non_positive("enrollment_numeric"),
        }
    )


def _clean_projection(annotated: DataFrame) -> list[Column]:
    renames = {
        "enrollment_count": "enrollment_clean",
        "lead_sponsor_class": "sponsor_class_clean",
    }
    return [F.col(renames.get(c, c)).alias(c) for c in TRIAL_COLUMNS]


def keep_study_type(df: DataFrame, study_type: str = rules.KEPT_STUDY_TYPE) -> DataFrame:
    """Rows whose ``study_type`` equals ``study_type`` exactly; null types are dropped."""
    return df.filter(F.col("study_type") == F.lit(study_type))


def clean_annotated(annotated: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The clean rows of an annotated frame, in the ``trials`` column order."""
    return annotated.filter(F.col("kept")).select(*extra, *_clean_projection(annotated))


def clean_trials(raw: DataFrame, na_tokens=rules.NA_TOKENS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw study rows to the clean ``trials`` table.

    Missing-value tokens become null first.  Then: phase labels, strict
    partial-date parsing, duration in months (nulled outside [0, 240]), the
    stopped flag, numeric enrollment (nulled when not above 0), the sponsor
    class default, and only exact ``INTERVENTIONAL`` rows kept.  Repeated
    rows and ids stay.  ``extra`` columns (such as ``pull_id``) are carried
    in front.
    """
    tokens = list(na_tokens)
    if rules.KEPT_STUDY_TYPE not in tokens:
        # The kept type is never a missing-value token, so testing the raw
        # text is the same test; done first, it reaches the Parquet reader.
        raw = keep_study_type(raw)
    return clean_annotated(annotate(normalize_na_tokens(raw, tokens)), extra)


def _stats_aggs() -> list[Column]:
    def count_if(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(name)

    return [
        F.count(F.lit(1)).alias("raw_row_count"),
        count_if(F.col("phase_unmapped"), "phase_unmapped"),
        count_if(F.col("start_date").isNotNull() & F.col("start_date_parsed").isNull(), "start_dates_unparseable"),
        count_if(
            F.col("completion_date").isNotNull() & F.col("completion_date_parsed").isNull(),
            "completion_dates_unparseable",
        ),
        count_if(F.col("duration_raw") < F.lit(rules.DURATION_MIN_MONTHS), "duration_negative_nulled"),
        count_if(F.col("duration_raw") > F.lit(rules.DURATION_MAX_MONTHS), "duration_extreme_nulled"),
        count_if(F.col("enrollment_numeric") <= F.lit(0), "enrollment_invalid_nulled"),
        count_if(F.col("lead_sponsor_class").isNull(), "sponsor_class_filled_unknown"),
        count_if(~F.col("kept"), "non_interventional_dropped"),
        count_if(F.col("kept"), "clean_row_count"),
    ]


def _finish_stats(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in STATS_COLUMNS[:-1]]
    out = df.select(*keys, *filled)
    return out.withColumn(
        "pct_rows_retained",
        C.percent(F.col("clean_row_count"), F.col("raw_row_count"), half_even=True),
    )


def cleaning_stats_annotated(annotated: DataFrame) -> DataFrame:
    """One row of audit counters over every annotated raw row (a global aggregate)."""
    return _finish_stats(annotated.agg(*_stats_aggs()))


def cleaning_stats(raw: DataFrame, na_tokens=rules.NA_TOKENS) -> DataFrame:
    """One row of counters saying what each cleaning rule changed or dropped.

    Counted over all raw rows, before the study-type filter.  Empty input
    gives zeros and a null percentage.
    """
    return cleaning_stats_annotated(annotate(normalize_na_tokens(raw, na_tokens)))


def cleaning_stats_by(raw: DataFrame, keys: tuple[str, ...], na_tokens=rules.NA_TOKENS) -> DataFrame:
    """The cleaning counters per group of ``keys`` (a partial aggregation per group)."""
    annotated = annotate(normalize_na_tokens(raw, na_tokens))
    return _finish_stats(annotated.groupBy(*keys).agg(*_stats_aggs()), keys)


def clean_and_write(raw: DataFrame, path: str, na_tokens=rules.NA_TOKENS) -> DataFrame:
    """Clean ``raw``, overwrite the clean table at ``path`` and return the audit counters.

    One pass over the raw rows does both: the counters are observed before the
    study-type filter, while the clean rows are written.
    """
    seen = Observation("cleaning")
    annotated = annotate(normalize_na_tokens(raw, na_tokens)).observe(seen, *_stats_aggs())
    clean_annotated(annotated).write.mode("overwrite").parquet(path)
    counts = [int(seen.get.get(name) or 0) for name in STATS_COLUMNS[:-1]]
    counted = [F.lit(n).cast("bigint").alias(name) for name, n in zip(STATS_COLUMNS, counts, strict=False)]
    return _finish_stats(raw.sparkSession.range(1).select(*counted))


def null_profile(raw: DataFrame, na_tokens=rules.NA_TOKENS) -> DataFrame:
    """Null count of every raw column after missing-value tokens, one row per column."""
    df = normalize_na_tokens(raw, na_tokens)
    names = [c for c in RAW_COLUMNS if c in df.columns] or df.columns
    counts = df.agg(
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(c) for c in names]
    )
    counts = counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    return counts.unpivot([], names, "column_name", "null_count")


QUALITY_LINES: tuple[tuple[int, str, str], ...] = (
    (1, "raw_row_count", "Raw rows collected"),
    (2, "clean_row_count", "Rows after cleaning"),
    (3, "pct_rows_retained", "Rows retained"),
    (4, "phase_unmapped", "Phase values unmapped/unusual"),
    (5, "start_dates_unparseable", "Start dates unparseable"),
    (6, "completion_dates_unparseable", "Completion dates unparseable"),
    (7, "duration_negative_nulled", "Durations nulled (negative)"),
    (8, "duration_extreme_nulled", "Durations nulled (>20 years)"),
    (9, "enrollment_invalid_nulled", "Enrollment counts nulled"),
    (10, "sponsor_class_filled_unknown", "Sponsor class filled 'UNKNOWN'"),
    (11, "non_interventional_dropped", "Non-interventional rows dropped"),
)


def quality_report(stats: DataFrame) -> DataFrame:
    """The counters of ``cleaning_stats`` as ordered, labelled report lines."""
    lines = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(metric).alias("metric"),
                F.lit(label).alias("label"),
                F.col(metric).cast("double").alias("value"),
            )
            for pos, metric, label in QUALITY_LINES
        ]
    )
    return stats.select(F.inline(lines)).orderBy("position")
