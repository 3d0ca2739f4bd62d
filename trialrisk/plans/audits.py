"""Audits of the cleaning step: where raw values were changed, nulled or dropped.

All of them read every raw row (repeats included, before the study-type
filter) after missing-value tokens, and apply the same column rules as the
cleaning itself, so their counts reconcile with ``cleaning_stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk import rules
from trialrisk.operators import cleaning as CL
from trialrisk.operators import tables as T
from trialrisk.plans.sql_base import ANNOTATED_CTE, CLEAN_TRIALS_CTE, null_tokens_select
from trialrisk.schemas import RAW_COLUMNS

AREA = "therapeutic_area_search_term"


def _annotated(raw: DataFrame) -> DataFrame:
    return CL.annotate(T.normalize_na_tokens(raw))


CLEAN_TRIALS_SQL = CLEAN_TRIALS_CTE + "SELECT * FROM trials"

NORMALIZE_NA_TOKENS_SQL = f"SELECT {null_tokens_select()} FROM registry_export"

_STATS_SELECT = """
  count(*)::BIGINT AS raw_row_count,
  count(*) FILTER (WHERE phase_unmapped)::BIGINT AS phase_unmapped,
  count(*) FILTER (WHERE start_date IS NOT NULL AND start_date_parsed IS NULL)::BIGINT AS start_dates_unparseable,
  count(*) FILTER (WHERE completion_date IS NOT NULL AND completion_date_parsed IS NULL)::BIGINT
    AS completion_dates_unparseable,
  count(*) FILTER (WHERE duration_raw < 0)::BIGINT AS duration_negative_nulled,
  count(*) FILTER (WHERE duration_raw > 240)::BIGINT AS duration_extreme_nulled,
  count(*) FILTER (WHERE enrollment_numeric <= 0)::BIGINT AS enrollment_invalid_nulled,
  count(*) FILTER (WHERE lead_sponsor_class IS NULL)::BIGINT AS sponsor_class_filled_unknown,
  count(*) FILTER (WHERE NOT kept)::BIGINT AS non_interventional_dropped,
  count(*) FILTER (WHERE kept)::BIGINT AS clean_row_count,
  round_even(100.0::DOUBLE * count(*) FILTER (WHERE kept) / nullif(count(*), 0), 1) AS pct_rows_retained"""

CLEANING_STATS_SQL = ANNOTATED_CTE + f"SELECT {_STATS_SELECT}\nFROM annotated"

CLEANING_STATS_BY_AREA_SQL = (
    ANNOTATED_CTE + f"SELECT therapeutic_area_search_term, {_STATS_SELECT}\nFROM annotated GROUP BY 1 ORDER BY 1"
)

QUALITY_REPORT_SQL = (
    ANNOTATED_CTE
    + f", stats AS (SELECT {_STATS_SELECT} FROM annotated)\n"
    + "SELECT position, metric, label, value FROM stats, (VALUES "
    + ", ".join(
        f"({pos}, '{metric}', '{label.replace(chr(39), chr(39) * 2)}', stats.{metric}::DOUBLE)"
        for pos, metric, label in CL.QUALITY_LINES
    )
    + ") AS lines(position, metric, label, value) ORDER BY position"
)


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count per raw column after missing-value tokens."""
    return CL.null_profile(raw)


NULL_PROFILE_SQL = (
    "WITH raw_nulled AS (SELECT " + null_tokens_select() + " FROM registry_export)\n"
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM raw_nulled"
        for c in RAW_COLUMNS
    )
)


def phase_value_counts(raw: DataFrame) -> DataFrame:
    """Each distinct raw phase value, its clean label, row count and whether it is unmapped."""
    return (
        _annotated(raw)
        .groupBy("phase", "phase_clean", F.col("phase_unmapped").alias("unmapped"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("phase", "phase_clean", "n_rows", "unmapped")
        .orderBy(F.col("n_rows").desc(), F.col("phase").asc_nulls_first())
    )


PHASE_VALUE_COUNTS_SQL = ANNOTATED_CTE + """
SELECT phase, any_value(phase_clean) AS phase_clean, count(*)::BIGINT AS n_rows, any_value(phase_unmapped) AS unmapped
FROM annotated GROUP BY phase ORDER BY n_rows DESC, phase NULLS FIRST
"""


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Every date text that is present but does not parse, one row per row and field."""
    ann = _annotated(raw)
    fields = F.array(
        F.struct(
            F.lit("start_date").alias("field"),
            F.col("start_date").alias("raw_text"),
            (F.col("start_date").isNotNull() & F.col("start_date_parsed").isNull()).alias("failed"),
        ),
        F.struct(
            F.lit("completion_date").alias("field"),
            F.col("completion_date").alias("raw_text"),
            (F.col("completion_date").isNotNull() & F.col("completion_date_parsed").isNull()).alias("failed"),
        ),
    )
    return ann.select("nct_id", F.inline(fields)).filter(F.col("failed")).select("nct_id", "field", "raw_text")


DATE_PARSE_FAILURES_SQL = ANNOTATED_CTE + """
SELECT nct_id, 'start_date' AS field, start_date AS raw_text FROM annotated
WHERE start_date IS NOT NULL AND start_date_parsed IS NULL
UNION ALL
SELECT nct_id, 'completion_date' AS field, completion_date AS raw_text FROM annotated
WHERE completion_date IS NOT NULL AND completion_date_parsed IS NULL
"""


def duration_outliers(raw: DataFrame) -> DataFrame:
    """Rows whose duration was nulled for being negative or over 240 months."""
    ann = _annotated(raw)
    reason = F.when(F.col("duration_raw") < rules.DURATION_MIN_MONTHS, "negative").when(
        F.col("duration_raw") > rules.DURATION_MAX_MONTHS, "over_240"
    )
    return ann.select(
        "nct_id", "start_date_parsed", "completion_date_parsed", F.col("duration_raw").alias("duration_months"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


DURATION_OUTLIERS_SQL = ANNOTATED_CTE + """
SELECT nct_id, start_date_parsed, completion_date_parsed, duration_raw AS duration_months,
  CASE WHEN duration_raw < 0 THEN 'negative' ELSE 'over_240' END AS reason
FROM annotated WHERE duration_raw < 0 OR duration_raw > 240
"""


def enrollment_invalid(raw: DataFrame) -> DataFrame:
    """Enrollment texts nulled by cleaning, with the reason."""
    ann = _annotated(raw)
    reason = F.when(F.col("enrollment_numeric").isNull(), "not_numeric").otherwise("not_positive")
    return ann.filter(F.col("enrollment_count").isNotNull() & F.col("enrollment_clean").isNull()).select(
        "nct_id", F.col("enrollment_count").alias("raw_text"), reason.alias("reason")
    )


ENROLLMENT_INVALID_SQL = ANNOTATED_CTE + """
SELECT nct_id, enrollment_count AS raw_text,
  CASE WHEN enrollment_numeric IS NULL THEN 'not_numeric' ELSE 'not_positive' END AS reason
FROM annotated WHERE enrollment_count IS NOT NULL AND enrollment_clean IS NULL
"""


def non_interventional_by_type(raw: DataFrame) -> DataFrame:
    """Rows dropped by the study-type filter, per study type."""
    dropped = _annotated(raw).filter(~F.col("kept"))
    return T.count_by(dropped, ["study_type"], "n_rows").orderBy(
        F.col("n_rows").desc(), F.col("study_type").asc_nulls_first()
    )


NON_INTERVENTIONAL_BY_TYPE_SQL = ANNOTATED_CTE + """
SELECT study_type, count(*)::BIGINT AS n_rows FROM annotated WHERE NOT kept
GROUP BY 1 ORDER BY n_rows DESC, 1 NULLS FIRST
"""


def cleaning_stats_by_area(raw: DataFrame) -> DataFrame:
    """The cleaning counters per therapeutic area."""
    return CL.cleaning_stats_by(raw, (AREA,)).orderBy(F.col(AREA).asc_nulls_first())


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Study ids on two or more raw rows, with how far the copies differ.

    Two-level aggregation: whole rows are first grouped (map-side combined),
    then counted per id, so no id's rows are ever collected into a list.
    """
    df = T.normalize_na_tokens(raw).filter(F.col("nct_id").isNotNull())
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_status = per_row.groupBy("nct_id", "overall_status").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    out = per_status.groupBy("nct_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.sum("variants").cast("bigint").alias("n_distinct_rows"),
        F.count("overall_status").cast("bigint").alias("n_statuses"),
    )
    return out.filter(F.col("n_rows") >= 2)


DUPLICATE_IDS_SQL = (
    "WITH raw_nulled AS (SELECT " + null_tokens_select() + " FROM registry_export WHERE nct_id IS NOT NULL),\n"
    + "per_row AS (SELECT *, count(*) AS copies FROM raw_nulled GROUP BY ALL)\n"
    + """SELECT nct_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows,
  count(DISTINCT overall_status)::BIGINT AS n_statuses
FROM per_row WHERE nct_id IS NOT NULL GROUP BY 1 HAVING sum(copies) >= 2 ORDER BY n_rows DESC, 1
"""
)

# The published table's rows for the smallest stored id.
TRIAL_LOOKUP_SQL = CLEAN_TRIALS_CTE + "SELECT * FROM trials WHERE nct_id = (SELECT min(nct_id) FROM trials)"


def sponsor_name_variants(raw: DataFrame) -> DataFrame:
    """Lead sponsor spellings that differ only by ASCII case or white space.

    One row per spelling whose normalised key (white space trimmed and
    collapsed, ASCII letters lower-cased) has two or more distinct
    spellings, with its row count.  Counts are aggregated per spelling
    first, so a dominant sponsor is reduced map-side; the window then runs
    over distinct spellings only.
    """
    from pyspark.sql import Window

    from trialrisk.functions import columns as C

    df = T.normalize_na_tokens(raw).filter(F.col("lead_sponsor").isNotNull())
    per_spelling = df.groupBy("lead_sponsor").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = per_spelling.withColumn("sponsor_key", C.ascii_lower(C.normalize_whitespace("lead_sponsor")))
    w = Window.partitionBy("sponsor_key")
    out = keyed.withColumn("n_variants", F.count(F.lit(1)).over(w)).filter(F.col("n_variants") >= 2)
    return out.select(
        "sponsor_key", "lead_sponsor", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_variants").cast("bigint").alias("n_variants"),
    ).orderBy("sponsor_key", "lead_sponsor")


SPONSOR_NAME_VARIANTS_SQL = (
    "WITH raw_nulled AS (SELECT " + null_tokens_select() + " FROM registry_export),\n"
    + """per_spelling AS (
  SELECT lead_sponsor, count(*) AS n_rows,
    translate(regexp_replace(regexp_replace(lead_sponsor, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
      '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sponsor_key
  FROM raw_nulled WHERE lead_sponsor IS NOT NULL GROUP BY 1
),
counted AS (SELECT *, count(*) OVER (PARTITION BY sponsor_key) AS n_variants FROM per_spelling)
SELECT sponsor_key, lead_sponsor, n_rows::BIGINT AS n_rows, n_variants::BIGINT AS n_variants
FROM counted WHERE n_variants >= 2 ORDER BY 1, 2
"""
)

CODE_COLUMNS = ("overall_status", "phase", "study_type", "lead_sponsor_class")


def code_variants(raw: DataFrame, columns=CODE_COLUMNS) -> DataFrame:
    """Code values that are not in canonical form (upper case, no surrounding white space).

    One row per column and non-canonical raw value, with its canonical form,
    whether that canonical form occurs as a value of the column, and the row
    count.  Cleaning compares codes exactly, so such values are treated as
    unknown codes (a lower-case ``terminated`` is not flagged as stopped).
    """
    from pyspark.sql import Window

    df = T.normalize_na_tokens(raw)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("v")
    ).select("v.*").filter(F.col("raw_value").isNotNull())
    per_value = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    canonical = F.upper(F.regexp_replace(F.col("raw_value"), "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$", ""))
    keyed = per_value.withColumn("canonical_value", canonical)
    w = Window.partitionBy("column_name", "canonical_value")
    marked = keyed.withColumn(
        "canonical_known", F.max((F.col("raw_value") == F.col("canonical_value")).cast("int")).over(w) == 1
    )
    return (
        marked.filter(F.col("raw_value") != F.col("canonical_value"))
        .select("column_name", "raw_value", "canonical_value", "canonical_known",
                F.col("n_rows").cast("bigint").alias("n_rows"))
        .orderBy("column_name", "raw_value")
    )


CODE_VARIANTS_SQL = (
    "WITH raw_nulled AS (SELECT " + null_tokens_select() + " FROM registry_export),\n"
    + "long AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS raw_value FROM raw_nulled WHERE {c} IS NOT NULL" for c in CODE_COLUMNS
    )
    + """),
per_value AS (
  SELECT column_name, raw_value, count(*) AS n_rows,
    upper(regexp_replace(raw_value, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS canonical_value
  FROM long GROUP BY 1, 2
),
marked AS (
  SELECT *, bool_or(raw_value = canonical_value) OVER (PARTITION BY column_name, canonical_value) AS canonical_known
  FROM per_value
)
SELECT column_name, raw_value, canonical_value, canonical_known, n_rows::BIGINT AS n_rows
FROM marked WHERE raw_value != canonical_value ORDER BY 1, 2
"""
)
