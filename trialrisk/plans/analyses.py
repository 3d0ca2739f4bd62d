"""The named analyses over the clean ``trials`` table.

Each function takes the clean table (``trials``) and returns a small,
ordered result.  Group keys have few values, so every aggregate runs as a
partial (map-side) aggregation followed by a shuffle of a handful of rows
per task; a hot key such as the largest therapeutic area is pre-aggregated
in every task and never gathered whole.  Each ``*_SQL`` constant states the
same question in DuckDB SQL over the raw ``registry_export`` view; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialrisk import rules
from trialrisk.functions import columns as C
from trialrisk.operators import tables as T
from trialrisk.operators.tables import stored
from trialrisk.plans.sql_base import (
    CLEAN_TRIALS_CTE,
    ascii_lower_sql,
    bucket_rank_sql,
    bucket_sql,
    phase_rank_sql,
    rate_sql,
    foreign_stop_reason_sql,
    stop_reason_sql,
)

AREA = "therapeutic_area_search_term"
NOT_APPLICABLE = {"phase_clean": rules.PHASE_DEFAULT}


def _with_phase(trials: DataFrame) -> DataFrame:
    return T.filter_cohort(trials, exclude=NOT_APPLICABLE)


def _stopped_with_reason(trials: DataFrame) -> DataFrame:
    return T.filter_cohort(trials, not_null=("why_stopped",), equals={"terminated_flag": 1}).withColumn(
        "stop_reason_category", C.classify_keywords("why_stopped")
    )


def _with_bucket(trials: DataFrame) -> DataFrame:
    return T.filter_cohort(trials, not_null=("enrollment_count",)).withColumn(
        "enrollment_bucket", C.bucketize("enrollment_count")
    )


def _with_start_year(trials: DataFrame) -> DataFrame:
    return T.filter_cohort(trials, not_null=("start_date_parsed",)).withColumn(
        "start_year", C.year_text("start_date_parsed")
    )


def listed_conditions() -> Column:
    """The distinct conditions that a trial lists; none for the placeholder and empty items."""
    items = F.array_distinct(F.split(F.col("conditions"), rules.CONDITION_SEPARATOR, -1))
    return F.filter(items, lambda x: (x != F.lit("")) & (x != F.lit(rules.CONDITIONS_DEFAULT)))


# --- termination rates -------------------------------------------------------


def termination_by_area(trials: DataFrame) -> DataFrame:
    """Termination rate per therapeutic area; rate descending, then area."""
    out = T.rate_by(trials, [AREA])
    return T.order_by_metric(out, "termination_rate_pct", [AREA]).select(
        AREA, "total_trials", "terminated_trials", "termination_rate_pct"
    )


TERMINATION_BY_AREA_SQL = CLEAN_TRIALS_CTE + f"""
SELECT therapeutic_area_search_term, count(*)::BIGINT AS total_trials,
  sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials GROUP BY 1 ORDER BY termination_rate_pct DESC, 1 NULLS FIRST
"""


def termination_by_phase(trials: DataFrame) -> DataFrame:
    """Termination rate per phase, phases without an applicable label left out."""
    out = T.rate_by(_with_phase(trials), ["phase_clean"])
    return T.order_by_ordinal(out, "phase_clean", rules.PHASE_ORDER).select(
        "phase_clean", "total_trials", "termination_rate_pct"
    )


TERMINATION_BY_PHASE_SQL = CLEAN_TRIALS_CTE + f"""
SELECT phase_clean, count(*)::BIGINT AS total_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials WHERE phase_clean != 'Not Applicable'
GROUP BY 1 ORDER BY {phase_rank_sql('phase_clean')}
"""


def termination_by_area_phase(trials: DataFrame) -> DataFrame:
    """Termination rate per area and phase; area, then phase order."""
    out = T.rate_by(_with_phase(trials), [AREA, "phase_clean"])
    return T.order_by_ordinal(out, "phase_clean", rules.PHASE_ORDER, leading=[AREA]).select(
        AREA, "phase_clean", "total_trials", "termination_rate_pct"
    )


TERMINATION_BY_AREA_PHASE_SQL = CLEAN_TRIALS_CTE + f"""
SELECT therapeutic_area_search_term, phase_clean, count(*)::BIGINT AS total_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials WHERE phase_clean != 'Not Applicable'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, {phase_rank_sql('phase_clean')}
"""


def termination_by_sponsor_class(trials: DataFrame) -> DataFrame:
    """Termination rate per lead sponsor class; rate descending, then class."""
    out = T.rate_by(trials, ["lead_sponsor_class"])
    return T.order_by_metric(out, "termination_rate_pct", ["lead_sponsor_class"]).select(
        "lead_sponsor_class", "total_trials", "termination_rate_pct"
    )


TERMINATION_BY_SPONSOR_CLASS_SQL = CLEAN_TRIALS_CTE + f"""
SELECT lead_sponsor_class, count(*)::BIGINT AS total_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials GROUP BY 1 ORDER BY termination_rate_pct DESC, 1
"""


def termination_by_enrollment(trials: DataFrame) -> DataFrame:
    """Termination rate per enrollment size bucket, in bucket order."""
    out = T.rate_by(_with_bucket(trials), ["enrollment_bucket"])
    return T.order_by_ordinal(out, "enrollment_bucket", rules.ENROLLMENT_LABELS, unlisted_first=False).select(
        "enrollment_bucket", "total_trials", "termination_rate_pct"
    )


TERMINATION_BY_ENROLLMENT_SQL = CLEAN_TRIALS_CTE + f"""
SELECT {bucket_sql('enrollment_count')} AS enrollment_bucket, count(*)::BIGINT AS total_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials WHERE enrollment_count IS NOT NULL
GROUP BY 1 ORDER BY {bucket_rank_sql('enrollment_bucket')}
"""


def termination_effects_adjusted(trials: DataFrame) -> DataFrame:
    """Stopped trials per area, phase and enrollment bucket against those expected from the other two traits.

    The trials are counted once per combination of the three traits; every
    share comes from that small table.  ``risk_ratio`` is above 1 where a
    value goes with termination beyond what the other two traits explain.
    """
    traits = {"area": AREA, "phase": "phase_clean", "enrollment": "enrollment_bucket"}
    cells = _with_bucket(_with_phase(trials)).groupBy(*traits.values())
    cells = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("terminated_flag").alias("stopped"))
    effects = []
    for trait, column in traits.items():
        alike = Window.partitionBy(*[c for c in traits.values() if c != column])
        expected = F.col("n") * F.sum("stopped").over(alike) / F.sum("n").over(alike)
        cells = cells.withColumn(f"expected_{trait}", expected)
        value, expected = F.col(column).alias("trait_value"), F.col(f"expected_{trait}").alias("expected")
        effects.append(F.struct(F.lit(trait).alias("trait"), value, expected))
    out = cells.select("n", "stopped", F.inline(F.array(*effects))).groupBy("trait", "trait_value")
    out = out.agg(
        F.sum("n").alias("total_trials"),
        F.sum("stopped").alias("terminated_trials"),
        F.sum("expected").alias("expected_terminated"),
    )
    return out.select(
        "trait", "trait_value", "total_trials", "terminated_trials",
        C.percent("terminated_trials", "total_trials").alias("termination_rate_pct"),
        "expected_terminated",
        F.try_divide(F.col("terminated_trials").cast("double"), F.col("expected_terminated")).alias("risk_ratio"),
    )


TERMINATION_EFFECTS_ADJUSTED_SQL = CLEAN_TRIALS_CTE + f""",
kept AS (
  SELECT therapeutic_area_search_term AS area, phase_clean AS phase, {bucket_sql('enrollment_count')} AS enrollment,
    terminated_flag AS flag
  FROM trials WHERE phase_clean != 'Not Applicable' AND enrollment_count IS NOT NULL
),
expected AS (
  SELECT *, avg(flag) OVER (PARTITION BY phase, enrollment) AS by_area,
    avg(flag) OVER (PARTITION BY area, enrollment) AS by_phase, avg(flag) OVER (PARTITION BY area, phase) AS by_enrollment
  FROM kept
),
effects AS (
  SELECT 'area' AS trait, area AS trait_value, flag, by_area AS e FROM expected
  UNION ALL SELECT 'phase', phase, flag, by_phase FROM expected
  UNION ALL SELECT 'enrollment', enrollment, flag, by_enrollment FROM expected
)
SELECT trait, trait_value, count(*)::BIGINT AS total_trials, sum(flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(flag)', 'count(*)')} AS termination_rate_pct, sum(e) AS expected_terminated,
  CASE WHEN sum(e) > 0 THEN sum(flag) / sum(e) END AS risk_ratio
FROM effects GROUP BY 1, 2
"""


def termination_by_area_enrollment(trials: DataFrame) -> DataFrame:
    """Termination rate per area and enrollment bucket."""
    out = T.rate_by(_with_bucket(trials), [AREA, "enrollment_bucket"])
    return T.order_by_ordinal(
        out, "enrollment_bucket", rules.ENROLLMENT_LABELS, leading=[AREA], unlisted_first=False
    ).select(AREA, "enrollment_bucket", "total_trials", "terminated_trials", "termination_rate_pct")


TERMINATION_BY_AREA_ENROLLMENT_SQL = CLEAN_TRIALS_CTE + f"""
SELECT therapeutic_area_search_term, {bucket_sql('enrollment_count')} AS enrollment_bucket,
  count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials WHERE enrollment_count IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, {bucket_rank_sql('enrollment_bucket')}
"""


def termination_by_phase_enrollment(trials: DataFrame) -> DataFrame:
    """Termination rate per phase and enrollment bucket."""
    out = T.rate_by(_with_bucket(_with_phase(trials)), ["phase_clean", "enrollment_bucket"])
    return out.orderBy(
        C.ordinal("phase_clean", rules.PHASE_ORDER, -1),
        C.ordinal("enrollment_bucket", rules.ENROLLMENT_LABELS, len(rules.ENROLLMENT_LABELS)),
    ).select("phase_clean", "enrollment_bucket", "total_trials", "terminated_trials", "termination_rate_pct")


TERMINATION_BY_PHASE_ENROLLMENT_SQL = CLEAN_TRIALS_CTE + f"""
SELECT phase_clean, {bucket_sql('enrollment_count')} AS enrollment_bucket,
  count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials WHERE enrollment_count IS NOT NULL AND phase_clean != 'Not Applicable'
GROUP BY 1, 2 ORDER BY {phase_rank_sql('phase_clean')}, {bucket_rank_sql('enrollment_bucket')}
"""


def termination_by_area_sponsor_class(trials: DataFrame) -> DataFrame:
    """Termination rate per area and sponsor class; area, rate descending, class."""
    out = T.rate_by(trials, [AREA, "lead_sponsor_class"])
    return out.orderBy(
        F.col(AREA).asc_nulls_first(), F.col("termination_rate_pct").desc_nulls_last(), "lead_sponsor_class"
    ).select(AREA, "lead_sponsor_class", "total_trials", "terminated_trials", "termination_rate_pct")


TERMINATION_BY_AREA_SPONSOR_CLASS_SQL = CLEAN_TRIALS_CTE + f"""
SELECT therapeutic_area_search_term, lead_sponsor_class,
  count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, termination_rate_pct DESC, 2
"""


def termination_by_start_year(trials: DataFrame) -> DataFrame:
    """Termination rate by the year trials started."""
    out = T.rate_by(_with_start_year(trials), ["start_year"])
    return T.order_by_keys(out, ["start_year"]).select(
        "start_year", "total_trials", "terminated_trials", "termination_rate_pct"
    )


TERMINATION_BY_START_YEAR_SQL = CLEAN_TRIALS_CTE + f"""
SELECT strftime(start_date_parsed, '%Y') AS start_year,
  count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials WHERE start_date_parsed IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def termination_by_area_year(trials: DataFrame) -> DataFrame:
    """Termination rate per area and start year; year, then area."""
    out = T.rate_by(_with_start_year(trials), [AREA, "start_year"])
    return T.order_by_keys(out, ["start_year", AREA]).select(
        AREA, "start_year", "total_trials", "terminated_trials", "termination_rate_pct"
    )


TERMINATION_BY_AREA_YEAR_SQL = CLEAN_TRIALS_CTE + f"""
SELECT therapeutic_area_search_term, strftime(start_date_parsed, '%Y') AS start_year,
  count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM trials WHERE start_date_parsed IS NOT NULL GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
"""


def termination_by_condition(trials: DataFrame) -> DataFrame:
    """Termination rate per listed condition, each condition counted once per trial."""
    exploded = trials.select(F.explode(listed_conditions()).alias("condition"), "terminated_flag")
    out = T.rate_by(exploded, ["condition"])
    return T.order_by_metric(out, "total_trials", ["condition"]).select(
        "condition", "total_trials", "terminated_trials", "termination_rate_pct"
    )


_CONDITION_ITEMS_CTE = """,
condition_items AS (
  SELECT DISTINCT row_id, item AS condition, therapeutic_area_search_term, terminated_flag
  FROM (SELECT row_number() OVER () AS row_id, * FROM trials WHERE conditions IS NOT NULL) t,
       unnest(string_split(conditions, '; ')) AS u(item)
  WHERE item != '' AND item != 'UNSPECIFIED'
)
"""

TERMINATION_BY_CONDITION_SQL = CLEAN_TRIALS_CTE + _CONDITION_ITEMS_CTE + f"""
SELECT condition, count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct
FROM condition_items GROUP BY 1 ORDER BY total_trials DESC, 1
"""


def condition_counts(trials: DataFrame) -> DataFrame:
    """Trials listing each condition within each area."""
    exploded = trials.select(AREA, F.explode(listed_conditions()).alias("condition"))
    out = T.count_by(exploded, [AREA, "condition"])
    return out.orderBy(F.col(AREA).asc_nulls_first(), F.col("n_trials").desc(), "condition")


CONDITION_COUNTS_SQL = CLEAN_TRIALS_CTE + _CONDITION_ITEMS_CTE + """
SELECT therapeutic_area_search_term, condition, count(*)::BIGINT AS n_trials
FROM condition_items GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, n_trials DESC, 2
"""


# --- durations and enrollment -------------------------------------------------


def duration_by_area_phase(trials: DataFrame) -> DataFrame:
    """Mean duration in months per area and phase; area, then phase as text."""
    out = T.mean_by(_with_phase(trials), [AREA, "phase_clean"], "duration_months", "avg_duration_months")
    return T.order_by_keys(out, [AREA, "phase_clean"]).select(
        AREA, "phase_clean", "avg_duration_months", "n_trials"
    )


DURATION_BY_AREA_PHASE_SQL = CLEAN_TRIALS_CTE + """
SELECT therapeutic_area_search_term, phase_clean, round(avg(duration_months), 1) AS avg_duration_months,
  count(*)::BIGINT AS n_trials
FROM trials WHERE duration_months IS NOT NULL AND phase_clean != 'Not Applicable'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def duration_by_area(trials: DataFrame) -> DataFrame:
    """Mean duration per area over trials with an applicable phase; longest first."""
    out = T.mean_by(_with_phase(trials), [AREA], "duration_months", "avg_duration_months")
    return T.order_by_metric(out, "avg_duration_months", [AREA]).select(AREA, "avg_duration_months", "n_trials")


DURATION_BY_AREA_SQL = CLEAN_TRIALS_CTE + """
SELECT therapeutic_area_search_term, round(avg(duration_months), 1) AS avg_duration_months,
  count(*)::BIGINT AS n_trials
FROM trials WHERE duration_months IS NOT NULL AND phase_clean != 'Not Applicable'
GROUP BY 1 ORDER BY avg_duration_months DESC, 1 NULLS FIRST
"""


def duration_by_enrollment(trials: DataFrame) -> DataFrame:
    """Mean duration per enrollment bucket, all phases."""
    out = T.mean_by(_with_bucket(trials), ["enrollment_bucket"], "duration_months", "avg_duration_months")
    return T.order_by_ordinal(out, "enrollment_bucket", rules.ENROLLMENT_LABELS, unlisted_first=False).select(
        "enrollment_bucket", "avg_duration_months", "n_trials"
    )


DURATION_BY_ENROLLMENT_SQL = CLEAN_TRIALS_CTE + f"""
SELECT {bucket_sql('enrollment_count')} AS enrollment_bucket,
  round(avg(duration_months), 1) AS avg_duration_months, count(*)::BIGINT AS n_trials
FROM trials WHERE duration_months IS NOT NULL AND enrollment_count IS NOT NULL
GROUP BY 1 ORDER BY {bucket_rank_sql('enrollment_bucket')}
"""


def duration_by_sponsor_class(trials: DataFrame) -> DataFrame:
    """Mean duration per sponsor class, all phases; longest first."""
    out = T.mean_by(trials, ["lead_sponsor_class"], "duration_months", "avg_duration_months")
    return T.order_by_metric(out, "avg_duration_months", ["lead_sponsor_class"]).select(
        "lead_sponsor_class", "avg_duration_months", "n_trials"
    )


DURATION_BY_SPONSOR_CLASS_SQL = CLEAN_TRIALS_CTE + """
SELECT lead_sponsor_class, round(avg(duration_months), 1) AS avg_duration_months,
  count(*)::BIGINT AS n_trials
FROM trials WHERE duration_months IS NOT NULL GROUP BY 1 ORDER BY avg_duration_months DESC, 1
"""


def enrollment_by_area_phase(trials: DataFrame) -> DataFrame:
    """Mean enrollment per area and phase."""
    out = T.mean_by(_with_phase(trials), [AREA, "phase_clean"], "enrollment_count", "avg_enrollment")
    return T.order_by_keys(out, [AREA, "phase_clean"]).select(AREA, "phase_clean", "avg_enrollment", "n_trials")


ENROLLMENT_BY_AREA_PHASE_SQL = CLEAN_TRIALS_CTE + """
SELECT therapeutic_area_search_term, phase_clean, round(avg(enrollment_count), 1) AS avg_enrollment,
  count(*)::BIGINT AS n_trials
FROM trials WHERE enrollment_count IS NOT NULL AND phase_clean != 'Not Applicable'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def duration_quantiles_by_area_phase(trials: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of duration per area and phase (Greenwald-Khanna sketches).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so no group is ever sorted or gathered whole.
    """
    q = F.percentile_approx("duration_months", [0.25, 0.5, 0.75], accuracy)
    out = (
        T.filter_cohort(_with_phase(trials), not_null=("duration_months",))
        .groupBy(AREA, "phase_clean")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n_trials"))
    )
    return T.order_by_keys(
        out.select(
            AREA,
            "phase_clean",
            F.col("q")[0].alias("p25_months"),
            F.col("q")[1].alias("median_months"),
            F.col("q")[2].alias("p75_months"),
            "n_trials",
        ),
        [AREA, "phase_clean"],
    )


DURATION_QUANTILES_BY_AREA_PHASE_SQL = CLEAN_TRIALS_CTE + """,
ranked AS (
  SELECT therapeutic_area_search_term, phase_clean, duration_months,
    row_number() OVER (PARTITION BY therapeutic_area_search_term, phase_clean ORDER BY duration_months) AS rn,
    count(*) OVER (PARTITION BY therapeutic_area_search_term, phase_clean) AS n
  FROM trials WHERE duration_months IS NOT NULL AND phase_clean != 'Not Applicable'
)
SELECT therapeutic_area_search_term, phase_clean,
  min(duration_months) FILTER (WHERE rn >= 0.25 * n) AS p25_months,
  min(duration_months) FILTER (WHERE rn >= 0.5 * n) AS median_months,
  min(duration_months) FILTER (WHERE rn >= 0.75 * n) AS p75_months,
  max(n)::BIGINT AS n_trials
FROM ranked GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


# --- stop reasons ---------------------------------------------------------------


def stop_reasons(trials: DataFrame) -> DataFrame:
    """Stopped trials per stop-reason category; most frequent first."""
    out = T.count_by(_stopped_with_reason(trials), ["stop_reason_category"])
    return T.order_by_metric(out, "n_trials", ["stop_reason_category"])


STOP_REASONS_SQL = CLEAN_TRIALS_CTE + f"""
SELECT {stop_reason_sql('why_stopped')} AS stop_reason_category, count(*)::BIGINT AS n_trials
FROM trials WHERE terminated_flag = 1 AND why_stopped IS NOT NULL
GROUP BY 1 ORDER BY n_trials DESC, 1
"""


def stop_reasons_multilingual(trials: DataFrame) -> DataFrame:
    """Stopped trials per category, with German, French and Spanish reasons recognised besides the English ones.

    ``n_added`` counts the trials that the English keywords alone leave unclassified.
    """
    unknown = F.col("stop_reason_category") == rules.STOP_REASON_DEFAULT
    foreign = C.classify_keywords(C.plain_lower("why_stopped"), rules.FOREIGN_STOP_REASON_RULES)
    rows = _stopped_with_reason(trials).select(
        F.when(unknown, foreign).otherwise(F.col("stop_reason_category")).alias("category"), unknown.alias("unknown")
    )
    added = F.col("unknown") & (F.col("category") != rules.STOP_REASON_DEFAULT)
    out = rows.groupBy(F.col("category").alias("stop_reason_category")).agg(
        F.count(F.lit(1)).alias("n_trials"), F.count_if(added).alias("n_added")
    )
    return T.order_by_metric(out, "n_trials", ["stop_reason_category"])


STOP_REASONS_MULTILINGUAL_SQL = CLEAN_TRIALS_CTE + f""",
reasons AS (
  SELECT {stop_reason_sql('why_stopped')} AS english, {foreign_stop_reason_sql('why_stopped')} AS other
  FROM trials WHERE terminated_flag = 1 AND why_stopped IS NOT NULL
)
SELECT CASE WHEN english = 'Other/unspecified' THEN other ELSE english END AS stop_reason_category,
  count(*)::BIGINT AS n_trials,
  count(*) FILTER (WHERE english = 'Other/unspecified' AND other != 'Other/unspecified')::BIGINT AS n_added
FROM reasons GROUP BY 1 ORDER BY n_trials DESC, 1
"""


def stop_reasons_by_area(trials: DataFrame) -> DataFrame:
    """Stopped trials per area and category, with the category's share of the area."""
    out = T.count_by(_stopped_with_reason(trials), [AREA, "stop_reason_category"])
    out = T.share_within(out, "n_trials", [AREA])
    return out.orderBy(F.col(AREA).asc_nulls_first(), F.col("n_trials").desc(), "stop_reason_category").select(
        AREA, "stop_reason_category", "n_trials", "share_pct"
    )


STOP_REASONS_BY_AREA_SQL = CLEAN_TRIALS_CTE + f""",
counted AS (
  SELECT therapeutic_area_search_term, {stop_reason_sql('why_stopped')} AS stop_reason_category,
    count(*)::BIGINT AS n_trials
  FROM trials WHERE terminated_flag = 1 AND why_stopped IS NOT NULL GROUP BY 1, 2
)
SELECT *, {rate_sql('n_trials', 'sum(n_trials) OVER (PARTITION BY therapeutic_area_search_term)')} AS share_pct
FROM counted ORDER BY 1 NULLS FIRST, n_trials DESC, 2
"""


def stop_reasons_by_phase(trials: DataFrame) -> DataFrame:
    """Stopped trials per phase label and category, all phases."""
    out = T.count_by(_stopped_with_reason(trials), ["phase_clean", "stop_reason_category"])
    return out.orderBy("phase_clean", F.col("n_trials").desc(), "stop_reason_category")


STOP_REASONS_BY_PHASE_SQL = CLEAN_TRIALS_CTE + f"""
SELECT phase_clean, {stop_reason_sql('why_stopped')} AS stop_reason_category, count(*)::BIGINT AS n_trials
FROM trials WHERE terminated_flag = 1 AND why_stopped IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, n_trials DESC, 2
"""


def classify_stop_reasons(trials: DataFrame) -> DataFrame:
    """Each stopped trial with a reason, labelled with its stop-reason category."""
    return _stopped_with_reason(trials).select(
        "nct_id", AREA, "phase_clean", "why_stopped", "stop_reason_category"
    )


CLASSIFY_STOP_REASONS_SQL = CLEAN_TRIALS_CTE + f"""
SELECT nct_id, therapeutic_area_search_term, phase_clean, why_stopped,
  {stop_reason_sql('why_stopped')} AS stop_reason_category
FROM trials WHERE terminated_flag = 1 AND why_stopped IS NOT NULL
"""


def unclassified_stop_reasons(trials: DataFrame) -> DataFrame:
    """Normalised reason texts that no keyword rule matches, with counts."""
    rows = _stopped_with_reason(trials).filter(F.col("stop_reason_category") == rules.STOP_REASON_DEFAULT)
    keyed = rows.select(C.ascii_lower(C.normalize_whitespace("why_stopped")).alias("reason_key"))
    out = T.count_by(keyed, ["reason_key"])
    return T.order_by_metric(out, "n_trials", ["reason_key"])


UNCLASSIFIED_STOP_REASONS_SQL = CLEAN_TRIALS_CTE + f"""
SELECT {ascii_lower_sql("regexp_replace(regexp_replace(why_stopped, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')")} AS reason_key,
  count(*)::BIGINT AS n_trials
FROM trials WHERE terminated_flag = 1 AND why_stopped IS NOT NULL
  AND {stop_reason_sql('why_stopped')} = 'Other/unspecified'
GROUP BY 1 ORDER BY n_trials DESC, 1
"""


def stop_reason_keyword_hits(trials: DataFrame) -> DataFrame:
    """For each rule keyword, stopped trials whose reason mentions it.

    One pass: a global aggregate with one conditional count per keyword,
    then unpivoted to one row per keyword (zero counts included).
    """
    rows = T.filter_cohort(trials, not_null=("why_stopped",), equals={"terminated_flag": 1})
    lowered = C.ascii_lower("why_stopped")
    keywords = [(k, label) for label, kws in rules.STOP_REASON_RULES for k in kws]
    sums = rows.agg(
        *[F.sum(F.when(lowered.contains(k), 1).otherwise(0)).cast("bigint").alias(f"k{i}") for i, (k, _) in enumerate(keywords)]
    )
    hits = F.array(
        *[
            F.struct(
                F.lit(k).alias("keyword"),
                F.lit(label).alias("stop_reason_category"),
                F.coalesce(F.col(f"k{i}"), F.lit(0)).cast("bigint").alias("n_trials"),
            )
            for i, (k, label) in enumerate(keywords)
        ]
    )
    return sums.select(F.inline(hits))


STOP_REASON_KEYWORD_HITS_SQL = CLEAN_TRIALS_CTE + """,
keywords(keyword, stop_reason_category, pos) AS (VALUES """ + ", ".join(
    f"('{k}', '{label}', {i})"
    for i, (k, label) in enumerate((k, label) for label, kws in rules.STOP_REASON_RULES for k in kws)
) + f""")
SELECT k.keyword, k.stop_reason_category, count(t.why_stopped)::BIGINT AS n_trials
FROM keywords k LEFT JOIN (SELECT * FROM trials WHERE terminated_flag = 1 AND why_stopped IS NOT NULL) t
  ON contains({ascii_lower_sql('t.why_stopped')}, k.keyword)
GROUP BY k.keyword, k.stop_reason_category, k.pos ORDER BY k.pos
"""


# --- trends, status and sponsors --------------------------------------------------


def trials_started_by_year(trials: DataFrame) -> DataFrame:
    """Trials started per year and area; year, then area."""
    out = T.count_by(_with_start_year(trials), [AREA, "start_year"], "trials_started")
    return T.order_by_keys(out, ["start_year", AREA]).select(AREA, "start_year", "trials_started")


TRIALS_STARTED_BY_YEAR_SQL = CLEAN_TRIALS_CTE + """
SELECT therapeutic_area_search_term, strftime(start_date_parsed, '%Y') AS start_year,
  count(*)::BIGINT AS trials_started
FROM trials WHERE start_date_parsed IS NOT NULL GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
"""


def trials_completed_by_year(trials: DataFrame) -> DataFrame:
    """Trials per completion year (actual or expected) and area, with stopped counts."""
    rows = T.filter_cohort(trials, not_null=("completion_date_parsed",)).withColumn(
        "completion_year", C.year_text("completion_date_parsed")
    )
    out = rows.groupBy(AREA, "completion_year").agg(
        F.count(F.lit(1)).alias("n_trials"), F.sum("terminated_flag").cast("bigint").alias("n_terminated")
    )
    return T.order_by_keys(out, ["completion_year", AREA])


TRIALS_COMPLETED_BY_YEAR_SQL = CLEAN_TRIALS_CTE + """
SELECT therapeutic_area_search_term, strftime(completion_date_parsed, '%Y') AS completion_year,
  count(*)::BIGINT AS n_trials, sum(terminated_flag)::BIGINT AS n_terminated
FROM trials WHERE completion_date_parsed IS NOT NULL GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
"""


def status_by_area(trials: DataFrame) -> DataFrame:
    """Count and share of each registry status within each area."""
    out = T.count_by(trials, [AREA, "overall_status"])
    out = T.share_within(out, "n_trials", [AREA])
    return out.orderBy(
        F.col(AREA).asc_nulls_first(), F.col("n_trials").desc(), F.col("overall_status").asc_nulls_first()
    ).select(AREA, "overall_status", "n_trials", "share_pct")


STATUS_BY_AREA_SQL = CLEAN_TRIALS_CTE + f""",
counted AS (
  SELECT therapeutic_area_search_term, overall_status, count(*)::BIGINT AS n_trials FROM trials GROUP BY 1, 2
)
SELECT *, {rate_sql('n_trials', 'sum(n_trials) OVER (PARTITION BY therapeutic_area_search_term)')} AS share_pct
FROM counted ORDER BY 1 NULLS FIRST, n_trials DESC, 2 NULLS FIRST
"""


def sponsor_portfolio(trials: DataFrame) -> DataFrame:
    """Per lead sponsor: trials, stopped trials, rate, areas covered and mean enrollment.

    Two-level aggregation: first per (sponsor, area), then per sponsor, so the
    distinct area count needs no expand step and a dominant sponsor is
    reduced map-side in both levels.
    """
    per_area = trials.groupBy("lead_sponsor", AREA).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("terminated_flag").alias("t"),
        F.sum("enrollment_count").alias("e_sum"),
        F.count("enrollment_count").alias("e_n"),
    )
    out = per_area.groupBy("lead_sponsor").agg(
        F.sum("n").cast("bigint").alias("total_trials"),
        F.sum("t").cast("bigint").alias("terminated_trials"),
        F.count(AREA).cast("bigint").alias("n_areas"),
        F.sum("e_sum").alias("e_sum"),
        F.sum("e_n").alias("e_n"),
    )
    out = out.select(
        "lead_sponsor",
        "total_trials",
        "terminated_trials",
        C.percent("terminated_trials", "total_trials").alias("termination_rate_pct"),
        "n_areas",
        F.round(F.try_divide(F.col("e_sum"), F.col("e_n").cast("double")), 1).alias("avg_enrollment"),
    )
    return out.orderBy(F.col("total_trials").desc(), F.col("lead_sponsor").asc_nulls_first())


SPONSOR_PORTFOLIO_SQL = CLEAN_TRIALS_CTE + f"""
SELECT lead_sponsor, count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'count(*)')} AS termination_rate_pct,
  count(DISTINCT therapeutic_area_search_term)::BIGINT AS n_areas,
  round(avg(enrollment_count), 1) AS avg_enrollment
FROM trials GROUP BY 1 ORDER BY total_trials DESC, 1 NULLS FIRST
"""


def kpi_summary(trials: DataFrame) -> DataFrame:
    """One row of headline figures for the dashboard."""
    out = trials.agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.coalesce(F.sum("terminated_flag"), F.lit(0)).cast("bigint").alias("terminated_trials"),
        F.round(F.avg("duration_months"), 1).alias("avg_duration_months"),
        F.round(F.avg("enrollment_count"), 1).alias("avg_enrollment"),
        F.count_distinct("lead_sponsor").alias("n_sponsors"),
    )
    return out.select(
        "total_trials",
        "terminated_trials",
        C.percent("terminated_trials", "total_trials").alias("termination_rate_pct"),
        "avg_duration_months",
        "avg_enrollment",
        F.col("n_sponsors").cast("bigint").alias("n_sponsors"),
    )


KPI_SUMMARY_SQL = CLEAN_TRIALS_CTE + f"""
SELECT count(*)::BIGINT AS total_trials, coalesce(sum(terminated_flag), 0)::BIGINT AS terminated_trials,
  {rate_sql('sum(terminated_flag)', 'nullif(count(*), 0)')} AS termination_rate_pct,
  round(avg(duration_months), 1) AS avg_duration_months, round(avg(enrollment_count), 1) AS avg_enrollment,
  count(DISTINCT lead_sponsor)::BIGINT AS n_sponsors
FROM trials
"""


# --- row-level views ----------------------------------------------------------------


def trial_features(trials: DataFrame) -> DataFrame:
    """The clean trials with the dashboard's derived labels."""
    stopped = (F.col("terminated_flag") == 1) & F.col("why_stopped").isNotNull()
    return trials.select(
        *trials.columns,
        C.bucketize("enrollment_count").alias("enrollment_bucket"),
        F.when(stopped, C.classify_keywords("why_stopped")).alias("stop_reason_category"),
        C.year_text("start_date_parsed").alias("start_year"),
    )


TRIAL_FEATURES_SQL = CLEAN_TRIALS_CTE + f"""
SELECT *, {bucket_sql('enrollment_count')} AS enrollment_bucket,
  CASE WHEN terminated_flag = 1 AND why_stopped IS NOT NULL THEN {stop_reason_sql('why_stopped')} END
    AS stop_reason_category,
  strftime(start_date_parsed, '%Y') AS start_year
FROM trials
"""


def terminated_trials_list(trials: DataFrame) -> DataFrame:
    """Detail rows of stopped trials with size bucket and stop-reason category."""
    return trials.filter(F.col("terminated_flag") == 1).select(
        "nct_id",
        "brief_title",
        AREA,
        "phase_clean",
        "overall_status",
        "enrollment_count",
        "duration_months",
        "lead_sponsor",
        "lead_sponsor_class",
        "why_stopped",
        C.bucketize("enrollment_count").alias("enrollment_bucket"),
        C.classify_keywords("why_stopped").alias("stop_reason_category"),
    )


TERMINATED_TRIALS_LIST_SQL = CLEAN_TRIALS_CTE + f"""
SELECT nct_id, brief_title, therapeutic_area_search_term, phase_clean, overall_status, enrollment_count,
  duration_months, lead_sponsor, lead_sponsor_class, why_stopped,
  {bucket_sql('enrollment_count')} AS enrollment_bucket, {stop_reason_sql('why_stopped')} AS stop_reason_category
FROM trials WHERE terminated_flag = 1
"""


def trial_lookup(trials: DataFrame, nct_id: str) -> DataFrame:
    """Every stored row whose ``nct_id`` equals ``nct_id`` exactly (a pushed-down filter)."""
    return trials.filter(F.col("nct_id") == F.lit(nct_id))


# The eight analyses of the termination report, by name.
REPORT_ANALYSES = {
    "termination_by_area": termination_by_area,
    "termination_by_phase": termination_by_phase,
    "termination_by_area_phase": termination_by_area_phase,
    "duration_by_area_phase": duration_by_area_phase,
    "stop_reasons": stop_reasons,
    "termination_by_sponsor_class": termination_by_sponsor_class,
    "termination_by_enrollment": termination_by_enrollment,
    "trials_started_by_year": trials_started_by_year,
}


def report_results(trials: DataFrame) -> dict[str, DataFrame]:
    """The results of all ``REPORT_ANALYSES`` from one scan of ``trials``.

    All groupings are counted together and stored; each result then reads its
    own few groups.  What an analysis leaves out is a value of its keys, so it
    is dropped after counting.
    """
    reason = F.when(F.col("terminated_flag") == 1, C.classify_keywords("why_stopped"))
    rows = trials.select(
        AREA,
        "phase_clean",
        "lead_sponsor_class",
        C.bucketize("enrollment_count").alias("enrollment_bucket"),
        reason.alias("stop_reason_category"),
        C.year_text("start_date_parsed").alias("start_year"),
        "terminated_flag",
        "duration_months",
    )
    traits = rows.columns[:6]
    groupings = [[AREA], ["phase_clean"], [AREA, "phase_clean"], *([t] for t in traits[2:5]), [AREA, "start_year"]]
    counted = rows.groupingSets(groupings, *traits).agg(
        F.grouping_id().alias("grouping"),
        F.count(F.lit(1)).alias("total_trials"),
        F.sum("terminated_flag").alias("terminated_trials"),
        F.count("duration_months").alias("n_timed"),
        T.exact_mean("duration_months").alias("avg_duration_months"),
    )
    rate = C.percent("terminated_trials", "total_trials")
    counted = stored(counted.withColumn("termination_rate_pct", rate), "report_groups")

    def by(*keys: str) -> DataFrame:
        left_out = sum(1 << i for i, trait in enumerate(reversed(traits)) if trait not in keys)
        groups = counted.where(F.col("grouping") == left_out)
        return groups.where(F.col(keys[-1]).isNotNull()) if keys[-1] in traits[3:] else groups

    rates, ordinal = ("total_trials", "termination_rate_pct"), T.order_by_ordinal
    area_phase = _with_phase(by(AREA, "phase_clean"))
    timed = area_phase.where("n_timed > 0").select(AREA, "phase_clean", "avg_duration_months", F.col("n_timed").alias("n_trials"))
    reasons = by("stop_reason_category").select("stop_reason_category", F.col("total_trials").alias("n_trials"))
    started = by(AREA, "start_year").select(AREA, "start_year", F.col("total_trials").alias("trials_started"))
    areas = by(AREA).select(AREA, "total_trials", "terminated_trials", "termination_rate_pct")
    classes, buckets = by("lead_sponsor_class"), by("enrollment_bucket")
    return {
        "termination_by_area": T.order_by_metric(areas, "termination_rate_pct", [AREA]),
        "termination_by_phase": ordinal(_with_phase(by("phase_clean")), "phase_clean", rules.PHASE_ORDER).select("phase_clean", *rates),
        "termination_by_area_phase": ordinal(area_phase, "phase_clean", rules.PHASE_ORDER, leading=[AREA]).select(AREA, "phase_clean", *rates),
        "duration_by_area_phase": T.order_by_keys(timed, [AREA, "phase_clean"]),
        "stop_reasons": T.order_by_metric(reasons, "n_trials", ["stop_reason_category"]),
        "termination_by_sponsor_class": T.order_by_metric(classes, "termination_rate_pct", ["lead_sponsor_class"]).select("lead_sponsor_class", *rates),
        "termination_by_enrollment": ordinal(buckets, "enrollment_bucket", rules.ENROLLMENT_LABELS, unlisted_first=False).select("enrollment_bucket", *rates),
        "trials_started_by_year": T.order_by_keys(started, ["start_year", AREA]),
    }
