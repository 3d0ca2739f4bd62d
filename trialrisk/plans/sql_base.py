"""Reference SQL (DuckDB dialect) for the cleaning rules, used to test the Spark plans.

The constants are common table expressions over the views ``registry_export``,
``study_pages`` and ``search_terms``.  Each analysis module appends its own
``SELECT`` to them, so a test can run the same question through an
independent engine and compare results row by row.
"""

from __future__ import annotations

from trialrisk import rules
from trialrisk.schemas import RAW_COLUMNS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in rules.NA_TOKENS)
_WS = "[ \\t\\n\\x0B\\f\\r]"
_NUMBER = _WS + "*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?" + _WS + "*"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{_UPPER}', '{_LOWER}')"


def _date_sql(c: str) -> str:
    y = f"split_part({c}, '-', 1)"
    m = f"coalesce(nullif(split_part({c}, '-', 2), ''), '1')"
    d = f"coalesce(nullif(split_part({c}, '-', 3), ''), '1')"
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?') "
        f"THEN try_cast({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END"
    )


def _number_sql(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    value = f"try_cast({stripped} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') AND isfinite({value}) THEN {value} END"
    )


def _phase_sql(c: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in rules.PHASE_MAP.items())
    return f"CASE {c} {whens} ELSE {_quote(rules.PHASE_DEFAULT)} END"


def null_tokens_select(columns=RAW_COLUMNS) -> str:
    return ",\n    ".join(
        f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in columns
    )


def stop_reason_sql(c: str) -> str:
    lowered = ascii_lower_sql(c)
    whens = []
    for label, kws in rules.STOP_REASON_RULES:
        test = " OR ".join(f"contains({lowered}, {_quote(k)})" for k in kws)
        whens.append(f"WHEN {test} THEN {_quote(label)}")
    return (
        f"CASE WHEN {c} IS NULL THEN NULL " + " ".join(whens)
        + f" ELSE {_quote(rules.STOP_REASON_DEFAULT)} END"
    )


def foreign_stop_reason_sql(c: str) -> str:
    whens = []
    for label, stems in rules.FOREIGN_STOP_REASON_RULES:
        test = " OR ".join(f"contains(lower(strip_accents({c})), {_quote(k)})" for k in stems)
        whens.append(f"WHEN {test} THEN {_quote(label)}")
    return "CASE " + " ".join(whens) + f" ELSE {_quote(rules.STOP_REASON_DEFAULT)} END"


def bucket_sql(c: str) -> str:
    parts = [f"WHEN {c} < {e} THEN {_quote(l)}" for e, l in zip(rules.ENROLLMENT_EDGES, rules.ENROLLMENT_LABELS)]
    return f"CASE WHEN {c} IS NULL THEN NULL " + " ".join(parts) + f" ELSE {_quote(rules.ENROLLMENT_LABELS[-1])} END"


def phase_rank_sql(c: str) -> str:
    whens = " ".join(f"WHEN {_quote(p)} THEN {i}" for i, p in enumerate(rules.PHASE_ORDER))
    return f"CASE {c} {whens} ELSE -1 END"


def bucket_rank_sql(c: str) -> str:
    whens = " ".join(f"WHEN {_quote(p)} THEN {i}" for i, p in enumerate(rules.ENROLLMENT_LABELS))
    return f"CASE {c} {whens} ELSE 99 END"


def rate_sql(part: str, total: str) -> str:
    return f"round(100.0::DOUBLE * {part} / {total}, 1)"


_STOPPED = ", ".join(_quote(s) for s in rules.STOPPED_STATUSES)
_MAPPED = ", ".join(_quote(k) for k in rules.PHASE_MAP)


def annotated_cte(source: str = "registry_export", extra: str = "") -> str:
    """CTEs ``raw_nulled`` and ``annotated`` over ``source``."""
    extra_sel = f"{extra}, " if extra else ""
    return f"""
raw_nulled AS (
  SELECT {extra_sel}
    {null_tokens_select()}
  FROM {source}
),
dated AS (
  SELECT *,
    {_phase_sql('phase')} AS phase_clean,
    (phase IS NULL OR phase NOT IN ({_MAPPED})) AS phase_unmapped,
    {_date_sql('start_date')} AS start_date_parsed,
    {_date_sql('completion_date')} AS completion_date_parsed,
    CASE WHEN overall_status IN ({_STOPPED}) THEN 1 ELSE 0 END::INTEGER AS terminated_flag,
    {_number_sql('enrollment_count')} AS enrollment_numeric,
    coalesce(lead_sponsor_class, {_quote(rules.SPONSOR_CLASS_DEFAULT)}) AS sponsor_class_clean,
    coalesce(study_type = {_quote(rules.KEPT_STUDY_TYPE)}, false) AS kept
  FROM raw_nulled
),
annotated AS (
  SELECT *,
    datediff('day', start_date_parsed, completion_date_parsed) / {rules.DAYS_PER_MONTH} AS duration_raw,
    CASE WHEN datediff('day', start_date_parsed, completion_date_parsed) / {rules.DAYS_PER_MONTH}
              BETWEEN {rules.DURATION_MIN_MONTHS} AND {rules.DURATION_MAX_MONTHS}
         THEN datediff('day', start_date_parsed, completion_date_parsed) / {rules.DAYS_PER_MONTH} END AS duration_months,
    CASE WHEN enrollment_numeric > 0 THEN enrollment_numeric END AS enrollment_clean
  FROM dated
)"""


def clean_cte(source: str = "registry_export", extra: str = "") -> str:
    """CTEs ending in ``trials``: the clean table over ``source``."""
    extra_sel = f"{extra}, " if extra else ""
    return (
        "WITH "
        + annotated_cte(source, extra)
        + f""",
trials AS (
  SELECT {extra_sel}nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status,
    terminated_flag, phase_clean, start_date_parsed, completion_date_parsed, duration_months,
    why_stopped, enrollment_clean AS enrollment_count, lead_sponsor,
    sponsor_class_clean AS lead_sponsor_class
  FROM annotated WHERE kept
)
"""
    )


# The clean table over the raw registry export.
CLEAN_TRIALS_CTE = clean_cte()
# Only the annotated raw rows (every row, before the study-type filter).
ANNOTATED_CTE = "WITH " + annotated_cte() + "\n"
