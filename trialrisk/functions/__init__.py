"""Column expressions used by the cleaning and analysis operators."""

from trialrisk.functions.columns import (
    ascii_lower,
    bind,
    bucketize,
    classify_keywords,
    coerce_numeric,
    contains_any,
    duration_months,
    fill_missing,
    first_or_default,
    flag_in,
    is_numeric_text,
    join_or_default,
    normalize_whitespace,
    null_non_positive,
    null_outside,
    null_tokens,
    ordinal,
    parse_partial_date,
    percent,
    recode,
    year_text,
)

__all__ = [
    "ascii_lower",
    "bind",
    "bucketize",
    "classify_keywords",
    "coerce_numeric",
    "contains_any",
    "duration_months",
    "fill_missing",
    "first_or_default",
    "flag_in",
    "is_numeric_text",
    "join_or_default",
    "normalize_whitespace",
    "null_non_positive",
    "null_outside",
    "null_tokens",
    "ordinal",
    "parse_partial_date",
    "percent",
    "recode",
    "year_text",
]
