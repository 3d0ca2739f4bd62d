"""Column expressions: every rule of the cleaning and analysis steps.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation and never call back into Python.  They are
written to behave the same with ANSI mode on or off.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialrisk import rules

ColumnOrName = Column | str

# White space as used in free text: space, tab, line feed, vertical tab,
# form feed and carriage return.
_WS = "[ \\t\\n\\x0B\\f\\r]"
# A date written as a four-digit year with optional one- or two-digit month
# and day.
_PARTIAL_DATE = "^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?\\z"
# A finite decimal number: optional sign, digits with optional fraction,
# optional exponent, optional surrounding white space.
_NUMBER = (
    "^" + _WS + "*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?" + _WS + "*\\z"
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` evaluated once.

    Filters that Spark pushes below a projection inline the projected
    expressions, and filters get no common-subexpression elimination, so an
    expression that names an input several times would be recomputed for
    each mention.  Binding the input to a lambda variable (over a one-item
    array) keeps it to one evaluation wherever the expression is inlined.
    """
    return F.get(F.transform(F.array(value), body), 0)


def null_tokens(c: ColumnOrName, tokens: Iterable[str] = rules.NA_TOKENS) -> Column:
    """Null when the whole text equals one of ``tokens`` (exact, case-sensitive)."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens) | c.isNull(), c)


def ascii_lower(c: ColumnOrName) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def _accented_letters() -> tuple[str, str]:
    """Every single character that is an ASCII letter with marks, and those plain letters in lower case."""
    accented = plain = ""
    for char in map(chr, range(0xC0, 0x2000)):
        parts = unicodedata.normalize("NFD", char)
        if len(parts) > 1 and parts[0] in string.ascii_letters and all(map(unicodedata.combining, parts[1:])):
            accented, plain = accented + char, plain + parts[0].lower()
    return accented, plain


def plain_lower(c: ColumnOrName) -> Column:
    """Lower-case ASCII letters, with accents and umlauts taken off, whether one character or combining marks."""
    accented, plain = _accented_letters()
    letters = F.translate(_col(c), string.ascii_uppercase + accented, string.ascii_lowercase + plain)
    return F.regexp_replace(letters, "\\p{M}+", "")


def normalize_whitespace(c: ColumnOrName) -> Column:
    """Trim surrounding white space and turn inner runs of it into one space."""
    return F.regexp_replace(_strip(_col(c)), _WS + "+", " ")


def recode(
    c: ColumnOrName,
    mapping: Mapping[str, str] = rules.PHASE_MAP,
    default: str = rules.PHASE_DEFAULT,
) -> Column:
    """Exact, case-sensitive lookup of ``c`` in ``mapping``; ``default`` otherwise."""
    c = _col(c)
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def flag_in(c: ColumnOrName, values: Iterable[str] = rules.STOPPED_STATUSES) -> Column:
    """1 when ``c`` is exactly one of ``values``; 0 otherwise, null included."""
    return F.when(_col(c).isin(list(values)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def parse_partial_date(c: ColumnOrName) -> Column:
    """Parse ``YYYY``, ``YYYY-M`` or ``YYYY-M-D`` text to a DATE.

    A missing month or day means the first.  Any other text, or a date that
    does not exist (``2021-02-30``, ``2019-13``), gives null.  The parts are
    checked arithmetically (month 1 to 12, day within the month's length)
    before ``make_date`` builds the value, so no formatter runs and nothing
    throws for invalid dates.
    """
    c = _col(c)

    def from_parts(parts: Column) -> Column:
        year = F.get(parts, 0).try_cast("int")
        month = F.coalesce(F.get(parts, 1), F.lit("1")).try_cast("int")
        day = F.coalesce(F.get(parts, 2), F.lit("1")).try_cast("int")
        plausible = (month >= 1) & (month <= 12) & (day >= 1)
        month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
        return F.when(plausible, F.when(day <= month_length, F.make_date(year, month, day)))

    return F.when(c.rlike(_PARTIAL_DATE), bind(F.split(c, "-"), from_parts))


def duration_months(
    start: ColumnOrName, end: ColumnOrName, days_per_month: float = rules.DAYS_PER_MONTH
) -> Column:
    """Whole days from ``start`` to ``end`` divided by ``days_per_month``."""
    return F.datediff(_col(end), _col(start)).cast("double") / F.lit(float(days_per_month))


def null_outside(
    c: ColumnOrName,
    lo: float = rules.DURATION_MIN_MONTHS,
    hi: float = rules.DURATION_MAX_MONTHS,
) -> Column:
    """Keep ``c`` when it lies in [lo, hi]; null otherwise."""
    return bind(_col(c), lambda x: F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), x))


def is_numeric_text(c: ColumnOrName) -> Column:
    """True when the text is a finite decimal number; false for null."""
    c = _col(c)
    value = F.when(c.rlike(_NUMBER), _strip(c).try_cast("double"))
    finite = value.isNotNull() & (F.abs(value) != F.lit(float("inf")))
    return F.coalesce(finite, F.lit(False))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, "^" + _WS + "+|" + _WS + "+$", "")


def coerce_numeric(c: ColumnOrName) -> Column:
    """Text to DOUBLE when it is a finite decimal number, else null.

    Accepts an optional sign, digits with an optional fraction and an
    optional exponent, with surrounding white space.  ``inf``, ``NaN``,
    ``1,200`` and words give null.
    """
    c = _col(c)

    def finite(v: Column) -> Column:
        return F.when(v.isNotNull() & (F.abs(v) != F.lit(float("inf"))), v)

    return F.when(c.rlike(_NUMBER), bind(_strip(c).try_cast("double"), finite))


def null_non_positive(c: ColumnOrName) -> Column:
    """Keep ``c`` when above zero; null otherwise."""
    c = _col(c)
    return F.when(c > F.lit(0), c)


def fill_missing(c: ColumnOrName, value: str = rules.SPONSOR_CLASS_DEFAULT) -> Column:
    """Replace null with ``value``."""
    return F.coalesce(_col(c), F.lit(value))


def contains_any(c: ColumnOrName, keywords: Iterable[str]) -> Column:
    """True when ``c`` contains any keyword, ignoring ASCII case."""
    lowered = ascii_lower(c)
    expr = None
    for k in keywords:
        test = lowered.contains(k.lower())
        expr = test if expr is None else (expr | test)
    return expr if expr is not None else F.lit(False)


def classify_keywords(
    c: ColumnOrName,
    rules_: Sequence[tuple[str, Sequence[str]]] = rules.STOP_REASON_RULES,
    default: str = rules.STOP_REASON_DEFAULT,
) -> Column:
    """Label of the first rule whose keyword ``c`` contains; null for null."""
    c = _col(c)
    expr = None
    for label, keywords in rules_:
        test = contains_any(c, keywords)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    expr = F.lit(default) if expr is None else expr.otherwise(default)
    return F.when(c.isNotNull(), expr)


def bucketize(
    c: ColumnOrName,
    edges: Sequence[float] = rules.ENROLLMENT_EDGES,
    labels: Sequence[str] = rules.ENROLLMENT_LABELS,
) -> Column:
    """Label of the bucket holding ``c``; an edge belongs to the bucket above."""
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs one label more than edges")
    c = _col(c)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        test = c < F.lit(edge)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])
    return F.when(c.isNotNull(), expr)


def ordinal(c: ColumnOrName, order: Sequence[str], unlisted: int | None = None) -> Column:
    """Position of ``c`` in ``order`` (from 0); ``unlisted`` for other values."""
    c = _col(c)
    expr = None
    for i, label in enumerate(order):
        expr = F.when(c == label, i) if expr is None else expr.when(c == label, i)
    if expr is None:
        return F.lit(unlisted)
    return expr.otherwise(F.lit(unlisted)) if unlisted is not None else expr


def year_text(c: ColumnOrName) -> Column:
    """Four-digit year of a DATE, as text."""
    return F.date_format(_col(c), "yyyy")


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 1, half_even: bool = False) -> Column:
    """``100 * part / total`` as DOUBLE, rounded to ``scale`` decimals; null when total is 0."""
    ratio = F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(total).cast("double"))
    return (F.bround if half_even else F.round)(ratio, scale)


def first_or_default(arr: ColumnOrName, default: str = rules.PHASE_CODE_DEFAULT) -> Column:
    """First item of a non-empty array; ``default`` when it is null or empty."""
    arr = _col(arr)
    return F.when(F.size(arr) > 0, F.get(arr, 0)).otherwise(F.lit(default))


def join_or_default(
    arr: ColumnOrName,
    sep: str = rules.CONDITION_SEPARATOR,
    default: str = rules.CONDITIONS_DEFAULT,
) -> Column:
    """Join non-null items in order; ``default`` when the array is null or empty."""
    arr = _col(arr)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep)).otherwise(F.lit(default))
