"""Domain rules: the constants the cleaning and analysis steps apply.

Each value here must match the study registry conventions exactly, so they
are listed plainly and in their natural order.
"""

from __future__ import annotations

# Whole-field texts that a CSV reader treats as missing: the empty string plus
# the default missing-value markers of the pandas CSV reader.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Registry phase codes and their report labels.
PHASE_MAP: dict[str, str] = {
    "PHASE1": "Phase 1",
    "PHASE2": "Phase 2",
    "PHASE3": "Phase 3",
    "PHASE4": "Phase 4",
    "EARLY_PHASE1": "Early Phase 1",
    "NA": "Not Applicable",
}
PHASE_DEFAULT = "Not Applicable"
# Label order used when reports list phases.
PHASE_ORDER: tuple[str, ...] = ("Early Phase 1", "Phase 1", "Phase 2", "Phase 3", "Phase 4")

# Statuses of a trial that stopped before its planned end.
STOPPED_STATUSES: tuple[str, ...] = ("TERMINATED", "WITHDRAWN", "SUSPENDED")

# The only study type kept for analysis.
KEPT_STUDY_TYPE = "INTERVENTIONAL"

# Duration limits in months; values outside are treated as data errors.
DURATION_MIN_MONTHS = 0.0
DURATION_MAX_MONTHS = 240.0
DAYS_PER_MONTH = 30.44

SPONSOR_CLASS_DEFAULT = "UNKNOWN"

# Stop-reason categories, in priority order, with the substrings that select
# them (matched with ASCII case ignored).  Text matching none is the fallback.
STOP_REASON_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Low enrollment/recruitment", ("enroll", "accrual", "recruit")),
    ("COVID-19/pandemic-related", ("covid", "pandemic")),
    ("Safety concern", ("safety", "adverse", "toxicity")),
    ("Lack of efficacy", ("efficacy", "futility")),
    ("Funding issue", ("fund", "financ")),
    ("Business/sponsor decision", ("business", "sponsor decision", "strategic")),
)
STOP_REASON_DEFAULT = "Other/unspecified"

# Enrollment size buckets: each edge belongs to the bucket above it.
ENROLLMENT_EDGES: tuple[float, ...] = (50, 200, 500)
ENROLLMENT_LABELS: tuple[str, ...] = ("<50", "50-199", "200-499", "500+")

# Collection defaults: pages followed per search term, and the terms searched
# when no term table is given, by priority.
MAX_PAGES = 5
DEFAULT_TERMS: tuple[str, ...] = ("oncology", "cardiology", "neurology", "immunology")

# Separator used when a study's condition list is joined into one text, and
# the text used when it has none.
CONDITION_SEPARATOR = "; "
CONDITIONS_DEFAULT = "UNSPECIFIED"
PHASE_CODE_DEFAULT = "NA"

# Word stems that name a stop reason in German, French and Spanish, in priority
# order, written without accents; used where the rules above find no category.
FOREIGN_STOP_REASON_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Low enrollment/recruitment", ("rekrut", "recrut", "reclut")),
    ("COVID-19/pandemic-related", ("pandemi",)),
    (
        "Safety concern",
        (
            "sicherheit", "nebenwirkung", "toxiz", "securite", "indesirable", "toxicite", "seguridad", "adverso",
            "toxicidad",
        ),
    ),
    ("Lack of efficacy", ("wirksam", "efficacite", "eficacia", "futili")),
    ("Funding issue", ("finanz", "forderung", "fonds", "fondos")),
    ("Business/sponsor decision", ("geschaft", "strategisch", "strategique", "estrategic", "comercial")),
)
