"""Declared schemas of every table the package reads or writes.

Readers always pass one of these, so no job depends on type inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


RAW_COLUMNS: tuple[str, ...] = (
    "nct_id",
    "brief_title",
    "therapeutic_area_search_term",
    "conditions",
    "overall_status",
    "phase",
    "start_date",
    "completion_date",
    "why_stopped",
    "enrollment_count",
    "study_type",
    "lead_sponsor",
    "lead_sponsor_class",
)

# Flat raw study rows, all text, as a page flattener writes them.
RAW_SCHEMA = StructType(_strings(*RAW_COLUMNS))

TRIAL_COLUMNS: tuple[str, ...] = (
    "nct_id",
    "brief_title",
    "therapeutic_area_search_term",
    "conditions",
    "overall_status",
    "terminated_flag",
    "phase_clean",
    "start_date_parsed",
    "completion_date_parsed",
    "duration_months",
    "why_stopped",
    "enrollment_count",
    "lead_sponsor",
    "lead_sponsor_class",
)

# The clean analysis table ``trials``.
TRIALS_SCHEMA = StructType(
    _strings("nct_id", "brief_title", "therapeutic_area_search_term", "conditions", "overall_status")
    + [
        StructField("terminated_flag", IntegerType(), True),
        StructField("phase_clean", StringType(), True),
        StructField("start_date_parsed", DateType(), True),
        StructField("completion_date_parsed", DateType(), True),
        StructField("duration_months", DoubleType(), True),
        StructField("why_stopped", StringType(), True),
        StructField("enrollment_count", DoubleType(), True),
        StructField("lead_sponsor", StringType(), True),
        StructField("lead_sponsor_class", StringType(), True),
    ]
)

# One registry study record, reduced to the modules the collector reads.
STUDY_SCHEMA = StructType(
    [
        StructField(
            "protocolSection",
            StructType(
                [
                    StructField(
                        "identificationModule",
                        StructType(_strings("nctId", "briefTitle", "officialTitle")),
                    ),
                    StructField(
                        "statusModule",
                        StructType(
                            _strings("overallStatus", "whyStopped")
                            + [
                                StructField("startDateStruct", StructType(_strings("date"))),
                                StructField("completionDateStruct", StructType(_strings("date"))),
                            ]
                        ),
                    ),
                    StructField(
                        "designModule",
                        StructType(
                            [
                                StructField("studyType", StringType()),
                                StructField("phases", ArrayType(StringType())),
                                StructField("enrollmentInfo", StructType(_strings("count"))),
                            ]
                        ),
                    ),
                    StructField(
                        "conditionsModule",
                        StructType([StructField("conditions", ArrayType(StringType()))]),
                    ),
                    StructField(
                        "sponsorCollaboratorsModule",
                        StructType(
                            [StructField("leadSponsor", StructType(_strings("name", "class")))]
                        ),
                    ),
                    StructField("descriptionModule", StructType(_strings("briefSummary"))),
                ]
            ),
        )
    ]
)

# One saved result page of a collection run.
STUDY_PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType(), True),
        StructField("pull_id", LongType(), True),
        StructField("search_term", StringType(), True),
        StructField("page_no", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("next_page_token", StringType(), True),
        StructField("corrupt_record", StringType(), True),
        StructField("studies", ArrayType(STUDY_SCHEMA), True),
    ]
)



def without_fields(schema: StructType, names: set[str]) -> StructType:
    """``schema`` with the named fields removed at every nesting level."""
    fields = []
    for f in schema.fields:
        if f.name in names:
            continue
        t = f.dataType
        if isinstance(t, StructType):
            t = without_fields(t, names)
        elif isinstance(t, ArrayType) and isinstance(t.elementType, StructType):
            t = ArrayType(without_fields(t.elementType, names), t.containsNull)
        fields.append(StructField(f.name, t, f.nullable))
    return StructType(fields)


# Saved pages as collection reads them: the long free texts that no raw
# column uses (official title, summary) are left out of the declared schema,
# so the Parquet reader never decodes them.
COLLECTION_PAGES_SCHEMA = without_fields(STUDY_PAGES_SCHEMA, {"officialTitle", "descriptionModule"})

# The terms a collection run pages through, by priority.
SEARCH_TERMS_SCHEMA = StructType(
    [
        StructField("term_id", LongType(), True),
        StructField("search_term", StringType(), True),
        StructField("term_rank", IntegerType(), True),
        StructField("added_on", DateType(), True),
    ]
)

# A page body as the registry returns it, for scanning saved JSON pages.
PAGE_BODY_SCHEMA = StructType(
    [
        StructField("studies", ArrayType(STUDY_SCHEMA), True),
        StructField("nextPageToken", StringType(), True),
        StructField("_corrupt_record", StringType(), True),
    ]
)

CLEANING_STATS_SCHEMA = StructType(
    [
        StructField(n, LongType(), False)
        for n in (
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
        )
    ]
    + [StructField("pct_rows_retained", DoubleType(), True)]
)

