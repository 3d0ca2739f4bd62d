"""Readers: every table is read with its declared schema, never inferred."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialrisk.schemas import (
    COLLECTION_PAGES_SCHEMA,
    PAGE_BODY_SCHEMA,
    RAW_SCHEMA,
    SEARCH_TERMS_SCHEMA,
    STUDY_PAGES_SCHEMA,
    TRIALS_SCHEMA,
)

REGISTRY_EXPORT = "registry_export"
STUDY_PAGES = "study_pages"
SEARCH_TERMS = "search_terms"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet with a declared schema; filters and projections push down to the scan."""
    return spark.read.schema(schema).parquet(path)


def read_registry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw study rows (all text)."""
    return read_parquet(spark, table_path(data_dir, REGISTRY_EXPORT), RAW_SCHEMA)


def read_study_pages(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Saved result pages, one row per page, with nested study records.

    By default the records carry only the fields collection uses; ``full``
    reads every documented field.
    """
    schema = STUDY_PAGES_SCHEMA if full else COLLECTION_PAGES_SCHEMA
    return read_parquet(spark, table_path(data_dir, STUDY_PAGES), schema)


def read_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search-term table (term and its priority rank)."""
    return read_parquet(spark, table_path(data_dir, SEARCH_TERMS), SEARCH_TERMS_SCHEMA)


def read_trials(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored ``trials`` table (Parquet, partitioned or not) with its schema.

    Declaring the schema lets an empty stored table open with the right
    columns and types.
    """
    df = spark.read.schema(TRIALS_SCHEMA).parquet(path)
    return df.select(*TRIALS_SCHEMA.fieldNames())


def read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan saved JSON result bodies laid out as ``search_term=<t>/page_no=<n>/`` folders.

    Each file is one page body.  A body that does not decode keeps its text
    in ``_corrupt_record``, which marks the page as failed.  The folder
    names become the ``search_term`` and ``page_no`` columns.
    """
    df = (
        spark.read.schema(PAGE_BODY_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    return df.withColumn("page_no", F.col("page_no").cast("int"))


RESPONSE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RESPONSE_SCHEMA = (
    "page_id long, pull_id long, search_term string, page_no int, fetched_at timestamp, http_status int, body string"
)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved responses as result pages, ready for collection.

    The files hold one JSON object per line: the fields of ``RESPONSE_SCHEMA``,
    with the body as the text that was received.  A body that is not one whole
    JSON object is kept in ``corrupt_record``, which marks its page as failed
    and leaves all others alone; a missing key means null.
    """
    responses = spark.read.schema(RESPONSE_SCHEMA).option("timestampFormat", RESPONSE_TIME).json(path)
    record = COLLECTION_PAGES_SCHEMA["studies"].dataType.simpleString()
    # Read as a list, a body with anything before or after its object has no single item.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<nextPageToken:string,studies:{record}>>")
    body = F.when(F.size(bodies) == 1, F.get(bodies, 0))
    rows = responses.withColumn("_page", body)
    return rows.select(
        "page_id", "pull_id", "search_term", "page_no", "fetched_at", "http_status",
        F.col("_page.nextPageToken").alias("next_page_token"),
        F.when(F.col("_page").isNull(), F.coalesce("body", F.lit(""))).alias("corrupt_record"),
        F.col("_page.studies").alias("studies"),
    )


def table_stream_source(data_dir: str, name: str) -> str:
    """A file-stream source path for one stored table file.

    Stream sources take folders or glob patterns; the one-character class
    turns the table's file name into a pattern that matches just that file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_if_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
