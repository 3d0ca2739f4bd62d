"""Writers: the published ``trials`` table, per-pull raw tables, CSV exports and reports.

Every writer overwrites its target through Spark's own overwrite modes, so
re-running a job replaces its earlier output instead of appending to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from trialrisk.operators.tables import EmptyInputError, normalize_na_tokens
from trialrisk.schemas import RAW_COLUMNS, RAW_SCHEMA, TRIALS_SCHEMA
from trialrisk.sources.readers import read_if_stored, read_trials

TRIALS_VIEW = "trials"
PARTITION_COLUMNS = ("therapeutic_area_search_term", "phase_clean")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder: header, quotes doubled, no trimming, nulls as empty fields.

    Every text field is quoted, so an empty string and a null both read back
    as null while leading or trailing spaces, commas, quotes and line breaks
    survive.  Dates are written as ``yyyy-MM-dd``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType, na_tokens=()) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    ``na_tokens`` (for example ``rules.NA_TOKENS`` for raw exports) are turned
    into null in every text column.  A missing path raises, so a stage never
    runs on nothing.  Each file is read by one task; for large files see
    ``csv_blocks.read_csv_blocks``.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return normalize_na_tokens(df, na_tokens) if na_tokens else df


def write_lookup_layout(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = PARTITION_COLUMNS,
    key: str = "nct_id",
) -> None:
    """Overwrite ``path`` laid out for lookups by area, phase and id.

    Files are partitioned by ``partition_by`` (folder pruning), sorted by
    ``key`` within each file (tight row-group min/max statistics) and carry a
    Parquet Bloom filter on ``key`` (skips row groups on equality lookups).
    Rows are range-partitioned on the folder columns plus the key: each
    writer gets a contiguous slice, so a folder is written as a few files
    with disjoint key ranges, and a large area is split by key range over
    many writers instead of landing on one.  A hash of the whole row is the
    last range key, so even an id repeated on a large share of the rows is
    spread over several writers.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    ordered = df.repartitionByRange(*[F.col(c) for c in partition_by], F.col(key), row_hash).sortWithinPartitions(
        *partition_by, key
    )
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .option(f"parquet.bloom.filter.expected.ndv#{key}", "1000000")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def publish_trials(trials: DataFrame, path: str) -> None:
    """Replace the stored ``trials`` table with ``trials`` (never appends).

    Each load is written to a folder of its own below ``path``, and noted in
    the table ``loads`` once it is complete.  Readers take the newest noted
    load, so a load that fails midway leaves the earlier one in place.  Earlier
    loads stay on disk for whoever is still reading them.
    """
    spark, path = trials.sparkSession, path.rstrip("/")
    newest = _newest_load(spark, path)
    number = newest["number"] + 1 if newest else 1
    folder = f"load-{number}-{uuid.uuid4().hex[:12]}"
    write_lookup_layout(trials.select(*TRIALS_SCHEMA.fieldNames()), f"{path}/{folder}")
    spark.range(1).select(F.lit(number).alias("number"), F.lit(folder).alias("folder")).write.mode("append").parquet(f"{path}/loads")


def _newest_load(spark: SparkSession, path: str) -> Row | None:
    loads = read_if_stored(spark, f"{path}/loads", StructType.fromDDL("number int, folder string"))
    return None if loads is None else loads.orderBy(F.desc("number"), F.desc("folder")).first()


def published_trials(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete load of the table published at ``path``; without one this fails."""
    load = _newest_load(spark, path.rstrip("/"))
    if load is None:
        raise EmptyInputError(f"no trials are published at {path}")
    return read_trials(spark, f"{path.rstrip('/')}/{load['folder']}")


def open_trials(spark: SparkSession, path: str, view: str = TRIALS_VIEW) -> DataFrame:
    """Scan the published table with its declared schema and register it for SQL as ``view``."""
    published_trials(spark, path).createOrReplaceTempView(view)
    return spark.table(view)


def lookup_trial(spark: SparkSession, path: str, nct_id: str) -> DataFrame:
    """Every published row of study ``nct_id`` (exact match).

    The equality filter reaches the Parquet reader, where the id-sorted
    files' min/max statistics and the Bloom filter skip the row groups that
    cannot hold the id.
    """
    return published_trials(spark, path).filter(F.col("nct_id") == F.lit(nct_id))


def write_raw_by_pull(raw: DataFrame, path: str) -> None:
    """Write raw study rows partitioned by ``pull_id``, replacing only the pulls present.

    Dynamic partition overwrite keeps the folders of pulls that are not in
    ``raw``, so each pull's rows are replaced as a unit.  The rows should come
    in ranges of pull and id, as from ``collect_trials`` with ``by_pull``: each
    writer then holds a slice of one or two pulls, so a pull is stored as a few
    id-sorted files rather than one small file from every task.
    """
    (
        raw.select("pull_id", *RAW_COLUMNS)
        .sortWithinPartitions("pull_id", "nct_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pull_id")
        .parquet(path)
    )


def read_raw_by_pull(spark: SparkSession, path: str) -> DataFrame:
    """Read a per-pull raw table written by :func:`write_raw_by_pull`."""
    schema = StructType(list(RAW_SCHEMA.fields)).add("pull_id", LongType())
    return spark.read.schema(schema).parquet(path).select("pull_id", *RAW_COLUMNS)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a plain Parquet folder (quarantine lists, intermediate tables)."""
    df.write.mode("overwrite").parquet(path)


def write_report(lines: DataFrame, path: str, title: str = "Data Cleaning Summary") -> None:
    """Write report lines (position, label, value) as a small Markdown file folder.

    The lines are formatted by Spark and written as one text part; the
    report has a fixed number of lines, so one task writes it.
    """
    text = F.concat(
        F.lit("- "),
        F.col("label"),
        F.lit(": "),
        F.coalesce(F.regexp_replace(F.format_number(F.col("value"), 1), r"\.0$|,", ""), F.lit("n/a")),
    )
    header = lines.sparkSession.createDataFrame([(0, f"## {title}")], "position int, value string")
    body = lines.select("position", text.alias("value"))
    (
        header.unionByName(body)
        .coalesce(1)
        .sortWithinPartitions("position")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )
