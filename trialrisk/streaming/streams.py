"""Streaming versions of collection, cleaning, the current table and monitoring.

Sources are folders (or globs) of Parquet files read with ``readStream`` and
a declared schema; every query keeps its progress and state in a checkpoint
folder, so it can stop and restart without losing or repeating rows.

Sinks are exactly-once:

* appends go to Spark's file sink, whose commit log skips a batch already
  written;
* updating results (running aggregates, per-pull recomputations) are written
  from ``foreachBatch`` into folders keyed by the batch id with dynamic
  partition overwrite, so a batch replayed after a failure overwrites its
  own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructType

from trialrisk import rules
from trialrisk.functions import columns as C
from trialrisk.operators import cleaning as CL
from trialrisk.operators import history as H
from trialrisk.operators import ingest as I
from trialrisk.operators import tables as T
from trialrisk.schemas import COLLECTION_PAGES_SCHEMA, RAW_SCHEMA, TRIALS_SCHEMA
from trialrisk.sources import readers as R

AREA = "therapeutic_area_search_term"


def read_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over Parquet files at ``source`` (a folder or a glob), in file order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_batch_partition(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``path``, partitioned by ``by`` and the batch id.

    Dynamic partition overwrite replaces only the partitions this batch
    writes, so a replayed batch overwrites its own earlier attempt.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id")
        .parquet(path)
    )


def _read_log(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A log written by :func:`_write_batch_partition`; no rows when nothing was written yet."""
    stored = R.read_if_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def latest_from_changelog(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of a changelog written one folder per batch id."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    packed = F.struct(F.col("batch_id"), *[F.col(c) for c in values])
    best = changelog.groupBy(*keys).agg(F.max(packed).alias("_b"))
    return best.select(*keys, *[F.col("_b." + c).alias(c) for c in values])


# --- cleaning ------------------------------------------------------------------------


def start_clean_trials(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean raw study rows as they arrive and append them to the ``trials`` folder ``sink``."""
    raw = read_stream(spark, source, RAW_SCHEMA, max_files_per_trigger)
    writer = (
        CL.clean_trials(raw)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_clean_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(TRIALS_SCHEMA).parquet(sink)


# --- running termination rate per area --------------------------------------------------


def start_termination_by_area(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-area trial and stopped counts current as raw rows stream in.

    The running counts live in the streaming aggregation state; each batch's
    updated areas go to the changelog.
    """
    clean = CL.clean_trials(read_stream(spark, source, RAW_SCHEMA, max_files_per_trigger))
    counts = clean.groupBy(AREA).agg(
        F.count(F.lit(1)).alias("total_trials"), F.sum("terminated_flag").cast("bigint").alias("terminated_trials")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_batch_partition(df, changelog, batch_id))
    )
    return _run(writer, available_now)


def termination_by_area_result(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest complete per-area result from the changelog."""
    log = _read_log(spark, changelog, f"{AREA} string, total_trials long, terminated_trials long, batch_id long")
    latest = latest_from_changelog(log, [AREA])
    out = latest.withColumn("termination_rate_pct", C.percent("terminated_trials", "total_trials"))
    return T.order_by_metric(out, "termination_rate_pct", [AREA]).select(
        AREA,
        F.col("total_trials").cast("bigint").alias("total_trials"),
        F.col("terminated_trials").cast("bigint").alias("terminated_trials"),
        "termination_rate_pct",
    )


# --- pages per term and hour -------------------------------------------------------------


PAGE_LOG_SCHEMA = "page_id long, search_term string, window_start timestamp, failed boolean, n_studies long, batch_id long"


def start_pages_per_hour(
    spark: SparkSession,
    source: str,
    page_log: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Log one narrow row per saved page as pages arrive, for the hourly counts.

    Nothing is held in streaming state, so a page counts however late it
    comes.  A batch delivered again overwrites its own rows.
    """
    pages = read_stream(spark, source, COLLECTION_PAGES_SCHEMA, max_files_per_trigger)
    slim = pages.select(
        "page_id",
        "search_term",
        F.date_trunc("hour", "fetched_at").alias("window_start"),
        I.page_failed().alias("failed"),
        I.study_count().cast("long").alias("n_studies"),
    )
    writer = slim.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: _write_batch_partition(df, page_log, batch_id)
    )
    return _run(writer, available_now)


def pages_per_hour_result(spark: SparkSession, page_log: str) -> DataFrame:
    """Pages, studies and failures per search term and UTC hour of fetch time; copies of a page count once."""
    log = _read_log(spark, page_log, PAGE_LOG_SCHEMA)
    once = log.groupBy("page_id").agg(F.min(F.struct("search_term", "window_start", "failed", "n_studies")).alias("page"))
    hourly = once.select("page.*").groupBy("search_term", "window_start").agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("n_studies"), F.lit(0)).alias("studies"),
        F.count_if("failed").alias("failed"),
    )
    return hourly.orderBy("search_term", "window_start")


# --- collection and the current table ------------------------------------------------------


_RAW_VERSIONS = StructType(list(RAW_SCHEMA.fields)).add("pull_id", LongType()).add("batch_id", LongType())
_LANDED = StructType(list(COLLECTION_PAGES_SCHEMA.fields)).add("batch_id", LongType())
_CURRENT_LOG = StructType(list(H.CURRENT_SCHEMA.fields)).add("deleted", BooleanType()).add("batch_id", LongType())


class CollectionSink:
    """Per-batch work of streaming collection.

    Each micro-batch of pages is landed (one folder per batch id), its
    failed pages are quarantined, and the raw rows of every pull the batch
    touched are recomputed from all landed pages of that pull.  They are
    stored under the batch id, and the batch is noted as the pull's newest
    version even if the pull has no rows any more; readers see only the
    newest version.  With ``keep_current`` the current row of every study
    that the batch may have changed is logged under the batch id; a study no
    pull holds any more gets a tombstone.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        search_terms: DataFrame | None,
        max_pages: int = rules.MAX_PAGES,
        keep_current: bool = False,
        snapshot_every: int = 20,
    ):
        self.spark = spark
        self.snapshot_every = snapshot_every
        self.current_snapshots = f"{out_dir}/current_snapshots"
        self.landing = f"{out_dir}/landing"
        self.quarantine = f"{out_dir}/quarantine"
        self.raw = f"{out_dir}/raw_by_pull"
        self.versions = f"{out_dir}/pull_versions"
        self.current_log = f"{out_dir}/current_log"
        self.search_terms = search_terms
        self.max_pages = max_pages
        self.keep_current = keep_current

    def landed_pages(self) -> DataFrame:
        """All landed pages; a filter on ``pull_id`` prunes the landing folders."""
        return self.spark.read.schema(COLLECTION_PAGES_SCHEMA).parquet(self.landing).select(
            *COLLECTION_PAGES_SCHEMA.fieldNames()
        )

    def raw_table(self, before: int | None = None) -> DataFrame:
        """The raw rows of every pull's newest version (of those older than batch ``before``)."""
        versions = _read_log(self.spark, self.versions, "pull_id long, batch_id long")
        if before is not None:
            versions = versions.filter(F.col("batch_id") < before)
        newest = versions.groupBy("pull_id").agg(F.max("batch_id").alias("batch_id"))
        stored = _read_log(self.spark, self.raw, _RAW_VERSIONS)
        return stored.join(newest, ["pull_id", "batch_id"]).select("pull_id", *RAW_SCHEMA.fieldNames())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, self.landing, batch_id, by=("pull_id",))
        landed = self.spark.read.schema(_LANDED).parquet(self.landing).filter(F.col("batch_id") == batch_id)
        touched = [r[0] for r in landed.select("pull_id").distinct().collect()]
        if not touched:
            return
        _write_batch_partition(landed.filter(I.page_failed()).drop("batch_id"), self.quarantine, batch_id)
        pages = self.landed_pages().filter(F.col("pull_id").isin(touched))
        raw = I.collect_trials(pages, self.search_terms, self.max_pages).select("pull_id", *RAW_SCHEMA.fieldNames())
        _write_batch_partition(raw, self.raw, batch_id)
        pulls = self.spark.createDataFrame([(p,) for p in touched], "pull_id long")
        _write_batch_partition(pulls, self.versions, batch_id)
        if self.keep_current:
            self._log_current(pages, touched, batch_id)
            if (batch_id + 1) % self.snapshot_every == 0:
                self._snapshot_current(batch_id)

    def _log_current(self, pages: DataFrame, touched: list[int], batch_id: int) -> None:
        """Log the current rows that the touched pulls change.

        Their new rows meet the current table as it was before this batch.
        Older pulls are read only if a study lost the row that was current:
        it left its pull, or its pull turned out to be older.
        """
        stored = _read_log(self.spark, self.raw, _RAW_VERSIONS).filter(F.col("batch_id") == batch_id)
        new = H.latest_per_study(H.as_current_rows(stored, _pull_times(pages)))
        before = self._current_view(upto=batch_id - 1).filter(~F.col("deleted")).select(*H.CURRENT_COLUMNS)
        held = before.filter(F.col("source_pull_id").isin(touched))
        rank = new.select("nct_id", F.struct("last_seen", "source_pull_id").alias("rank"))
        lost = held.join(rank, "nct_id", "left").filter(
            F.col("rank").isNull() | (F.col("rank") < F.struct("last_seen", "source_pull_id"))
        )
        lost = lost.select("nct_id")
        others = before.filter(~F.col("source_pull_id").isin(touched)).join(new, "nct_id", "left_semi")
        rows = new.unionByName(others)
        if not lost.isEmpty():
            older = self.raw_table(before=batch_id).filter(~F.col("pull_id").isin(touched)).join(lost, "nct_id", "left_semi")
            rows = rows.unionByName(H.as_current_rows(older, _pull_times(self.landed_pages())))
        winners = H.latest_per_study(rows)
        gone = lost.join(winners, "nct_id", "left_anti")
        tombstones = gone.select(
            "nct_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in H.CURRENT_SCHEMA.fields if f.name != "nct_id"]
        )
        entries = winners.withColumn("deleted", F.lit(False)).unionByName(
            tombstones.select(*H.CURRENT_COLUMNS).withColumn("deleted", F.lit(True))
        )
        _write_batch_partition(entries, self.current_log, batch_id)

    def _current_view(self, upto: int | None = None) -> DataFrame:
        """Newest row per study from the latest snapshot plus the log entries after it."""
        log = _read_log(self.spark, self.current_log, _CURRENT_LOG)
        snapshots = _read_log(self.spark, self.current_snapshots, _CURRENT_LOG)
        if upto is not None:
            log, snapshots = (df.filter(F.col("batch_id") <= upto) for df in (log, snapshots))
        newest = snapshots.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            log = snapshots.filter(F.col("batch_id") == newest).unionByName(log.filter(F.col("batch_id") > newest))
        return latest_from_changelog(log, ["nct_id"])

    def _snapshot_current(self, batch_id: int) -> None:
        """Write the current table as of ``batch_id``; later reads skip the log before it."""
        view = self._current_view(upto=batch_id).filter(~F.col("deleted"))
        _write_batch_partition(view.select(*H.CURRENT_COLUMNS, "deleted"), self.current_snapshots, batch_id)

    def current_table(self) -> DataFrame:
        """The standing current table: the newest row per study, tombstones removed."""
        return self._current_view().filter(~F.col("deleted")).select(*H.CURRENT_COLUMNS)


def _pull_times(pages: DataFrame) -> DataFrame:
    return pages.groupBy("pull_id").agg(F.min("fetched_at").alias("pull_time"))


def start_collect_trials(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    search_terms: DataFrame | None,
    keep_current: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = 20,
) -> tuple[StreamingQuery, CollectionSink]:
    """Collect studies continuously as saved pages arrive (late and out of order)."""
    sink = CollectionSink(spark, out_dir, search_terms, keep_current=keep_current, snapshot_every=snapshot_every)
    pages = read_stream(spark, source, COLLECTION_PAGES_SCHEMA, max_files_per_trigger)
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer, available_now), sink
