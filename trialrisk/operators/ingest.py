"""From saved result pages to flat raw study rows.

A collection run (``pull_id``) pages through each search term; a chain is
the pages of one pull and term.  Saved pages are dirty: exact copies, the
same page saved twice, failed requests, gaps, early ends and chains longer
than the page cap.  The decisions about which pages to use are made on page
metadata only (a few small columns per page); the heavy ``studies`` arrays
are touched once, when the used pages are joined back on ``page_id`` and
exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialrisk import rules
from trialrisk.functions import columns as C
from trialrisk.operators.tables import EmptyInputError, dedup_keep_first, stored
from trialrisk.schemas import RAW_COLUMNS

CHAIN_KEYS = ("pull_id", "search_term")
_NO_PAGE = 1 << 30


def page_failed(status: Column | str = "http_status", corrupt: Column | str = "corrupt_record") -> Column:
    """A page failed when its status is not 200 or its body did not decode."""
    status = F.col(status) if isinstance(status, str) else status
    corrupt = F.col(corrupt) if isinstance(corrupt, str) else corrupt
    return F.coalesce(status != F.lit(200), F.lit(True)) | corrupt.isNotNull()


def has_token(token: Column | str = "next_page_token") -> Column:
    token = F.col(token) if isinstance(token, str) else token
    return F.coalesce(token != F.lit(""), F.lit(False))


def page_metadata(pages: DataFrame) -> DataFrame:
    """One row per distinct saved page (exact copies collapse), without the studies.

    Only small columns are read, so this scan prunes the nested studies.
    """
    return pages.select(
        "page_id",
        "pull_id",
        "search_term",
        "page_no",
        "fetched_at",
        page_failed().alias("failed"),
        has_token().alias("has_token"),
        F.col("corrupt_record").isNotNull().alias("has_body"),
        "http_status",
    ).distinct()


def latest_pages(meta: DataFrame) -> DataFrame:
    """Per pull, term and page number, the saved page that wins: latest fetch, then greatest id."""
    packed = F.struct("fetched_at", "page_id", "failed", "has_token")
    win = meta.groupBy("pull_id", "search_term", "page_no").agg(F.max(packed).alias("w"))
    return win.select(
        "pull_id",
        "search_term",
        "page_no",
        F.col("w.page_id").alias("page_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.failed").alias("failed"),
        F.col("w.has_token").alias("has_token"),
    )


def chain_limits(latest: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Per pull and term: how many pages of the chain are used, and why it ends.

    Page j is used when j <= max_pages, pages 1..j all exist and none
    failed, and pages 1..j-1 carry a non-empty token.  Only page numbers
    1..max_pages matter, so each chain's list of present pages is bounded by
    ``max_pages`` entries.
    """
    in_range = (F.col("page_no") >= 1) & (F.col("page_no") <= max_pages)
    # The range test sits inside the aggregates rather than in a filter, so
    # every chain gets a row, including one with no page in range (it uses
    # no pages and ends with page 1 missing).
    agg = latest.groupBy(*CHAIN_KEYS).agg(
        F.collect_set(F.when(in_range, F.col("page_no"))).alias("present"),
        F.min(F.when(in_range & F.col("failed"), F.col("page_no"))).alias("first_failed"),
        F.min(F.when(in_range & ~F.col("failed") & ~F.col("has_token"), F.col("page_no"))).alias("first_end"),
    )
    candidates = F.sequence(F.lit(1), F.lit(max_pages + 1))
    first_missing = F.array_min(F.filter(candidates, lambda j: ~F.array_contains(F.col("present"), j)))
    used = F.least(
        F.lit(max_pages),
        first_missing - 1,
        F.coalesce(F.col("first_failed") - 1, F.lit(_NO_PAGE)),
        F.coalesce(F.col("first_end"), F.lit(_NO_PAGE)),
    )
    u = F.col("pages_used")
    nxt = u + 1
    end_reason = (
        F.when(u == max_pages, "cap")
        .when((u >= 1) & (F.col("first_end") == u), "last_page")
        .when(~F.array_contains(F.col("present"), nxt), "missing")
        .when(F.col("first_failed") == nxt, "failed")
    )
    return (
        agg.withColumn("pages_used", used.cast("int"))
        .withColumn("end_reason", end_reason)
        .select(*CHAIN_KEYS, "pages_used", "end_reason")
    )


def used_pages(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Metadata of the pages a collection run follows (one row per used page)."""
    latest = latest_pages(page_metadata(pages))
    limits = chain_limits(latest, max_pages)
    joined = latest.join(limits, list(CHAIN_KEYS))
    return joined.filter((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("pages_used"))).select(
        "pull_id", "search_term", "page_no", "page_id", "fetched_at"
    )


def study_count(studies: str = "studies") -> Column:
    """Number of study records on a page (0 when the list is null).

    Counted on one leaf array, so the scan reads only that leaf of the
    nested records.
    """
    ids = F.col(f"{studies}.protocolSection.identificationModule.nctId")
    return F.greatest(F.coalesce(F.size(ids), F.lit(0)), F.lit(0))


def used_page_studies(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """The used pages with their study records.

    Exact copies of a page both pass; every consumer either removes them
    (``study_hits``) or is insensitive to them (the per-study choice of
    ``collect_trials``).  The ids of the used pages are stored first: the
    planner then knows how few they are and sends them to the pages, instead
    of shuffling all saved pages to them.
    """
    used = stored(used_pages(pages, max_pages).select("page_id"), "used_pages")
    return pages.select("page_id", "pull_id", "search_term", "page_no", "studies").join(used, "page_id", "left_semi")


def flatten_study(study: Column, term: Column) -> list[Column]:
    """The 13 raw columns of one nested study record.

    A missing module or field gives null, except ``phase`` (first listed
    phase, else ``NA``) and ``conditions`` (joined with ``"; "``, else
    ``UNSPECIFIED``).
    """
    p = study.getField("protocolSection")
    ident = p.getField("identificationModule")
    status = p.getField("statusModule")
    design = p.getField("designModule")
    sponsor = p.getField("sponsorCollaboratorsModule").getField("leadSponsor")
    return [
        ident.getField("nctId").alias("nct_id"),
        ident.getField("briefTitle").alias("brief_title"),
        term.alias("therapeutic_area_search_term"),
        C.join_or_default(p.getField("conditionsModule").getField("conditions")).alias("conditions"),
        status.getField("overallStatus").alias("overall_status"),
        C.first_or_default(design.getField("phases")).alias("phase"),
        status.getField("startDateStruct").getField("date").alias("start_date"),
        status.getField("completionDateStruct").getField("date").alias("completion_date"),
        status.getField("whyStopped").alias("why_stopped"),
        design.getField("enrollmentInfo").getField("count").alias("enrollment_count"),
        design.getField("studyType").alias("study_type"),
        sponsor.getField("name").alias("lead_sponsor"),
        sponsor.getField("class").alias("lead_sponsor_class"),
    ]


def explode_studies(pages: DataFrame) -> DataFrame:
    """One row per study of each page, keeping its page and position (from 0).

    A page whose ``studies`` list is null or empty gives no rows.
    """
    return pages.select(
        "page_id", "pull_id", "search_term", "page_no", F.posexplode("studies").alias("position", "study")
    )


def flatten_studies(df: DataFrame, study_col: str = "study", term_col: str = "search_term") -> DataFrame:
    """Project nested study records to the 13 raw columns, keeping the other columns."""
    keep = [c for c in df.columns if c not in (study_col, term_col)]
    return df.select(*keep, *flatten_study(F.col(study_col), F.col(term_col)))


def hits_with_copies(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Every study on every used page, flattened; a page saved twice gives its studies twice."""
    return _flat_hits(explode_studies(used_page_studies(pages, max_pages)))


def _flat_hits(exploded: DataFrame) -> DataFrame:
    return exploded.select(
        "page_id",
        "pull_id",
        "page_no",
        F.col("position").cast("int").alias("position"),
        *flatten_study(F.col("study"), F.col("search_term")),
    )


def _hits_to_choose_from(pages: DataFrame, max_pages: int) -> DataFrame:
    """As :func:`hits_with_copies`, but of a page's studies without an id only the first, the one that can be kept."""
    no_id = F.transform("studies", lambda s: s["protocolSection"]["identificationModule"]["nctId"].isNull())
    first = F.array_position(no_id, True) - 1
    # A column of its own before the studies are taken apart, so it is worked out once a page.
    exploded = used_page_studies(pages, max_pages).withColumn("first_no_id", first).select(
        "page_id", "pull_id", "search_term", "page_no", "first_no_id", F.posexplode("studies").alias("position", "study")
    )
    has_id = F.col("study.protocolSection.identificationModule.nctId").isNotNull()
    return _flat_hits(exploded.where(has_id | (F.col("position") == F.col("first_no_id"))))


def has_studies(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> bool:
    """True when any used page holds a study.

    Checked on the exploded records before any aggregation, so the scan
    stops at the first record found.
    """
    return not hits_with_copies(pages, max_pages).select("page_id").isEmpty()


def require_studies(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> None:
    """Fail (before anything is written) when the used pages hold no study."""
    if not has_studies(pages, max_pages):
        raise EmptyInputError("no studies found on the used pages; nothing was written")


def study_hits(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Every study on every used page, flattened to the raw columns (page copies removed)."""
    return hits_with_copies(pages, max_pages).distinct().drop("page_id")


def term_ranks(search_terms: DataFrame | None) -> DataFrame | None:
    """The (search_term, term_rank) lookup, stored so that the planner knows its size."""
    if search_terms is None:
        return None
    ranks = search_terms.groupBy("search_term").agg(F.min("term_rank").alias("term_rank"))
    return stored(ranks, "term_ranks")


def with_term_order(hits: DataFrame, search_terms: DataFrame | None) -> DataFrame:
    """Add ``term_order``: the term's rank, terms missing from the table last."""
    ranks = term_ranks(search_terms)
    if ranks is None:
        order = C.ordinal("therapeutic_area_search_term", rules.DEFAULT_TERMS, _NO_PAGE)
        return hits.withColumn("term_order", order)
    joined = hits.join(
        ranks.withColumnRenamed("search_term", "therapeutic_area_search_term"),
        "therapeutic_area_search_term",
        "left",
    )
    return joined.withColumn("term_order", F.coalesce(F.col("term_rank"), F.lit(_NO_PAGE))).drop("term_rank")


def collect_trials(
    pages: DataFrame, search_terms: DataFrame | None = None, max_pages: int = rules.MAX_PAGES, by_pull: bool = False
) -> DataFrame:
    """Saved pages to the raw study table: one row per pull and study id.

    Per pull the first hit of an id wins, by term rank (terms missing from
    the term table last, then by term text), page number and position.  Null
    ids form one key.  Exact copies of a page give identical candidates and
    collapse in the same step.

    The rows are dealt out by id before the choice, so they are shuffled once
    and sorted only in the small parts that this makes; sorting what a task
    reads from a large file would spill.  An id has at most one row per used
    page, the null id included.  With ``by_pull`` the rows come in ranges of
    pull and id instead, as ``write_raw_by_pull`` stores them.
    """
    hits = with_term_order(_hits_to_choose_from(pages, max_pages), search_terms)
    hits = hits.select("pull_id", "term_order", "page_no", "position", *RAW_COLUMNS)
    keep = dedup_keep_first(
        hits.repartitionByRange("pull_id", "nct_id") if by_pull else hits.repartition("nct_id"),
        ["pull_id", "nct_id"] if by_pull else ["nct_id", "pull_id"],
        ["term_order", "therapeutic_area_search_term", "page_no", "position"],
    )
    return keep.select("pull_id", *RAW_COLUMNS)
