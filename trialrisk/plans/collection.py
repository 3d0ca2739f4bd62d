"""Reports on collection runs: page chains, failed pages, study hits and overlaps.

They all read the saved ``study_pages`` (and the ``search_terms`` ranks where
the winning term matters).  Page-level decisions run on page metadata; the
study arrays are exploded once, for the used pages only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk import rules
from trialrisk.operators import ingest as I
from trialrisk.operators import tables as T
from trialrisk.plans.sql_base import clean_cte

# --- reference SQL -------------------------------------------------------------

_PAGES_CTE = f"""
meta AS (
  SELECT DISTINCT page_id, pull_id, search_term, page_no, fetched_at,
    (coalesce(http_status != 200, true) OR corrupt_record IS NOT NULL) AS failed,
    coalesce(next_page_token != '', false) AS has_token
  FROM study_pages
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pull_id, search_term, page_no
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM meta) WHERE rn = 1
),
chained AS (
  SELECT *,
    count(*) OVER w AS n_upto,
    bool_or(failed) OVER w AS any_failed,
    coalesce(bool_or(NOT has_token) OVER (PARTITION BY pull_id, search_term ORDER BY page_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS earlier_end
  FROM latest WHERE page_no BETWEEN 1 AND {rules.MAX_PAGES}
  WINDOW w AS (PARTITION BY pull_id, search_term ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
used AS (
  SELECT pull_id, search_term, page_no, page_id FROM chained
  WHERE n_upto = page_no AND NOT any_failed AND NOT earlier_end
),
bodies AS (
  SELECT DISTINCT ON (p.page_id) p.page_id, p.pull_id, p.search_term, p.page_no, p.studies
  FROM study_pages p SEMI JOIN used u ON p.page_id = u.page_id
),
exploded AS (
  SELECT pull_id, search_term, page_no,
    (generate_subscripts(studies, 1) - 1)::INTEGER AS position, unnest(studies) AS study
  FROM bodies
),
hits AS (
  SELECT pull_id, page_no, position,
    study.protocolSection.identificationModule.nctId AS nct_id,
    study.protocolSection.identificationModule.briefTitle AS brief_title,
    search_term AS therapeutic_area_search_term,
    CASE WHEN len(study.protocolSection.conditionsModule.conditions) > 0
         THEN array_to_string(study.protocolSection.conditionsModule.conditions, '; ')
         ELSE 'UNSPECIFIED' END AS conditions,
    study.protocolSection.statusModule.overallStatus AS overall_status,
    CASE WHEN len(study.protocolSection.designModule.phases) > 0
         THEN study.protocolSection.designModule.phases[1] ELSE 'NA' END AS phase,
    study.protocolSection.statusModule.startDateStruct.date AS start_date,
    study.protocolSection.statusModule.completionDateStruct.date AS completion_date,
    study.protocolSection.statusModule.whyStopped AS why_stopped,
    study.protocolSection.designModule.enrollmentInfo.count AS enrollment_count,
    study.protocolSection.designModule.studyType AS study_type,
    study.protocolSection.sponsorCollaboratorsModule.leadSponsor.name AS lead_sponsor,
    study.protocolSection.sponsorCollaboratorsModule.leadSponsor.class AS lead_sponsor_class
  FROM exploded
),
ranked_hits AS (
  SELECT h.*, coalesce(r.term_rank, {1 << 30}) AS term_order
  FROM hits h LEFT JOIN (SELECT search_term, min(term_rank) AS term_rank FROM search_terms GROUP BY 1) r
    ON h.therapeutic_area_search_term = r.search_term
),
collected AS (
  SELECT * EXCLUDE (rn, term_order, page_no, position) FROM (
    SELECT *, row_number() OVER (PARTITION BY pull_id, nct_id
      ORDER BY term_order, therapeutic_area_search_term, page_no, position) AS rn
    FROM ranked_hits) WHERE rn = 1
)"""

PAGES_CTE = "WITH " + _PAGES_CTE + "\n"

_RAW_SELECT = (
    "nct_id, brief_title, therapeutic_area_search_term, conditions, overall_status, phase, start_date, "
    "completion_date, why_stopped, enrollment_count, study_type, lead_sponsor, lead_sponsor_class"
)

LIMIT_PAGE_CHAIN_SQL = PAGES_CTE + """
SELECT u.pull_id, u.search_term, u.page_no, u.page_id, coalesce(len(b.studies), 0)::INTEGER AS n_studies
FROM used u JOIN bodies b ON u.page_id = b.page_id ORDER BY 1, 2, 3
"""

STUDY_HITS_SQL = PAGES_CTE + f"SELECT pull_id, page_no, position, {_RAW_SELECT} FROM hits"

COLLECT_TRIALS_SQL = PAGES_CTE + f"SELECT pull_id, {_RAW_SELECT} FROM collected"

PAGE_COUNTS_SQL = PAGES_CTE + """,
counted AS (
  SELECT u.pull_id, u.search_term, u.page_no, coalesce(len(b.studies), 0)::BIGINT AS n_studies
  FROM used u JOIN bodies b ON u.page_id = b.page_id
)
SELECT *, sum(n_studies) OVER (PARTITION BY pull_id, search_term ORDER BY page_no)::BIGINT AS running_total
FROM counted ORDER BY 1, 2, 3
"""

PAGE_CHAIN_AUDIT_SQL = PAGES_CTE + f""",
chains AS (SELECT pull_id, search_term, count(DISTINCT page_no)::BIGINT AS pages_saved FROM meta GROUP BY 1, 2),
usage AS (SELECT pull_id, search_term, count(*) AS u FROM used GROUP BY 1, 2),
joined AS (
  SELECT c.pull_id, c.search_term, c.pages_saved, coalesce(s.u, 0)::BIGINT AS pages_used
  FROM chains c LEFT JOIN usage s USING (pull_id, search_term)
)
SELECT j.pull_id, j.search_term, j.pages_saved, j.pages_used,
  CASE WHEN j.pages_used > 0 THEN j.pages_used::INTEGER END AS last_used_page,
  CASE WHEN j.pages_used = {rules.MAX_PAGES} THEN 'cap'
       WHEN cur.page_id IS NOT NULL AND NOT cur.has_token THEN 'last_page'
       WHEN nxt.page_id IS NULL THEN 'missing'
       WHEN nxt.failed THEN 'failed' END AS end_reason
FROM joined j
LEFT JOIN latest cur ON cur.pull_id = j.pull_id AND cur.search_term = j.search_term AND cur.page_no = j.pages_used
LEFT JOIN latest nxt ON nxt.pull_id = j.pull_id AND nxt.search_term = j.search_term AND nxt.page_no = j.pages_used + 1
ORDER BY 1, 2
"""

FAILED_PAGES_SQL = """
SELECT DISTINCT page_id, pull_id, search_term, page_no, http_status, fetched_at,
  corrupt_record IS NOT NULL AS has_body
FROM study_pages WHERE coalesce(http_status != 200, true) OR corrupt_record IS NOT NULL
ORDER BY page_id
"""

PULL_SUMMARY_SQL = """
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM study_pages)
SELECT pull_id, count(*)::BIGINT AS pages_saved,
  count(*) FILTER (WHERE coalesce(http_status != 200, true) OR corrupt_record IS NOT NULL)::BIGINT AS pages_failed,
  count(DISTINCT search_term)::BIGINT AS n_terms,
  coalesce(sum(coalesce(len(studies), 0)), 0)::BIGINT AS studies_saved,
  min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM pages GROUP BY 1 ORDER BY 1
"""

DEDUP_COUNTS_SQL = PAGES_CTE + """
SELECT pull_id, count(*)::BIGINT AS rows_before, count(DISTINCT coalesce(nct_id, chr(0) || 'null'))::BIGINT AS rows_after
FROM hits GROUP BY 1 ORDER BY 1
"""

MULTI_AREA_TRIALS_SQL = PAGES_CTE + f""",
terms AS (
  SELECT DISTINCT pull_id, nct_id, therapeutic_area_search_term AS term, term_order
  FROM ranked_hits WHERE nct_id IS NOT NULL
)
SELECT pull_id, nct_id, list(term ORDER BY term_order, term) AS terms, count(*)::INTEGER AS n_terms,
  list(term ORDER BY term_order, term)[1] AS kept_term
FROM terms GROUP BY 1, 2 HAVING count(*) >= 2 ORDER BY 1, 2
"""

AREA_OVERLAP_SQL = PAGES_CTE + """,
ids AS (SELECT DISTINCT pull_id, nct_id, therapeutic_area_search_term AS term FROM hits WHERE nct_id IS NOT NULL)
SELECT a.pull_id, a.term AS term_a, b.term AS term_b, count(*)::BIGINT AS shared_trials
FROM ids a JOIN ids b ON a.pull_id = b.pull_id AND a.nct_id = b.nct_id AND a.term < b.term
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

APPROX_DISTINCT_TRIALS_BY_TERM_SQL = PAGES_CTE + """
SELECT therapeutic_area_search_term AS search_term, count(DISTINCT nct_id)::BIGINT AS n_trials_approx
FROM hits WHERE nct_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

CLEAN_TRIALS_FROM_PAGES_SQL = (
    "WITH " + _PAGES_CTE + "," + clean_cte("collected", extra="pull_id")[len("WITH "):] + "SELECT * FROM trials"
)

TERMINATION_BY_PULL_SQL = (
    "WITH "
    + _PAGES_CTE
    + ","
    + clean_cte("collected", extra="pull_id")[len("WITH "):]
    + """,
pull_times AS (SELECT pull_id, min(fetched_at) AS pull_time FROM study_pages GROUP BY 1)
SELECT t.pull_id, p.pull_time, count(*)::BIGINT AS total_trials, sum(terminated_flag)::BIGINT AS terminated_trials,
  round(100.0::DOUBLE * sum(terminated_flag) / count(*), 1) AS termination_rate_pct
FROM trials t JOIN pull_times p USING (pull_id) GROUP BY 1, 2 ORDER BY 2, 1
"""
)


# --- Spark plans ---------------------------------------------------------------


def limit_page_chain(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """The used pages of every chain, with their study counts.

    Chain decisions use page metadata; the counts come from one pruned scan
    that reads a single leaf of the study records.
    """
    used = I.used_pages(pages, max_pages)
    counts = pages.select("page_id", I.study_count().cast("int").alias("n_studies")).distinct()
    return T.order_by_keys(
        used.join(counts, "page_id").select("pull_id", "search_term", "page_no", "page_id", "n_studies"),
        ["pull_id", "search_term", "page_no"],
    )


def page_counts(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Studies per used page with a running total per pull and term.

    The window runs over used-page rows only (at most ``max_pages`` per
    chain), after the study arrays were reduced to their lengths.
    """
    from pyspark.sql import Window

    counts = limit_page_chain(pages, max_pages).select(
        "pull_id", "search_term", "page_no", F.col("n_studies").cast("bigint").alias("n_studies")
    )
    w = Window.partitionBy("pull_id", "search_term").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return T.order_by_keys(
        counts.withColumn("running_total", F.sum("n_studies").over(w).cast("bigint")),
        ["pull_id", "search_term", "page_no"],
    )


def page_chain_audit(pages: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Per pull and term: pages saved and used, and why following the chain stopped."""
    meta = I.page_metadata(pages)
    latest = I.latest_pages(meta)
    saved = meta.groupBy(*I.CHAIN_KEYS).agg(F.count_distinct("page_no").alias("pages_saved"))
    limits = I.chain_limits(latest, max_pages)
    out = saved.join(limits, list(I.CHAIN_KEYS), "left").select(
        *I.CHAIN_KEYS,
        F.col("pages_saved").cast("bigint").alias("pages_saved"),
        F.coalesce(F.col("pages_used"), F.lit(0)).cast("bigint").alias("pages_used"),
        F.when(F.col("pages_used") > 0, F.col("pages_used")).cast("int").alias("last_used_page"),
        F.coalesce(F.col("end_reason"), F.when(F.col("pages_used").isNull(), F.lit("missing"))).alias("end_reason"),
    )
    return T.order_by_keys(out, list(I.CHAIN_KEYS))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Saved pages that failed (error status or undecodable body), used or not."""
    out = (
        pages.filter(I.page_failed())
        .select(
            "page_id",
            "pull_id",
            "search_term",
            "page_no",
            "http_status",
            "fetched_at",
            F.col("corrupt_record").isNotNull().alias("has_body"),
        )
        .distinct()
    )
    return out.orderBy("page_id")


def pull_summary(pages: DataFrame) -> DataFrame:
    """One line per collection run: pages saved and failed, terms, studies and fetch span."""
    per_page = pages.select(
        "page_id",
        "pull_id",
        "search_term",
        "fetched_at",
        I.page_failed().alias("failed"),
        I.study_count().alias("n_studies"),
    ).distinct()
    out = per_page.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("pages_saved"),
        F.sum(F.when(F.col("failed"), 1).otherwise(0)).cast("bigint").alias("pages_failed"),
        F.count_distinct("search_term").alias("n_terms"),
        F.sum("n_studies").cast("bigint").alias("studies_saved"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return out.select(
        "pull_id",
        F.col("pages_saved").cast("bigint").alias("pages_saved"),
        "pages_failed",
        F.col("n_terms").cast("bigint").alias("n_terms"),
        "studies_saved",
        "first_fetched",
        "last_fetched",
    ).orderBy("pull_id")


def dedup_counts(hits: DataFrame) -> DataFrame:
    """Per pull: study rows before and after keeping one row per study id (null ids count as one)."""
    per_id = hits.groupBy("pull_id", "nct_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_id.groupBy("pull_id").agg(
        F.sum("n").cast("bigint").alias("rows_before"), F.count(F.lit(1)).cast("bigint").alias("rows_after")
    )
    return out.orderBy("pull_id")


def _term_sets(hits: DataFrame, search_terms: DataFrame | None) -> DataFrame:
    """Per pull and non-null id: its distinct terms, ordered by term rank then text.

    The list per id is bounded by the number of search terms.
    """
    ranked = I.with_term_order(hits.filter(F.col("nct_id").isNotNull()), search_terms)
    distinct = ranked.select(
        "pull_id", "nct_id", F.col("term_order"), F.col("therapeutic_area_search_term").alias("term")
    ).distinct()
    grouped = distinct.groupBy("pull_id", "nct_id").agg(
        F.array_sort(F.collect_list(F.struct("term_order", "term"))).alias("ranked")
    )
    return grouped.select("pull_id", "nct_id", F.transform("ranked", lambda s: s.getField("term")).alias("terms"))


def multi_area_trials(hits: DataFrame, search_terms: DataFrame | None) -> DataFrame:
    """Studies found under two or more terms in one pull, and the term that keeps them."""
    sets = _term_sets(hits, search_terms).withColumn("n_terms", F.size("terms").cast("int"))
    return (
        sets.filter(F.col("n_terms") >= 2)
        .select("pull_id", "nct_id", "terms", "n_terms", F.get(F.col("terms"), 0).alias("kept_term"))
    )


def area_overlap(hits: DataFrame) -> DataFrame:
    """Studies shared by each pair of terms within a pull.

    Ids are first grouped into their (bounded) sorted term sets; identical
    sets are counted together, and term pairs are expanded per distinct set
    with its count as weight, never per study.
    """
    ids = hits.filter(F.col("nct_id").isNotNull()).select(
        "pull_id", "nct_id", F.col("therapeutic_area_search_term").alias("term")
    ).distinct()
    sets = ids.groupBy("pull_id", "nct_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    weighted = sets.filter(F.size("terms") >= 2).groupBy("pull_id", "terms").agg(F.count(F.lit(1)).alias("n"))
    n = F.size("terms")
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(idx, i + 2, n),
                lambda j: F.struct(F.get(F.col("terms"), i).alias("term_a"), F.get(F.col("terms"), j).alias("term_b")),
            ),
        )
    )
    exploded = weighted.select("pull_id", "n", F.explode(pairs).alias("p"))
    out = exploded.groupBy("pull_id", F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b")).agg(
        F.sum("n").cast("bigint").alias("shared_trials")
    )
    return out.orderBy("pull_id", "term_a", "term_b")


def approx_distinct_trials_by_term(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct study ids per search term, across pulls."""
    out = (
        hits.filter(F.col("nct_id").isNotNull())
        .groupBy(F.col("therapeutic_area_search_term").alias("search_term"))
        .agg(F.approx_count_distinct("nct_id", rsd).cast("bigint").alias("n_trials_approx"))
    )
    return out.orderBy("search_term")


def pull_times(pages: DataFrame) -> DataFrame:
    """Per pull, its time: the least ``fetched_at`` among its saved pages."""
    return pages.groupBy("pull_id").agg(F.min("fetched_at").alias("pull_time"))


def termination_by_pull(clean_by_pull: DataFrame, times: DataFrame) -> DataFrame:
    """Termination rate of each collection run, in pull-time order."""
    rates = T.rate_by(clean_by_pull, ["pull_id"])
    return (
        rates.join(T.stored(times, "pull_times"), "pull_id")
        .select("pull_id", "pull_time", "total_trials", "terminated_trials", "termination_rate_pct")
        .orderBy("pull_time", "pull_id")
    )


# Pages, studies and failures per search term and UTC hour of fetch time.
PAGES_PER_HOUR_SQL = """
WITH p AS (SELECT DISTINCT ON (page_id) * FROM study_pages)
SELECT search_term, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*)::BIGINT AS pages,
  sum(coalesce(len(studies), 0))::BIGINT AS studies,
  count(*) FILTER (WHERE coalesce(http_status != 200, true) OR corrupt_record IS NOT NULL)::BIGINT AS failed
FROM p GROUP BY 1, 2 ORDER BY 1, 2
"""


def termination_by_area_phase_pull(clean_by_pull: DataFrame, times: DataFrame) -> DataFrame:
    """Termination rate per pull, area and applicable phase, pulls in time order.

    Shows whether a change of the headline rate between pulls is spread
    over areas and phases or comes from one of them.  Grouped as a partial
    aggregation; the per-pull times are broadcast after a size check.
    """
    from trialrisk.functions import columns as C

    applicable = clean_by_pull.filter(F.col("phase_clean") != F.lit(rules.PHASE_DEFAULT))
    rates = T.rate_by(applicable, ["pull_id", "therapeutic_area_search_term", "phase_clean"])
    return (
        rates.join(T.stored(times, "pull_times"), "pull_id")
        .orderBy(
            "pull_time",
            "pull_id",
            F.col("therapeutic_area_search_term").asc_nulls_first(),
            C.ordinal("phase_clean", rules.PHASE_ORDER, -1),
        )
        .select(
            "pull_id", "pull_time", "therapeutic_area_search_term", "phase_clean",
            "total_trials", "terminated_trials", "termination_rate_pct",
        )
    )


TERMINATION_BY_AREA_PHASE_PULL_SQL = (
    "WITH "
    + _PAGES_CTE
    + ","
    + clean_cte("collected", extra="pull_id")[len("WITH "):]
    + """,
pull_times AS (SELECT pull_id, min(fetched_at) AS pull_time FROM study_pages GROUP BY 1)
SELECT t.pull_id, p.pull_time, therapeutic_area_search_term, phase_clean, count(*)::BIGINT AS total_trials,
  sum(terminated_flag)::BIGINT AS terminated_trials,
  round(100.0::DOUBLE * sum(terminated_flag) / count(*), 1) AS termination_rate_pct
FROM trials t JOIN pull_times p USING (pull_id) WHERE phase_clean != 'Not Applicable'
GROUP BY 1, 2, 3, 4
ORDER BY 2, 1, 3 NULLS FIRST, CASE phase_clean WHEN 'Early Phase 1' THEN 0 WHEN 'Phase 1' THEN 1
  WHEN 'Phase 2' THEN 2 WHEN 'Phase 3' THEN 3 WHEN 'Phase 4' THEN 4 ELSE -1 END
"""
)
