"""Jobs: each named query run over the stored tables in one data folder.

Every function takes a ``SparkSession`` and the folder holding the tables
(``registry_export``, ``study_pages``, ``search_terms`` as Parquet) and
returns the query's DataFrame.  Jobs that write (publishing, exports,
quarantine, merges, streams) write below the session's checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrisk.operators import cleaning as CL
from trialrisk.operators import ingest as I
from trialrisk.operators.tables import stored
from trialrisk.plans import analyses as A
from trialrisk.plans import audits as AU
from trialrisk.plans import collection as CO
from trialrisk.session import run_dir, small_batches
from trialrisk.sources import readers as R
from trialrisk.sources import sinks as S


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_registry_export(spark, data_dir)


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.clean_trials(_raw(spark, data_dir))


# --- cleaning and its audit ----------------------------------------------------


def normalize_na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with whole-field missing-value tokens turned into null."""
    from trialrisk.operators.tables import normalize_na_tokens as op

    return op(_raw(spark, data_dir))


def clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table, write it (replacing the previous one) with its counters; return it as stored."""
    from trialrisk.schemas import TRIALS_SCHEMA

    base = run_dir(spark, "clean_trials")
    stats = CL.clean_and_write(_raw(spark, data_dir), f"{base}/trials")
    S.write_parquet(stats, f"{base}/cleaning_stats")
    return spark.read.schema(TRIALS_SCHEMA).parquet(f"{base}/trials")


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counters saying what each cleaning rule changed or dropped."""
    return CL.cleaning_stats(_raw(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning counters as report lines, also written as a summary file."""
    lines = CL.quality_report(stored(CL.cleaning_stats(_raw(spark, data_dir)), "cleaning_stats"))
    S.write_report(lines, run_dir(spark, "cleaning_summary"))
    return lines


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per raw column after missing-value tokens."""
    return AU.null_profile(_raw(spark, data_dir))


def phase_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw phase value, its clean label, row count and whether it is unmapped."""
    return AU.phase_value_counts(_raw(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date text that is present but does not parse, one row per row and field."""
    return AU.date_parse_failures(_raw(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose duration was nulled for being negative or over 240 months."""
    return AU.duration_outliers(_raw(spark, data_dir))


def enrollment_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment texts nulled by cleaning, with the reason."""
    return AU.enrollment_invalid(_raw(spark, data_dir))


def non_interventional_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped by the study-type filter, per study type."""
    return AU.non_interventional_by_type(_raw(spark, data_dir))


def cleaning_stats_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning counters per therapeutic area."""
    return AU.cleaning_stats_by_area(_raw(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study ids on two or more raw rows, with how far the copies differ."""
    return AU.duplicate_ids(_raw(spark, data_dir))


# --- analyses of the clean table ---------------------------------------------------


def termination_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per therapeutic area; rate descending, then area."""
    return A.termination_by_area(_trials(spark, data_dir))


def termination_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per phase, phases without an applicable label left out."""
    return A.termination_by_phase(_trials(spark, data_dir))


def termination_by_area_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per area and phase; area, then phase order."""
    return A.termination_by_area_phase(_trials(spark, data_dir))


def duration_by_area_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration in months per area and phase; area, then phase as text."""
    return A.duration_by_area_phase(_trials(spark, data_dir))


def stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopped trials per stop-reason category; most frequent first."""
    return A.stop_reasons(_trials(spark, data_dir))


def termination_by_sponsor_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per lead sponsor class; rate descending, then class."""
    return A.termination_by_sponsor_class(_trials(spark, data_dir))


def termination_by_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per enrollment size bucket, in bucket order."""
    return A.termination_by_enrollment(_trials(spark, data_dir))


def trials_started_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials started per year and area; year, then area."""
    return A.trials_started_by_year(_trials(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures for the dashboard."""
    return A.kpi_summary(_trials(spark, data_dir))


def duration_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per area over trials with an applicable phase; longest first."""
    return A.duration_by_area(_trials(spark, data_dir))


def trial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trials with the dashboard's derived labels."""
    return A.trial_features(_trials(spark, data_dir))


def termination_by_area_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per area and enrollment bucket."""
    return A.termination_by_area_enrollment(_trials(spark, data_dir))


def termination_by_phase_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per phase and enrollment bucket."""
    return A.termination_by_phase_enrollment(_trials(spark, data_dir))


def termination_by_area_sponsor_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per area and sponsor class; area, rate descending, class."""
    return A.termination_by_area_sponsor_class(_trials(spark, data_dir))


def termination_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate by the year trials started."""
    return A.termination_by_start_year(_trials(spark, data_dir))


def termination_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per area and start year; year, then area."""
    return A.termination_by_area_year(_trials(spark, data_dir))


def stop_reasons_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopped trials per category, German, French and Spanish reasons included."""
    return A.stop_reasons_multilingual(_trials(spark, data_dir))


def termination_effects_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopped trials per trait value against those expected from the other traits."""
    return A.termination_effects_adjusted(_trials(spark, data_dir))


def stop_reasons_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopped trials per area and category, with the category's share of the area."""
    return A.stop_reasons_by_area(_trials(spark, data_dir))


def stop_reasons_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopped trials per phase label and category, all phases."""
    return A.stop_reasons_by_phase(_trials(spark, data_dir))


def classify_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stopped trial with a reason, labelled with its stop-reason category."""
    return A.classify_stop_reasons(_trials(spark, data_dir))


def unclassified_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised reason texts that no keyword rule matches, with counts."""
    return A.unclassified_stop_reasons(_trials(spark, data_dir))


def stop_reason_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule keyword, stopped trials whose reason mentions it."""
    return A.stop_reason_keyword_hits(_trials(spark, data_dir))


def duration_by_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per enrollment bucket, all phases."""
    return A.duration_by_enrollment(_trials(spark, data_dir))


def duration_by_sponsor_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per sponsor class, all phases; longest first."""
    return A.duration_by_sponsor_class(_trials(spark, data_dir))


def enrollment_by_area_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean enrollment per area and phase."""
    return A.enrollment_by_area_phase(_trials(spark, data_dir))


def status_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each registry status within each area."""
    return A.status_by_area(_trials(spark, data_dir))


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead sponsor: trials, stopped trials, rate, areas covered and mean enrollment."""
    return A.sponsor_portfolio(_trials(spark, data_dir))


def termination_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per listed condition, each condition counted once per trial."""
    return A.termination_by_condition(_trials(spark, data_dir))


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials listing each condition within each area."""
    return A.condition_counts(_trials(spark, data_dir))


def terminated_trials_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows of stopped trials with size bucket and stop-reason category."""
    return A.terminated_trials_list(_trials(spark, data_dir))


def trials_completed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per completion year (actual or expected) and area, with stopped counts."""
    return A.trials_completed_by_year(_trials(spark, data_dir))


def duration_quantiles_by_area_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of duration per area and phase (Greenwald-Khanna sketches)."""
    return A.duration_quantiles_by_area_phase(_trials(spark, data_dir))


# --- collection from saved pages ---------------------------------------------------



def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_study_pages(spark, data_dir)


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_search_terms(spark, data_dir)


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.study_hits(_pages(spark, data_dir))


def limit_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The used pages of every chain, with their study counts."""
    return CO.limit_page_chain(_pages(spark, data_dir))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull and term: pages saved and used, and why following the chain stopped."""
    return CO.page_chain_audit(_pages(spark, data_dir))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies per used page with a running total per pull and term."""
    return CO.page_counts(_pages(spark, data_dir))


def study_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study on every used page, flattened to the raw columns (page copies removed)."""
    return _hits(spark, data_dir)


def pull_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per collection run: pages saved and failed, terms, studies and fetch span."""
    return CO.pull_summary(_pages(spark, data_dir))


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull: study rows before and after keeping one row per study id (null ids count as one)."""
    hits = I.hits_with_copies(_pages(spark, data_dir)).select("page_id", "position", "pull_id", "nct_id")
    return CO.dedup_counts(hits.distinct())


def multi_area_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies found under two or more terms in one pull, and the term that keeps them."""
    return CO.multi_area_trials(_hits(spark, data_dir), _terms(spark, data_dir))


def area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies shared by each pair of terms within a pull."""
    return CO.area_overlap(_hits(spark, data_dir))


def approx_distinct_trials_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct study ids per search term, across pulls."""
    return CO.approx_distinct_trials_by_term(I.hits_with_copies(_pages(spark, data_dir)))


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed pages, written to a quarantine folder and returned as stored."""
    out = CO.failed_pages(_pages(spark, data_dir))
    path = run_dir(spark, "quarantine")
    S.write_parquet(out, path)
    return spark.read.schema(out.schema).parquet(path).orderBy("page_id")


def collect_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the raw study table per pull; fails without writing when no study is found."""
    pages = _pages(spark, data_dir)
    path = run_dir(spark, "raw_by_pull")
    with small_batches(spark):
        I.require_studies(pages)
        S.write_raw_by_pull(I.collect_trials(pages, _terms(spark, data_dir), by_pull=True), path)
    return S.read_raw_by_pull(spark, path)


def clean_trials_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, then clean each pull's rows; the clean table is written and read back."""
    raw = collect_trials(spark, data_dir)
    clean = CL.clean_trials(raw, extra=("pull_id",))
    path = run_dir(spark, "clean_by_pull")
    S.write_parquet(clean, path)
    return spark.read.schema(clean.schema).parquet(path)


def termination_by_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate of each collection run, in pull-time order."""
    return CO.termination_by_pull(clean_trials_from_pages(spark, data_dir), CO.pull_times(_pages(spark, data_dir)))


def stop_keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next keywords to add to the stop-reason rules, each with the unrecognised trials it would newly match."""
    from trialrisk.plans.keywords import suggest_keywords

    return suggest_keywords(classify_stop_reasons(spark, data_dir))


# --- storage and exports --------------------------------------------------------------


def publish_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table and return the stored table read back."""
    path = run_dir(spark, "trials")
    S.publish_trials(_trials(spark, data_dir), path)
    return S.open_trials(spark, path)


def trials_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, open the stored table as the view ``trials`` and select it with SQL."""
    path = run_dir(spark, "trials")
    S.publish_trials(_trials(spark, data_dir), path)
    S.open_trials(spark, path)
    return spark.sql("SELECT * FROM trials")


def trial_lookup(spark: SparkSession, data_dir: str, nct_id: str | None = None, published: str | None = None) -> DataFrame:
    """Look up one study id in the table published at ``published``; without one the clean table is published first.

    Without an id, the smallest stored id is looked up (one scalar read).
    """
    if published is None:
        published = run_dir(spark, "trials")
        S.publish_trials(_trials(spark, data_dir), published)
    if nct_id is None:
        nct_id = S.published_trials(spark, published).agg(F.min("nct_id")).first()[0]
    return S.lookup_trial(spark, published, nct_id)


def export_trials_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table as CSV and return it read back with its declared schema."""
    from trialrisk.schemas import TRIALS_SCHEMA

    path = run_dir(spark, "trials_csv")
    S.write_csv(_trials(spark, data_dir), path)
    return S.read_csv(spark, path, TRIALS_SCHEMA)


# --- history across pulls ---------------------------------------------------------------


def _collected_and_times(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return collect_trials(spark, data_dir), CO.pull_times(_pages(spark, data_dir))


def current_trials_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pulls into a stored current table; return its new version."""
    from trialrisk.operators.history import CurrentTable
    from trialrisk.plans.history import merge_pulls

    collected, times = _collected_and_times(spark, data_dir)
    table = CurrentTable(spark, run_dir(spark, "current_trials"))
    return merge_pulls(table, collected, times)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive pulls of each study."""
    from trialrisk.plans.history import status_transitions as plan

    return plan(*_collected_and_times(spark, data_dir))


def newly_stopped_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies that moved into a stopped status, with the pull where it first appeared."""
    from trialrisk.plans.history import newly_stopped_trials as plan

    return plan(*_collected_and_times(spark, data_dir))


def study_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every study across pulls, with the time each was valid."""
    from trialrisk.operators.history import study_versions

    return study_versions(*_collected_and_times(spark, data_dir))


def refresh_trials(spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Bring the trials table in ``out_dir`` (a new folder by default) up to date, the saved pulls spread over ``runs`` runs."""
    from trialrisk.plans.history import refresh_trials as refresh

    pages, terms, out_dir = _pages(spark, data_dir), _terms(spark, data_dir), out_dir or run_dir(spark, "refresh_trials")
    # Dealt by place among the ids that exist, so every run gets pulls if there are enough.
    pulls = sorted(r["pull_id"] for r in pages.select("pull_id").distinct().collect())
    for run in range(max(1, min(runs, len(pulls)))):
        trials = refresh(pages.where(F.col("pull_id").isin(pulls[run::runs])), terms, out_dir)
    return trials


def termination_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the share of trials not terminated after each year since their start."""
    from trialrisk.plans.history import termination_over_time as plan

    return plan(refresh_trials(spark, data_dir, runs=1))


def early_warning_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often running trials stop by their next appearance, per change of their registry record."""
    from trialrisk.plans.signals import early_warning_signals as plan

    return plan(clean_trials_from_pages(spark, data_dir), CO.pull_times(_pages(spark, data_dir)))


def termination_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull and area, which trials account for the change of the termination rate since the pull before."""
    from trialrisk.plans.signals import termination_rate_changes as plan

    return plan(clean_trials_from_pages(spark, data_dir), CO.pull_times(_pages(spark, data_dir)))


def trial_context_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trial's sponsor record and competing trials on the day it started."""
    from trialrisk.plans.signals import trial_context_at_start as plan

    return plan(refresh_trials(spark, data_dir, runs=1))


def trial_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ended trials most like each running one, with how they ended and why they stopped."""
    from trialrisk.plans.precedents import trial_precedents as plan

    return plan(refresh_trials(spark, data_dir, runs=1))


# --- streaming ---------------------------------------------------------------------------


def stream_clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean registry rows as a stream into an append-only trials folder; return the folder."""
    from trialrisk.streaming import streams as ST

    base = run_dir(spark, "stream_clean_trials")
    q = ST.start_clean_trials(
        spark, R.table_stream_source(data_dir, R.REGISTRY_EXPORT), f"{base}/trials", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return ST.read_clean_sink(spark, f"{base}/trials")


def stream_termination_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-area termination rate over a stream of registry rows."""
    from trialrisk.streaming import streams as ST

    base = run_dir(spark, "stream_termination_by_area")
    q = ST.start_termination_by_area(
        spark, R.table_stream_source(data_dir, R.REGISTRY_EXPORT), f"{base}/changelog", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return ST.termination_by_area_result(spark, f"{base}/changelog")


def stream_pages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, studies and failures per term and hour over a stream of saved pages."""
    from trialrisk.streaming import streams as ST

    base = run_dir(spark, "stream_pages_per_hour")
    q = ST.start_pages_per_hour(
        spark, R.table_stream_source(data_dir, R.STUDY_PAGES), f"{base}/page_log", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return ST.pages_per_hour_result(spark, f"{base}/page_log")


def stream_collect_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect studies from a stream of saved pages; return the per-pull raw table."""
    from trialrisk.streaming import streams as ST

    base = run_dir(spark, "stream_collect_trials")
    q, sink = ST.start_collect_trials(
        spark,
        R.table_stream_source(data_dir, R.STUDY_PAGES),
        f"{base}/out",
        f"{base}/checkpoint",
        _terms(spark, data_dir),
    )
    q.awaitTermination()
    return sink.raw_table()


def stream_current_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current one-row-per-study table up to date from a stream of saved pages."""
    from trialrisk.streaming import streams as ST

    base = run_dir(spark, "stream_current_trials")
    q, sink = ST.start_collect_trials(
        spark,
        R.table_stream_source(data_dir, R.STUDY_PAGES),
        f"{base}/out",
        f"{base}/checkpoint",
        _terms(spark, data_dir),
        keep_current=True,
    )
    q.awaitTermination()
    return sink.current_table()


# --- reports, exports and the risk model -----------------------------------------------------


def export_analysis_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight analyses as CSV files; return the index of what was written."""
    from trialrisk.plans.report import export_results

    return export_results(A.report_results(_trials(spark, data_dir)), run_dir(spark, "exports")).orderBy("analysis")


def trial_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole report from saved pages; return the index of the exported analyses."""
    from trialrisk.plans.report import run_report

    return run_report(spark, data_dir, run_dir(spark, "trial_risk_report"))["exports"].orderBy("analysis")


def termination_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the termination model on the clean trials and score each of them."""
    from trialrisk.plans.model import termination_risk_model as fit_and_score

    return fit_and_score(_trials(spark, data_dir))


def risk_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC and calibration by decile of the termination model, per area."""
    from trialrisk.plans.model import evaluate_risks, held_out_risks

    return evaluate_risks(held_out_risks(_trials(spark, data_dir)))


# --- further data-quality audits --------------------------------------------------------------


def sponsor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead sponsor spellings that differ only by ASCII case or white space."""
    return AU.sponsor_name_variants(_raw(spark, data_dir))


def code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code values that are not in canonical form (upper case, no surrounding white space)."""
    return AU.code_variants(_raw(spark, data_dir))


def termination_by_area_phase_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Termination rate per pull, area and applicable phase, pulls in time order."""
    return CO.termination_by_area_phase_pull(
        clean_trials_from_pages(spark, data_dir), CO.pull_times(_pages(spark, data_dir))
    )
