"""Streaming jobs: any split into micro-batches, stops and restarts, same final result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from trialrisk.plans import analyses as A
from trialrisk.plans import audits as AU
from trialrisk.plans import collection as CO
from trialrisk.plans import jobs as J
from trialrisk.streaming import streams as ST


def split_table(src: str, dst_dir: str, parts: int, start: int = 0) -> list[str]:
    """Write the rows of ``src`` in table order as ``parts`` files; returns their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{start + i:05d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def feed_in_rounds(src: str, landing: str, parts: int, run) -> None:
    """Deliver the table in ``parts`` files over three runs, restarting from the checkpoint."""
    os.makedirs(landing, exist_ok=True)
    staged = os.path.join(landing, "..", "staged")
    os.makedirs(staged, exist_ok=True)
    files = split_table(src, staged, parts)
    cut = [0, parts // 3, 2 * parts // 3, parts]
    for r in range(3):
        for f in files[cut[r] : cut[r + 1]]:
            os.replace(f, os.path.join(landing, os.path.basename(f)))
        q = run()
        q.awaitTermination()


@pytest.fixture()
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_clean_trials_equals_batch(spark, scratch_dir, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landing = os.path.join(scratch_dir, "in")
    run = lambda: ST.start_clean_trials(
        spark, landing, os.path.join(scratch_dir, "trials"), os.path.join(scratch_dir, "ck"), max_files_per_trigger=2
    )
    feed_in_rounds(os.path.join(d, "registry_export.parquet"), landing, 7, run)
    got = ST.read_clean_sink(spark, os.path.join(scratch_dir, "trials"))
    assert_same_rows(got, AU.CLEAN_TRIALS_SQL, d, ordered=False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_termination_by_area_equals_batch(spark, scratch_dir, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landing = os.path.join(scratch_dir, "in")
    log = os.path.join(scratch_dir, "log")
    run = lambda: ST.start_termination_by_area(
        spark, landing, log, os.path.join(scratch_dir, "ck"), max_files_per_trigger=2
    )
    feed_in_rounds(os.path.join(d, "registry_export.parquet"), landing, 6, run)
    assert_same_rows(ST.termination_by_area_result(spark, log), A.TERMINATION_BY_AREA_SQL, d, ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_pages_per_hour_equals_batch(spark, scratch_dir, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landing = os.path.join(scratch_dir, "in")
    log = os.path.join(scratch_dir, "log")
    run = lambda: ST.start_pages_per_hour(
        spark, landing, log, os.path.join(scratch_dir, "ck"), max_files_per_trigger=3
    )
    feed_in_rounds(os.path.join(d, "study_pages.parquet"), landing, 9, run)
    assert_same_rows(ST.pages_per_hour_result(spark, log), CO.PAGES_PER_HOUR_SQL, d, ordered=True)


def test_registered_stream_jobs_run(spark, sf_small):
    assert J.stream_clean_trials(spark, sf_small).count() > 0
    assert J.stream_pages_per_hour(spark, sf_small).count() > 0


def test_a_pull_emptied_by_a_later_failed_fetch_leaves_no_rows(spark, scratch_dir):
    from tests.test_ingest_cases import frame, page, study

    kept = page("oncology", 1, [study("A", status="COMPLETED"), study("C")], token=None, minutes=90, page_id=9, pull=2)
    first = page("oncology", 1, [study("A", status="TERMINATED"), study("B")], token=None, minutes=0, page_id=1)
    failed = page("oncology", 1, None, token=None, minutes=60, page_id=2, status=500)
    oldest = page("oncology", 1, [study("B", status="WITHDRAWN")], token=None, minutes=-500, page_id=3, pull=3)
    # One order delivers the failed page's batch twice; the other has it before the page that it replaces.
    orders = {"replayed": [(0, first), (1, kept), (2, failed), (2, failed), (3, oldest)],
              "late": [(0, kept), (1, failed), (2, first), (3, oldest)]}
    for name, batches in orders.items():
        sink = ST.CollectionSink(spark, os.path.join(scratch_dir, name), None, keep_current=True, snapshot_every=2)
        for batch_id, saved in batches:
            sink(frame(spark, [saved]), batch_id)
        raw = sorted((r["pull_id"], r["nct_id"]) for r in sink.raw_table().collect())
        assert raw == [(2, "A"), (2, "C"), (3, "B")], name
        current = {r["nct_id"]: r["overall_status"] for r in sink.current_table().collect()}
        assert current["A"] == "COMPLETED" and current["B"] == "WITHDRAWN" and set(current) == {"A", "B", "C"}, name


def test_empty_streams_give_no_rows(spark, scratch_dir):
    assert ST.pages_per_hour_result(spark, os.path.join(scratch_dir, "a")).count() == 0
    assert ST.termination_by_area_result(spark, os.path.join(scratch_dir, "b")).count() == 0


def test_replayed_batch_still_removes_vanished_studies(spark, scratch_dir):
    from tests.test_ingest_cases import frame, page, study

    first = page("oncology", 1, [study("A"), study("B")], token=None, minutes=0, page_id=1)
    # a later fetch of the same page no longer lists B
    later = page("oncology", 1, [study("A", status="TERMINATED")], token=None, minutes=60, page_id=2)
    sink = ST.CollectionSink(spark, os.path.join(scratch_dir, "out"), None, keep_current=True)
    sink(frame(spark, [first]), 0)
    assert sorted(r["nct_id"] for r in sink.current_table().collect()) == ["A", "B"]
    sink(frame(spark, [later]), 1)
    sink(frame(spark, [later]), 1)  # the same batch delivered again after a failure
    current = {r["nct_id"]: r for r in sink.current_table().collect()}
    assert list(current) == ["A"] and current["A"]["overall_status"] == "TERMINATED"
    assert [r["nct_id"] for r in sink.raw_table().collect()] == ["A"]
