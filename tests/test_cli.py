"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from trialrisk.__main__ import main, query_names
from trialrisk.plans import jobs
from trialrisk.schemas import TRIALS_SCHEMA
from trialrisk.sources import sinks as S


def test_every_job_is_a_query():
    names = query_names()
    assert "termination_by_area" in names and "stream_pages_per_hour" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_query_to_csv(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    main(["query", "clean_trials", sf_small, "--out", out])
    back = S.read_csv(spark, out, TRIALS_SCHEMA)
    assert back.count() == jobs.clean_trials(spark, sf_small).count()
