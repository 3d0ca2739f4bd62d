"""Collection from saved responses and cleaning from CSV (all content made up for the test)."""

from __future__ import annotations

import json
import os

import pytest


def body(*ids, token=None):
    studies = [{"protocolSection": {"identificationModule": {"nctId": i, "briefTitle": 'a "b", \\ \n é '}}} for i in ids]
    return json.dumps({"studies": studies, "nextPageToken": token})


def response(number, term, page_no, text, status=200):
    at = f"2025-01-06T02:00:{number:02d}.000000Z"
    return {"page_id": number, "pull_id": 1, "search_term": term, "page_no": page_no, "fetched_at": at, "http_status": status, "body": text}


def save(folder, responses):
    os.makedirs(folder)
    with open(f"{folder}/responses.json", "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in responses)


def test_large_pages_are_read_a_few_at_a_time(spark, sf_small, monkeypatch):
    from trialrisk.operators import ingest as I
    from trialrisk.plans import jobs as J

    name, seen, require = "spark.sql.parquet.columnarReaderBatchSize", [], I.require_studies
    before = spark.conf.get(name)

    def watched(*args):
        seen.append(int(spark.conf.get(name)))
        require(*args)

    monkeypatch.setattr(I, "require_studies", watched)
    J.collect_trials(spark, sf_small)
    assert seen and max(seen) <= 16 and spark.conf.get(name) == before
