"""Page-chain and flattening cases on hand-built pages (all content made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from trialrisk.operators import ingest as I
from trialrisk.operators.tables import EmptyInputError
from trialrisk.plans import collection as CO
from trialrisk.schemas import SEARCH_TERMS_SCHEMA, STUDY_PAGES_SCHEMA

T0 = dt.datetime(2025, 1, 6, 2, 0, 0)


def study(nct=None, phases=None, conds=None, status="COMPLETED"):
    return {
        "protocolSection": {
            "identificationModule": {"nctId": nct, "briefTitle": f"Title {nct}", "officialTitle": None},
            "statusModule": {"overallStatus": status, "whyStopped": None, "startDateStruct": {"date": "2020-01"},
                             "completionDateStruct": {"date": "2021-01"}},
            "designModule": {"studyType": "INTERVENTIONAL", "phases": phases, "enrollmentInfo": {"count": "10"}},
            "conditionsModule": {"conditions": conds},
            "sponsorCollaboratorsModule": {"leadSponsor": {"name": "S", "class": "OTHER"}},
            "descriptionModule": {"briefSummary": "long text"},
        }
    }


_ids = iter(range(1, 10_000))


def page(term, no, studies, token="t", status=200, corrupt=None, pull=1, minutes=0, page_id=None):
    return (page_id or next(_ids), pull, term, no, T0 + dt.timedelta(minutes=minutes + no), status, token, corrupt,
            studies)


def frame(spark, rows):
    return spark.createDataFrame(rows, STUDY_PAGES_SCHEMA)


def used(spark, rows, max_pages=5):
    return sorted((r["search_term"], r["page_no"]) for r in I.used_pages(frame(spark, rows), max_pages).collect())


def test_cap_at_five_pages(spark):
    rows = [page("oncology", n, [study(f"N{n}")]) for n in range(1, 7)]
    assert used(spark, rows) == [("oncology", n) for n in range(1, 6)]


@pytest.mark.parametrize("token", [None, ""])
def test_chain_ends_at_missing_token(spark, token):
    rows = [page("oncology", 1, [study("A")]), page("oncology", 2, [study("B")], token=token),
            page("oncology", 3, [study("C")])]
    assert used(spark, rows) == [("oncology", 1), ("oncology", 2)]


def test_failed_or_missing_page_stops_only_its_chain(spark):
    rows = [page("oncology", 1, [study("A")]), page("oncology", 2, None, token=None, status=503),
            page("oncology", 3, [study("C")]), page("cardiology", 1, [study("D")]),
            page("cardiology", 3, [study("E")]), page("neurology", 1, [study("F")], token="x")]
    assert used(spark, rows) == [("cardiology", 1), ("neurology", 1), ("oncology", 1)]


def test_corrupt_body_counts_as_failed(spark):
    rows = [page("oncology", 1, None, token=None, corrupt='{"studies": [')]
    assert used(spark, rows) == []
    audit = CO.page_chain_audit(frame(spark, rows)).first()
    assert (audit["pages_used"], audit["last_used_page"], audit["end_reason"]) == (0, None, "failed")


def test_page_without_studies_keeps_the_chain(spark):
    rows = [page("oncology", 1, []), page("oncology", 2, None), page("oncology", 3, [study("A")], token=None)]
    pages = frame(spark, rows)
    assert used(spark, rows) == [("oncology", n) for n in (1, 2, 3)]
    assert [r["nct_id"] for r in I.study_hits(pages).collect()] == ["A"]


def test_latest_copy_of_a_page_wins(spark):
    rows = [page("oncology", 1, [study("OLD")], minutes=0), page("oncology", 1, [study("NEW")], minutes=90,
                                                                      token=None)]
    assert [r["nct_id"] for r in I.study_hits(frame(spark, rows)).collect()] == ["NEW"]


def test_exact_copies_count_once(spark):
    p = page("oncology", 1, [study("A"), study("B")], token=None, page_id=777)
    hits = I.study_hits(frame(spark, [p, p]))
    assert sorted(r["nct_id"] for r in hits.collect()) == ["A", "B"]


def test_empty_study_and_defaults(spark):
    rows = [page("oncology", 1, [{}, None, study("P", phases=["PHASE1", "PHASE2"], conds=["X", "Y"]),
                                study("Q", phases=[], conds=[])], token=None)]
    got = {r["position"]: r for r in I.study_hits(frame(spark, rows)).collect()}
    assert (got[0]["nct_id"], got[0]["phase"], got[0]["conditions"], got[0]["therapeutic_area_search_term"]) == (
        None, "NA", "UNSPECIFIED", "oncology")
    assert got[1]["phase"] == "NA" and got[1]["brief_title"] is None
    assert (got[2]["phase"], got[2]["conditions"]) == ("PHASE1", "X; Y")
    assert (got[3]["phase"], got[3]["conditions"]) == ("NA", "UNSPECIFIED")


def test_first_hit_by_term_rank_wins(spark):
    terms = spark.createDataFrame(
        [(1, "oncology", 1, dt.date(2025, 1, 1)), (2, "cardiology", 2, dt.date(2025, 1, 1))], SEARCH_TERMS_SCHEMA
    )
    rows = [page("cardiology", 1, [study("SAME", status="TERMINATED")], token=None)]
    rows += [page("oncology", n, [study(f"O{n}")] + ([study("SAME")] if n == 5 else [])) for n in range(1, 6)]
    rows += [page("zoology", 1, [study("SAME")], token=None), page("allergy", 1, [study("SAME")], token=None)]
    out = {r["nct_id"]: r for r in I.collect_trials(frame(spark, rows), terms).collect()}
    assert out["SAME"]["therapeutic_area_search_term"] == "oncology"
    assert out["SAME"]["overall_status"] == "COMPLETED"
    multi = CO.multi_area_trials(I.study_hits(frame(spark, rows)), terms).first()
    assert multi["terms"] == ["oncology", "cardiology", "allergy", "zoology"] and multi["kept_term"] == "oncology"


def test_null_ids_form_one_key(spark):
    rows = [page("oncology", 1, [study(None, status="FIRST"), study(None, status="SECOND")], token=None)]
    out = I.collect_trials(frame(spark, rows)).collect()
    assert len(out) == 1 and out[0]["overall_status"] == "FIRST"


def test_null_ids_of_several_pages_and_terms_keep_the_first(spark):
    rows = [page("oncology", 2, [study(None, status="LATER")], token=None), page("cardiology", 1, [study(None, status="OTHER")], token=None)]
    rows.append(page("oncology", 1, [study("A"), study(None, status="FIRST"), None, study(None, status="SECOND"), study("B")]))
    for by_pull in (False, True):
        out = {r["nct_id"]: r["overall_status"] for r in I.collect_trials(frame(spark, rows), by_pull=by_pull).collect()}
        assert out.keys() == {None, "A", "B"} and out[None] == "FIRST"


def test_no_studies_fails_before_writing(spark):
    rows = [page("oncology", 1, [], token=None)]
    with pytest.raises(EmptyInputError):
        I.require_studies(frame(spark, rows))


def test_area_overlap_counts_pairs_per_term_set(spark):
    rows = [page("a", 1, [study("X"), study("Y"), study("Z")], token=None),
            page("b", 1, [study("X"), study("Y")], token=None),
            page("c", 1, [study("X")], token=None)]
    got = [tuple(r) for r in CO.area_overlap(I.study_hits(frame(spark, rows))).collect()]
    assert got == [(1, "a", "b", 2), (1, "a", "c", 1), (1, "b", "c", 1)]


def test_collection_does_not_depend_on_partitioning(spark):
    rows = [page(t, n, [study(f"{t}{n}{k}") for k in range(3)] + [study("SHARED")]) for t in ("a", "b")
            for n in range(1, 4)]
    base = sorted(I.collect_trials(frame(spark, rows)).collect())
    again = sorted(I.collect_trials(frame(spark, rows).repartition(7)).collect())
    assert base == again


def test_union_tagged_keeps_duplicates_and_ranks_terms(spark):
    from trialrisk.operators.tables import union_tagged

    a = spark.createDataFrame([("X",), ("Y",)], "nct_id string")
    b = spark.createDataFrame([("X",)], "nct_id string")
    out = sorted(tuple(r) for r in union_tagged({"oncology": a, "cardiology": b}).collect())
    assert out == [("X", "cardiology", 2), ("X", "oncology", 1), ("Y", "oncology", 1)]


def test_explode_and_flatten_studies(spark):
    rows = [page("oncology", 1, [study("A", phases=["PHASE3"]), None], token=None)]
    flat = I.flatten_studies(I.explode_studies(frame(spark, rows)))
    got = {r["position"]: r for r in flat.collect()}
    assert got[0]["nct_id"] == "A" and got[0]["phase"] == "PHASE3" and got[0]["page_no"] == 1
    assert got[1]["nct_id"] is None and got[1]["conditions"] == "UNSPECIFIED"
