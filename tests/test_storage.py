"""Published table, SQL view, CSV round trip and report files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trialrisk.operators import cleaning as CL
from trialrisk.schemas import RAW_SCHEMA, TRIALS_SCHEMA
from trialrisk.sources import readers as R
from trialrisk.sources import sinks as S
from trialrisk.sources.csv_blocks import read_csv_blocks, record_parts

# Made-up titles with the characters a CSV writer must preserve.
TITLES = ['Comma, "quoted" title', "Line\nbreak", "  padded  ", "Ünïcødé – naïve café", "trailing ", "x"]


def raw_rows(spark, areas):
    rows = []
    for i, t in enumerate(TITLES):
        rows.append((f"NCT{i:08d}", t, areas[i % len(areas)], "A; B", "TERMINATED", "PHASE2", "2020-01-01",
                     "2021-06", "Why,\n\"stopped\"", "10", "INTERVENTIONAL", "Sponsor ", "INDUSTRY"))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    trials = CL.clean_trials(raw_rows(spark, ["oncology", "cardiology"]))
    path = os.path.join(scratch_dir, "csv")
    S.write_csv(trials, path)
    S.write_csv(trials, path)
    back = S.read_csv(spark, path, TRIALS_SCHEMA)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in trials.schema]
    assert sorted(back.collect()) == sorted(trials.collect())


def test_publish_twice_keeps_only_second_load(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trials")
    S.publish_trials(CL.clean_trials(raw_rows(spark, ["oncology", "cardiology", "neurology"])), path)
    second = CL.clean_trials(raw_rows(spark, ["immunology"]))
    S.publish_trials(second, path)
    stored = S.open_trials(spark, path)
    assert stored.columns == list(TRIALS_SCHEMA.fieldNames())
    assert sorted(stored.collect()) == sorted(second.collect())
    assert sorted(spark.sql("SELECT * FROM trials").collect()) == sorted(second.collect())


def test_failed_load_leaves_the_earlier_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trials")
    first = CL.clean_trials(raw_rows(spark, ["oncology"]))
    S.publish_trials(first, path)
    broken = first.withColumn("brief_title", F.when(F.col("nct_id") > "NCT00000003", F.raise_error(F.lit("lost"))).otherwise("new"))
    with pytest.raises(Exception, match="lost"):
        S.publish_trials(broken, path)
    assert sorted(S.open_trials(spark, path).collect()) == sorted(first.collect())


def test_large_csv_is_read_by_many_tasks(spark, scratch_dir):
    """Quoted line breaks, quotes and commas stand wherever the file is cut into blocks."""
    path = os.path.join(scratch_dir, "csv")
    rows = raw_rows(spark, ["oncology", "cardiology"])
    titles = F.concat_ws("\n\n", "brief_title", F.repeat(F.lit('a "b",\n'), (F.col("n") % 90).cast("int")))
    rows = rows.crossJoin(spark.range(60).withColumnRenamed("id", "n")).withColumn("brief_title", titles).drop("n")
    S.write_csv(rows.coalesce(1), path)
    expected = sorted(S.read_csv(spark, path, RAW_SCHEMA).collect(), key=str)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("4k", "333"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            tasks = record_parts(spark, path).select(F.spark_partition_id()).distinct().count()
            got = sorted(read_csv_blocks(spark, path, RAW_SCHEMA).collect(), key=str)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
        assert tasks > 10 and len(got) == 360 and got == expected


def test_lookup_prunes_partitions_and_pushes_the_id(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trials")
    S.publish_trials(CL.clean_trials(raw_rows(spark, ["oncology", "cardiology"])), path)
    stored = S.open_trials(spark, path)
    q = stored.filter((F.col("therapeutic_area_search_term") == "oncology") & (F.col("nct_id") == "NCT00000002"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "EqualTo(nct_id,NCT00000002)" in plan
    assert [r["brief_title"] for r in q.collect()] == ["  padded  "]


def test_empty_stored_table_opens_with_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trials")
    S.publish_trials(CL.clean_trials(spark.createDataFrame([], RAW_SCHEMA)), path)
    stored = S.open_trials(spark, path)
    assert stored.schema == TRIALS_SCHEMA and stored.count() == 0


def test_quality_report_file(spark, scratch_dir):
    lines = CL.quality_report(CL.cleaning_stats(raw_rows(spark, ["oncology"])))
    path = os.path.join(scratch_dir, "summary")
    S.write_report(lines, path)
    text = [r[0] for r in spark.read.text(path).collect()]
    assert text[0] == "## Data Cleaning Summary" and "- Raw rows collected: 6" in text
    assert [r["position"] for r in lines.collect()] == list(range(1, 12))


def test_json_pages_reader(spark, scratch_dir):
    base = os.path.join(scratch_dir, "pages")
    good = os.path.join(base, "search_term=oncology", "page_no=1")
    bad = os.path.join(base, "search_term=oncology", "page_no=2")
    os.makedirs(good)
    os.makedirs(bad)
    with open(os.path.join(good, "body.json"), "w") as f:
        f.write('{"studies": [{"protocolSection": {"identificationModule": {"nctId": "NCT1"}}}],'
                ' "nextPageToken": "abc"}')
    with open(os.path.join(bad, "body.json"), "w") as f:
        # A deliberately truncated body, made up for the test.
        f.write('{"studies": [ {')
    df = R.read_json_pages(spark, base)
    got = {r["page_no"]: r for r in df.collect()}
    assert got[1]["search_term"] == "oncology" and got[1]["nextPageToken"] == "abc"
    assert got[1]["studies"][0]["protocolSection"]["identificationModule"]["nctId"] == "NCT1"
    assert got[2]["_corrupt_record"] is not None
