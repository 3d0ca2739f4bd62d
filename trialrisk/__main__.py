"""Command line: run the whole report, or one query, over a data folder.

    python -m trialrisk report DATA_DIR OUT_DIR
    python -m trialrisk query NAME DATA_DIR [--rows N] [--out PATH]

The session comes from ``SparkSession.builder.getOrCreate()``, so the
settings of ``spark-submit`` (master, memory, ``spark.checkpoint.dir``)
apply.  ``query --out`` writes the result as CSV instead of showing it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from trialrisk.plans import jobs


def query_names() -> list[str]:
    """Names of the queries in :mod:`trialrisk.plans.jobs`."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trialrisk", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="saved pages to stored trials, audit, analyses and CSV exports")
    rep.add_argument("data_dir")
    rep.add_argument("out_dir")
    q = sub.add_parser("query", help="run one query")
    q.add_argument("name", choices=query_names())
    q.add_argument("data_dir")
    q.add_argument("--rows", type=int, default=50, help="rows to show")
    q.add_argument("--out", help="write the result as CSV to this folder instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("trialrisk").getOrCreate()
    if args.command == "report":
        from trialrisk.plans.report import run_report

        outputs = run_report(spark, args.data_dir, args.out_dir)
        outputs["quality_report"].show(truncate=False)
        outputs["exports"].show(truncate=False)
    else:
        df = getattr(jobs, args.name)(spark, args.data_dir)
        if args.out:
            from trialrisk.sources.sinks import write_csv

            write_csv(df, args.out)
        else:
            df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
