"""trialrisk: early-termination analytics for study registry records on Spark.

The package turns saved registry result pages into a clean table of
interventional trials and reports termination rates, durations, stop reasons
and trends.  Every step is a DataFrame or Column function built from Spark's
own operators, so the same code runs on a laptop or on a cluster.

Sub-packages:

* ``functions``  - Column expressions (phase labels, date and number parsing,
  keyword classification, buckets, rates).
* ``operators``  - DataFrame operators (token nulling, cleaning, page chains,
  flattening, deduplication, grouped rates, ordering, history merges).
* ``sources``    - readers and writers (Parquet tables, JSON pages, CSV,
  the published ``trials`` table).
* ``plans``      - the named analyses and the jobs that run them end to end.
* ``streaming``  - Structured Streaming versions of collection, cleaning and
  monitoring.
"""

__version__ = "0.1.0"
