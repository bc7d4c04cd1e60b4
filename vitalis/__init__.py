"""vitalis: vital statistics and disease surveillance reports on Apache Spark.

The package turns raw death, birth, case and population tables into report
tables (mortality tables, standard populations, death rates, years of
potential life lost, weekly surveillance panels and birth indicators).
Every step is a DataFrame transformation, so Catalyst plans the whole job
and the work runs on the cluster's executors.

Layout:

- ``functions``: Column builders (text cleaning, rule classifiers, ratios).
- ``operators``: DataFrame -> DataFrame steps (strict sums, subtotals,
  zero-filled grids, pivots, upserts, profiles).
- ``sources``: declared-schema readers for the raw tables and text files,
  workbook-block decoding and the sinks.
- ``plans``: the report jobs, one module per report family.
- ``streaming``: incremental loads built on Structured Streaming.
"""

__version__ = "0.1.0"
