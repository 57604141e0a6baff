"""tablewright: reusable Spark DataFrame operators for batch business analytics.

The package is organised by role:

* ``sources``   -- typed readers (Parquet, CSV with a declared schema, raw text, SQL over named views)
                   and the table writer used by jobs that publish a result.
* ``functions`` -- column expressions: strict date and timestamp parsing, durations, guarded ratios,
                   numeric text conversion, labels and rule-based bands.
* ``operators`` -- table operators: cleaning, joins, grouped summaries, scalable ranks, top-k and the
                   small accessors that turn a one-row result into a Python value.
* ``plans``     -- domain packs (retail, telecom, KYC, payments, patient monitoring, ads, deliveries and
                   more) composed from the operators above, each with ready-to-run jobs.
* ``streaming`` -- Structured Streaming versions of the jobs that must stay current as rows arrive.

Every operator is a lazy function from DataFrames to a DataFrame built only from native Spark
expressions, so Catalyst can push filters to the scan, prune columns and pick join strategies.
"""

__version__ = "0.1.0"
