"""orderwash: cleaning and integration of messy order exports on Spark.

The package turns raw export lines of two sales channels (a web shop and a
catalog) plus a product master into typed, repaired, deduplicated order lines,
integrates them into one numbered order table and loads a star schema
incrementally.  Every step is a DataFrame transformation, so Catalyst plans it
and Spark partitions and shuffles the work.

Layout:

* ``functions``  - column expressions (text, numbers, dates, similarity)
* ``sources``    - line files, staging, parsing, CSV and warehouse tables
* ``operators``  - reusable table operators (grouping, ids, fuzzy joins, ...)
* ``plans``      - the jobs that compose the operators
* ``streaming``  - Structured Streaming versions of ingest and load
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
