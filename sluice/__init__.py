"""sluice: Spark-native ingest and analytics for clickstream, quote-decision and retail data.

The library is a set of plain functions over Spark DataFrames:

* ``sluice.sources``   - readers for CSV/TSV/text/Parquet/XML files, landing-area listings and
                         the project's input tables.
* ``sluice.sinks``     - writers (CSV, Parquet, partitioned, bucketed, catalog tables).
* ``sluice.operators`` - relational building blocks: projections, filters, aggregates, windows,
                         joins with checked broadcast sizes.
* ``sluice.functions`` - column functions: scalars, regex extraction, XML handling, UDF helpers.
* ``sluice.plans``     - end-to-end jobs and analytical queries built from the pieces above.
* ``sluice.streaming`` - Structured Streaming ingest of the clickstream feed.
* ``sluice.cli``       - command-line entry points for the scheduled ingest and the feed stream.

Every function composes with ``DataFrame.transform`` and leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
