"""quarry: commerce data from raw files to finished reports, on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``quarry.sources``   -- reading tables, CSV exports and catalogs; writing tables.
* ``quarry.functions`` -- column expressions (money, margins, dates, names, labels).
* ``quarry.operators`` -- reusable relational building blocks that Spark lacks as one
  call: whole-table ordered windows without a single-partition sort, exact and
  approximate quantiles, fixed pivots, first-row-per-key, top-k.
* ``quarry.plans``     -- the jobs: retail profitability reports, marketplace analytics,
  cleaning, profiling, data-quality checks, warehouse loading and ML segmentation.
* ``quarry.streaming`` -- incremental ingestion and running totals with Structured Streaming.

Every job builds a lazy plan and returns a DataFrame; only bounded statistics (a
handful of numbers per column, or a few split points) ever reach the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
