"""logloom: search-log, rating, text and event-stream analytics on Spark DataFrames.

The package is organised by layer:

* ``functions``  column expressions (trimming, strict number parsing, IPv4, event times, JSON text)
* ``operators``  DataFrame-to-DataFrame transforms (record extraction, word counts,
  keyword segmentation, range enrichment, set operations, keyed table mutation)
* ``sources``    readers and writers (parquet tables, text, CSV, JSON, JDBC, catalog, cell tables)
* ``streaming``  Structured Streaming jobs (per-batch counts, running totals, windows, ETL)
* ``plans``      whole reports and jobs that read named tables from a folder and return a DataFrame
"""

__version__ = "0.1.0"
