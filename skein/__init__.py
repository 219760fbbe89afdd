"""skein: log, event-stream, text-search and keyed-table analytics as Spark DataFrame jobs.

Layout:

* ``skein.sources``   reading and writing tables, files, JDBC stores and documents
* ``skein.functions`` Column expressions (address numbers, hosts, log times, tokens, text clean-up)
* ``skein.operators`` DataFrame -> DataFrame jobs (user metrics, rankings, range lookup, time series,
  hierarchies, search, similarity, keyed-table changes)
* ``skein.streaming`` Structured Streaming jobs (word counts, bursts, ingest, rate limits)
* ``skein.plans``     named jobs that bind operators to a folder of Parquet tables
"""

__version__ = "0.1.0"
