"""dayfold: daily behaviour rollups on Spark.

Turns a raw behaviour log, or hourly publish / view / comment counters per
user and per article, into daily tables, and keeps those tables current by
full refresh, day-level upsert, range backfill or streaming.  Every job is a
declarative DataFrame plan: one scan, partial + final aggregation, one
shuffle per grouping, and executors writing their own output.

Layout:

* ``functions``  column expressions (counter parsing, hour buckets, ids)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers for the stored tables and text exports
* ``sinks``      writers for daily targets, text exports and JDBC
* ``plans``      named jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the hourly and daily jobs
"""

__version__ = "0.1.0"
