"""clicktrail: page-view sessionization and clickstream analytics on Spark.

Browsers post page-view events as JSON; the events are validated, stored by
arrival day and rolled up once a day into per-channel visitor sessions.  A
visitor stays open while they have any hit at or after midnight; the events
of open visitors are carried to the next run.  The same session rule is
available as a repeatable daily job, a one-pass historical backfill and a
Structured Streaming query.

Subpackages:

* ``functions``  column expressions (time rules, hit records, URL parts)
* ``sources``    payload parsing and the Parquet tables of a dataset
* ``operators``  DataFrame -> DataFrame building blocks and reports
* ``plans``      jobs over a folder of tables, one function per report or run
* ``streaming``  Structured Streaming versions of ingest and sessionization
"""

__version__ = "0.1.0"
