"""silverbeam: layered batch analytics on Spark.

Raw exports (CSV, JSON lines, zip archives) are loaded into bronze tables,
first-seen cohort reports are computed from them as silver tables, and the
silver tables are published as typed serving tables. Every step is a Spark
DataFrame job; only file metadata and small load reports reach the driver.

Sub-packages:

* ``sources``   – readers for raw folders, stored tables and file manifests.
* ``sinks``     – safe table replacement, JDBC copies and catalog publishing.
* ``functions`` – column expressions (calendar, exclusions, JSON fields, zones).
* ``operators`` – reusable DataFrame operators (cohorts, current versions,
  graph iterations, similarity joins, sketches, sampling, nearest neighbour).
* ``plans``     – end-to-end jobs and reports built from the operators.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
