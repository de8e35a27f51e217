"""shredline: API responses and nested JSON into audited relational tables, on Spark.

The package turns landed HTTP responses (REST and GraphQL pages) into typed parent and
child DataFrames, validates and fingerprints every row, audits key grain and user SQL
checks, and publishes change-detecting upserts with resumable incremental state.

Subpackages:

* ``sources``    reading landed pages, table specs, executor-side HTTP scans
* ``functions``  Column builders: JSON paths, lax coercion, hashing, URL text
* ``operators``  DataFrame -> DataFrame steps: records, shred, validate, audit, upsert
* ``sinks``      stage writes, snapshot publishing, resume state, JDBC merge
* ``plans``      ready-made jobs over landed data: loads, reports, scan replays
* ``streaming``  Structured Streaming ingest and window reports
"""

__version__ = "0.1.0"
