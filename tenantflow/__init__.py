"""tenantflow: multi-tenant and real-time analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared-schema readers for the tables, CSV/TSV/compressed/whole-file
  loading, tolerant ingest, CSV export and JDBC transfer.
* ``functions`` - reusable Column expressions (status classes, URL paths, JSON, IPv4,
  byte-size text, trigrams, soundex).
* ``operators`` - DataFrame operators that Spark lacks as one call: network containment
  join, null-aware NOT IN, upsert, constraint checks, row policies, table layout jobs,
  sketches, similarity and vector search.
* ``plans``     - the jobs themselves: dashboards and rollups over the request log, tenant
  reports over the ad tables, payment loading and rollups, workload analytics over the
  statement log, device telemetry.
* ``streaming`` - Structured Streaming versions of the rollup, ingest and upsert jobs.
"""

__all__ = ["session"]
