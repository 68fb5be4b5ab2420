"""lodestar: n-gram language statistics, nested-document queries and
geospatial search, written as Spark DataFrame jobs.

Subpackages:

* ``functions``  -- Column expressions shared by the jobs (tokenising, geometry, array predicates).
* ``sources``    -- Readers and writers for the tables the jobs consume and produce.
* ``operators``  -- DataFrame-to-DataFrame operators (n-grams, prediction, document filters,
  nearest-neighbour and polygon joins, change merging).
* ``plans``      -- End-to-end jobs that read a folder of tables and return a result.
* ``streaming``  -- Structured Streaming versions of the count and merge jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
