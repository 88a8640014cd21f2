"""tablecraft: batch analytics and data preparation jobs on Spark DataFrames.

Layout:

* ``sources``   -- readers and writers for files, databases, tables and indexes
* ``functions`` -- ``Column -> Column`` building blocks (clock times, codes, text)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (ranking, nesting,
  shares, conforming schemas)
* ``plans``     -- the data jobs, one module per subject area
* ``streaming`` -- incremental versions of jobs fed by arriving files

Functions build lazy plans, with four deliberate exceptions that act when
called: exports write their files, dense numbering checkpoints its ranked
rows, bounded lookups count their rows before choosing a broadcast, and
JSON schema inference aggregates the keys it finds.  No
function collects table data to the driver; only bounded metadata (a row
count, per-partition sizes, the keys of inferred JSON objects) comes back.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
