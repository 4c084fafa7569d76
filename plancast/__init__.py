"""plancast: Spark-native financial planning, forecasting and budget-variance analysis.

The package is a set of ``DataFrame -> DataFrame`` operators and the jobs that
compose them:

* ``sources``   -- declared schemas, strict readers, table sinks and key merges.
* ``functions`` -- column expressions shared by operators (rounding, text
  normalization, calendar parts, display formats).
* ``operators`` -- cleaning, consolidation, variance classification,
  correlation, time-series features, regression and forecasting.
* ``plans``     -- jobs that read the raw source tables from a folder and run a
  whole computation, one function per report.
* ``streaming`` -- Structured Streaming upserts over the same sources.

Every operator works on many business units and series at once: grouping keys
are ``entity_id`` (and ``region`` for weekly series), never a single global
partition.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
