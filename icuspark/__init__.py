"""First-day intensive-care features and SOFA scoring as Spark DataFrame jobs.

The package turns raw ICU event tables (chart, laboratory, output, infusion
and note tables keyed by patient, admission and ICU stay) into first-day
feature tables and the Sequential Organ Failure Assessment score, with
cohort reports, data-quality checks, risk models and streaming variants on
top.

Layout:

* ``sources``   -- declared input schemas, table readers and writers
* ``operators`` -- generic DataFrame operators (time-window and as-of joins,
  conditional pivots, sessionization, top-1 per group)
* ``functions`` -- column expressions (text extraction, score bands, time math)
* ``plans``     -- the clinical models, one pure function of DataFrames each
* ``streaming`` -- Structured Streaming versions of the incremental jobs
* ``jobs``      -- runnable entry points taking ``(spark, data_dir)``
"""

__all__ = ["catalog", "jobs", "session"]
