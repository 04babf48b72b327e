"""Leakage-safe binary classification on grouped tables, as Spark jobs.

Rows belong to groups (a patient, customer or device); every split, fold and
fitted statistic keeps a group whole, and every fitted stage learns from
training rows only. The library profiles the raw exports, splits them by
group, prepares and selects features, trains, tunes, calibrates and ensembles
classifiers, and returns metrics, curves, significance tests and explanations
as Spark DataFrames.

Layout:

* ``sources``   -- reading the class exports, cleaning and deduplicating them,
  CSV / JSON result sinks.
* ``functions`` -- column expressions shared by the operators (metric
  formulas, special functions, non-finite handling).
* ``operators`` -- DataFrame-to-DataFrame building blocks: profiling,
  group splitting, feature preparation, models, evaluation, significance
  tests, ensembles, explanations.
* ``plans``     -- ready-made jobs that read the study tables from a folder and
  compose the operators; each takes ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of ingestion and monitoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
