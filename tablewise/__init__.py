"""tablewise: prepare, classify, explain and compare tables with Spark.

The package is a set of functions from DataFrames to DataFrames plus
``pyspark.ml`` pipelines:

* ``sources``   -- readers that turn raw inputs (census text lines, scorer
  output, text exports) into typed tables.
* ``functions`` -- column expressions shared by the readers and operators.
* ``operators`` -- reusable table operators: multiset diffs, splits,
  category codes, evaluation, profiles, ranking, keyed updates and checks.
* ``plans``     -- the end-to-end jobs built from those operators, each a
  function of ``(spark, data_dir)`` returning its result table.
* ``streaming`` -- Structured Streaming versions of the jobs that must keep
  up with arriving data and resume after a stop.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
