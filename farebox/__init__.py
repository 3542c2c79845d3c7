"""farebox: public-transport analytics on Apache Spark.

The package turns landed journey files, line-status feeds and station
topology into a partitioned Parquet lake, analytical tables and data-quality
metrics. Every job is a composition of DataFrame operations so that Catalyst
plans it and the cluster runs it; no job gathers data on the Spark driver.

Layout:

* ``functions`` - reusable column expressions (cleaning, time arithmetic).
* ``sources`` - readers and writers: table folders, the journey lake,
  landed CSV text, status polls, stream messages and XML topology.
* ``operators`` - DataFrame-in, DataFrame-out transformations.
* ``plans`` - named jobs that take ``(spark, tables_dir)`` and run an
  operator over the tables stored in that folder.
* ``streaming`` - Structured Streaming jobs with checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
