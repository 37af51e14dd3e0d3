"""metalstream: metal price feeds and chat/topic message pipelines as Spark jobs.

The package is organised by role:

* ``sources``   - readers and writers (Parquet tables, JDBC warehouse, topic logs, HTTP feed)
* ``functions`` - column expressions (feed parsing, command routing, UTC calendars, UTF-8)
* ``operators`` - DataFrame -> DataFrame building blocks (reports, feed validation, price
  analytics, message and topic analytics, graph and model operators)
* ``plans``     - named jobs of the form ``job(spark, root) -> DataFrame`` over a table folder
* ``streaming`` - Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
