"""Weekly retail fuel-price survey analytics on Apache Spark.

Subpackages:

* ``functions``  - column expressions: name folding, null tokens, value parsing, headers
* ``sources``    - readers and writers of stored tables, fetch logs and decoded workbooks
* ``operators``  - dimensions, facts and join helpers of the star schema
* ``plans``      - jobs and reports taking ``(spark, data_dir)``
* ``streaming``  - incremental ingest and streaming aggregates
"""
