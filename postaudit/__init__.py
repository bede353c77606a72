"""postaudit: data-quality profiling and labour-market analysis of job postings on Spark.

Sub-packages:

* ``sources``   -- landed page files, the raw postings table and other inputs and sinks
* ``functions`` -- shared column expressions (name keys, location classes, exact percentages)
* ``operators`` -- generic ``DataFrame -> DataFrame`` profiling, quality and statistics operators
* ``plans``     -- the named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming`` -- continuous ingestion and running totals with Structured Streaming
"""

__version__ = "0.1.0"
