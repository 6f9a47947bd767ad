"""portolan: a Spark-native toolkit that turns raw border-arrival extracts and their
companion sources (city temperatures, city demographics, airport listings, country
codes and code-list text) into a checked star schema, and answers questions across it.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame API, so Catalyst plans, prunes and pushes down across the whole job.

Sub-packages:

``sources``    readers and writers: Parquet tables, delimited text, SAS extracts, code lists
``functions``  column expressions: missing values, dates, stable keys, text tests
``operators``  table operators: cleaning, typing, deduplication, lookups, profiling, checks
``plans``      the arrivals star: staging, dimensions, bridge, fact, analysis, warehouse
``streaming``  Structured Streaming versions of staging, counting and the fact build
``jobs``       one runnable job per question, each ``(spark, source_dir) -> DataFrame``
"""

__version__ = "0.1.0"
