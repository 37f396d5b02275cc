"""Spark-native analytics for social-media activity data.

Four workloads share one package of ``DataFrame -> DataFrame`` functions:

* usage survey: profile, clean, retype and rank a raw usage survey;
* sensor topic: decode JSON sensor messages, quarantine bad ones, land them
  with Structured Streaming and compute event-time window means;
* wide-column activity log: load a flat log into a keyed table with two
  families of text cells, scan it, and apply ordered puts and deletes;
* document activity log: load nested activity documents, filter and
  aggregate them, and apply ordered inserts, nested updates and deletes.

Sub-packages:

``sources``    readers and writers (Parquet, CSV, JSON, topic dumps, catalog)
``functions``  column expressions (number and flag parsing, JSON codec, text match)
``operators``  reusable table operators (cleaning, profiling, ranking, changes)
``plans``      the named jobs, each a function of ``(spark, tables_dir)``
``streaming``  Structured Streaming jobs over the sensor topic
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
