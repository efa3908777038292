"""coursepulse: clickstream statistics, streaming text counts and model training on Spark.

The package turns raw access-log records into per-day course click counters, keeps per-batch
and running word counts over text streams, filters visitor streams against a blocklist, keeps
replay-safe counter and cell tables, and trains and scores the platform's classification,
regression, clustering, topic, sentiment and recommendation models.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column`` function built on
Spark SQL expressions, so the same code serves batch backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
