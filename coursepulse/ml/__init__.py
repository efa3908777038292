"""Model training and scoring with ``pyspark.ml``: preparation, estimators and metrics."""
