"""Model fitting, tuning and inspection on top of ``pyspark.ml``."""
