"""Data-mining jobs for Spark: word associations, text classifiers, topics, recommenders and market features."""

__version__ = "0.1.0"
