"""Spark jobs that prepare image datasets and train, score and evaluate image classifiers."""

__version__ = "0.1.0"
