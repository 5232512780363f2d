"""Sequence tagging and language modelling as Spark jobs."""

__version__ = "0.2.0"
