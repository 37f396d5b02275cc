"""Reuse the library tests' Spark session."""

from tests.conftest import scratch, spark

__all__ = ["scratch", "spark"]
