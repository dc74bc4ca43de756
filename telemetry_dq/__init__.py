"""Data-quality checks and analytics for mobile-app event telemetry, built on Spark.

The package is a library of lazy ``DataFrame -> DataFrame`` operators (``operators``), the
column expressions they share (``functions``), readers and writers for the event log and its
systems of record (``sources``), scheduled jobs that read tables and write result tables
(``plans``) and Structured Streaming versions of the ingest gates (``streaming``).
"""

__version__ = "0.1.0"
