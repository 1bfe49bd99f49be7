"""Spark ETL pipeline that builds an audited star schema from a clinic network's raw feeds."""

__version__ = "0.1.0"
