"""Turn print-style meal-benefit reports into clean tables and per-contract deliverables, on Spark."""

__version__ = "0.1.0"
