"""Spark ETL jobs, reports and models for a multi-branch lawn, tree and pest care business."""

__version__ = "0.1.0"
