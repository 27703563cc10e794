"""Reports, dashboards and bulk sales workflow for property listings, on Apache Spark."""

from deedflow.clock import Clock
from deedflow.sources.snapshots import load_tables
from deedflow.tables import Patch, Tables

__all__ = ["Clock", "Patch", "Tables", "load_tables"]
