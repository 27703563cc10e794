"""DuckDB reference queries for the CSV jobs."""

from deedflow.plans.loading_sql import TABLE_INVENTORY

EXPORT_CSV = TABLE_INVENTORY
