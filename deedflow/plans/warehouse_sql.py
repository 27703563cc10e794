"""DuckDB reference queries for the jobs that populate the catalog."""

from deedflow.plans.loading_sql import inventory_sql

STORE_TABLES = f"{inventory_sql('listings', 'listings')} UNION ALL {inventory_sql('offers', 'offers')}"
