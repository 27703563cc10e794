"""DuckDB SQL reference queries for the loading jobs."""

from deedflow.model import ENTITY_TABLES
from deedflow.plans.common_sql import below_floor


def inventory_sql(name: str, table: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id FROM {table}"""


TABLE_INVENTORY = " UNION ALL ".join(
    inventory_sql(table, table) for table in ENTITY_TABLES
)

WRITE_SNAPSHOT = TABLE_INVENTORY

REGISTER_VIEWS = (
    f"{TABLE_INVENTORY} UNION ALL {inventory_sql('property_report', 'listings')}"
)

LOAD_SNAPSHOT = f"""
WITH judged AS (
    SELECT id, CASE WHEN state NOT IN ('new', 'sold', 'canceled') THEN 'invalid_value'
                    WHEN property_type_id IS NOT NULL AND property_type_id NOT IN (SELECT id FROM property_types)
                      OR invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices)
                        THEN 'unknown_reference'
                    WHEN {below_floor("selling_price", "expected_price")} THEN 'below_price_floor' END AS reason
    FROM listings)
SELECT 'listings' AS table_name, id, reason FROM judged
UNION ALL
SELECT 'offers', o.id,
       CASE WHEN status NOT IN ('accepted', 'refused', 'expired') THEN 'invalid_value'
            WHEN l.id IS NULL OR partner_id NOT IN (SELECT id FROM partners) THEN 'unknown_reference'
            WHEN l.reason IS NOT NULL THEN 'parent_rejected' END
FROM offers o LEFT JOIN judged l ON l.id = o.property_id
UNION ALL SELECT 'property_types', id, NULL FROM property_types
UNION ALL SELECT 'partners', id, NULL FROM partners
UNION ALL SELECT 'invoices', id, NULL FROM invoices"""
