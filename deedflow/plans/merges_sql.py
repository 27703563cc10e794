"""DuckDB SQL reference queries for the change log jobs."""

from deedflow.plans.common_sql import merged, report
from deedflow.plans.loading_sql import inventory_sql

MERGE_OFFER_CHANGES = f"""
WITH {merged("offers", "offer_changes")},
deleted AS (SELECT id FROM listing_changes GROUP BY id HAVING arg_max(op, change_id) = 'delete')
SELECT * FROM current_offers o WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.id = o.property_id)"""

MERGE_CHANGE_LOGS = f"""
WITH {merged("listings", "listing_changes")}, remaining_offers AS ({MERGE_OFFER_CHANGES})
{inventory_sql("listings", "current_listings")} UNION ALL {inventory_sql("offers", "remaining_offers")}"""

REFRESH_REPORT = f"""
WITH {merged("offers", "offer_changes")},
earlier AS (WITH {report()} SELECT * FROM report),
later AS (WITH {report(offers="current_offers")} SELECT * FROM report)
SELECT id, e.best_offer AS old_best_offer, l.best_offer, e.offer_count AS old_offer_count, l.offer_count
FROM earlier e JOIN later l USING (id) WHERE e.best_offer <> l.best_offer OR e.offer_count <> l.offer_count"""


def _history_sql(table: str, change_log: str, *columns: str) -> str:
    select_list = ", ".join(columns)
    return f"""
WITH entries AS (
    SELECT id, NULL AS change_id, 'stored' AS op, write_date AS moment, {select_list} FROM {table}
    UNION SELECT id, change_id, op, changed_at, {select_list} FROM {change_log}),
boundaries AS (
    SELECT * FROM entries
    WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER w = 'delete'
         OR {" OR ".join(f"lag({column}) OVER w IS DISTINCT FROM {column}" for column in columns)})
SELECT id, (count(*) FILTER (op <> 'delete') OVER w)::INT AS version, {select_list},
       moment AS valid_from, lead(moment) OVER w AS valid_to, lead(op) OVER w IS NULL AS is_current
FROM boundaries WINDOW w AS (PARTITION BY id ORDER BY change_id NULLS FIRST) QUALIFY op <> 'delete'"""


LISTING_HISTORY = _history_sql(
    "listings", "listing_changes", "state", "expected_price", "selling_price"
)

OFFER_HISTORY = _history_sql(
    "offers", "offer_changes", "property_id", "price", "status", "deadline"
)
