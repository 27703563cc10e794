"""DuckDB SQL for the expected result of each streaming job once all input has been processed."""

from deedflow.plans.common_sql import (
    ACCEPTANCES_CTES,
    LABELLED_OFFERS_CTE,
    POSTINGS_CTES,
    TODAY,
    if_applied,
    validated_new_offers_ctes,
    kpis,
    local,
    merged,
    month,
    report,
)

_LISTINGS = merged("listings", "listing_changes")
_OFFERS = merged("offers", "offer_changes")

STREAM_OFFER_INTAKE = f"""
WITH {validated_new_offers_ctes(local("issued_at") + "::DATE")}
SELECT cmd_id, reason, {if_applied("property_id", "partner_id", "price", "status", "validity", "deadline")}
FROM judged"""

STREAM_SALE_WINNERS = f"""
WITH {ACCEPTANCES_CTES}
SELECT property_id, cmd_id, issued_at, offer_id, partner_id, price AS selling_price,
       count(*) OVER (PARTITION BY property_id) - 1 AS outrun_commands
FROM acceptances WHERE obstacle IS NULL QUALIFY cmd_id = min(cmd_id) OVER (PARTITION BY property_id)"""

STREAM_OFFER_EXPIRY = f"""
WITH {_OFFERS}, today AS (SELECT coalesce({local("max(changed_at)")}::DATE, {TODAY}) FROM offer_changes)
SELECT id, property_id, partner_id, deadline, ((FROM today) - deadline)::INT AS days_overdue
FROM current_offers WHERE status IS NULL AND deadline < (FROM today)"""

MERGE_LISTING_CHANGES = f"WITH {_LISTINGS} SELECT * FROM current_listings"

STREAM_REPORT = f"""
WITH {_LISTINGS}, {_OFFERS}, {report("current_listings", "current_offers")}
SELECT id, name, state, property_type_id, expected_price, selling_price, create_date,
       best_offer, offer_count, days_to_sell
FROM report"""

STREAM_DASHBOARD_KPIS = (
    f"WITH {_LISTINGS}, {kpis('current_listings')} SELECT * FROM kpis"
)

STREAM_INVOICE_REVENUE = f"""
WITH {POSTINGS_CTES}
SELECT {month("revenue_date")} AS month, count(*) AS invoice_count, sum(amount) AS revenue
FROM sale_invoices GROUP BY 1"""

STREAM_OFFERS_BY_TYPE = f"""
WITH {LABELLED_OFFERS_CTE}
SELECT {local("create_date")}::DATE AS day, type_name, count(*) AS offer_count, max(price) AS best_offer
FROM labelled GROUP BY 1, 2"""

DAILY_EXPIRY_SWEEPS = f"""
WITH days AS (SELECT range::DATE AS sweep_day FROM range({TODAY}, DATE '2024-05-01', INTERVAL 1 DAY)),
versions AS (SELECT *, 'stored' AS op FROM offers UNION ALL BY NAME SELECT DISTINCT * FROM offer_changes),
seen AS (
    SELECT * FROM days JOIN versions ON changed_at IS NULL OR {local("changed_at")} < sweep_day
    QUALIFY row_number() OVER (PARTITION BY sweep_day, id ORDER BY change_id DESC NULLS LAST) = 1)
SELECT min(sweep_day) AS sweep_day, id, property_id, partner_id, deadline, change_id
FROM seen WHERE op <> 'delete' AND status IS NULL AND deadline < sweep_day GROUP BY ALL"""
