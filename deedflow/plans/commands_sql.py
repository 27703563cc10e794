"""DuckDB reference queries for the command jobs.

Jobs where a command's verdict depends on a chain of earlier commands are tested against a sequential model instead.
"""

from deedflow.model import ID_COLUMNS
from deedflow.plans.common_sql import (
    ACCEPTANCES_CTES,
    NOT_MANAGER,
    NOW,
    TODAY,
    below_floor,
    command_ctes,
    if_applied,
    validated_new_offers_ctes,
    lacks,
    report,
)

_OFFER_VALUES = if_applied(
    "property_id", "partner_id", "price", "status", "validity", "deadline"
)
_LISTING_FIELDS = (
    "name",
    "expected_price",
    "selling_price",
    "state",
    "property_type_id",
    "bedrooms",
    "garden",
)


def _new_id_sql(
    table: str, key: str = "cmd_id", condition: str = "reason IS NULL"
) -> str:
    max_ids = ", ".join(
        f"(SELECT max({column}) FROM {name})"
        for name, column in ID_COLUMNS[table]
        if name != "invoice_lines"
    )
    return f"CASE WHEN {condition} THEN {key} - min({key}) FILTER ({condition}) OVER () + greatest(0, {max_ids}) + 1 END"


CREATE_PROPERTIES = f"""
WITH {command_ctes("property", "create")},
judged AS (
    SELECT * REPLACE (coalesce(state, 'new') AS state, coalesce(bedrooms, 2) AS bedrooms,
                      coalesce(garden, false) AS garden),
           {NOW} AS create_date, {NOW} AS write_date,
           CASE WHEN {lacks("perm_create")} THEN 'access_denied'
                WHEN name IS NULL OR expected_price IS NULL THEN 'missing_required'
                WHEN state NOT IN ('new', 'sold', 'canceled') THEN 'invalid_value'
                WHEN property_type_id IS NOT NULL AND property_type_id NOT IN (SELECT id FROM property_types)
                    THEN 'unknown_reference'
                WHEN {below_floor("selling_price", "expected_price")} THEN 'below_price_floor' END AS reason
    FROM c)
SELECT cmd_id, reason, {_new_id_sql("listings")} AS id, {if_applied(*_LISTING_FIELDS, "create_date", "write_date")}
FROM judged"""

DUPLICATE_PROPERTIES = f"""
WITH {command_ctes("property", "copy")},
judged AS (
    SELECT cmd_id, c.property_id AS source_id, l.name, l.expected_price, l.property_type_id, l.bedrooms, l.garden,
           'new' AS state, NULL::DOUBLE AS selling_price, NULL::BIGINT AS invoice_id,
           {NOW} AS create_date, {NOW} AS write_date,
           CASE WHEN {lacks("perm_create")} THEN 'access_denied'
                WHEN l.id IS NULL THEN 'not_found'
                WHEN l.property_type_id IS NOT NULL AND t.id IS NULL THEN 'unknown_reference' END AS reason
    FROM c LEFT JOIN listings l ON l.id = c.property_id LEFT JOIN property_types t ON t.id = l.property_type_id)
SELECT cmd_id, source_id, reason, {_new_id_sql("listings")} AS id,
       {if_applied(*_LISTING_FIELDS, "invoice_id", "create_date", "write_date")}
FROM judged"""


def _state_change_ctes(
    verb: str, target_state: str, blocking_state: str, rejection_reason: str
) -> str:
    return f"""{command_ctes("property", verb)},
judged AS (
    SELECT cmd_id, property_id,
           CASE WHEN {lacks("perm_write")} THEN 'access_denied'
                WHEN l.id IS NULL THEN 'not_found'
                WHEN l.state = '{blocking_state}' THEN '{rejection_reason}' END AS reason
    FROM c LEFT JOIN listings l ON l.id = c.property_id),
changed AS (SELECT property_id FROM judged WHERE reason IS NULL),
afterwards AS (
    SELECT * REPLACE (if(id IN (FROM changed), '{target_state}', state) AS state,
                      if(id IN (FROM changed), {NOW}, write_date) AS write_date)
    FROM listings)"""


_SELL_CTES = _state_change_ctes("sell", "sold", "canceled", "canceled_cannot_sell")
_CANCEL_CTES = _state_change_ctes("cancel", "canceled", "sold", "sold_cannot_cancel")

MARK_SOLD = f"""
WITH {_SELL_CTES}
SELECT j.*, state, selling_price, invoice_id, write_date FROM judged j LEFT JOIN afterwards ON id = property_id"""

CANCEL_PROPERTIES = f"""
WITH {_CANCEL_CTES}
SELECT *, (SELECT count(*) FROM judged WHERE property_id = id AND reason IS NULL) AS applied,
       (SELECT count(reason) FROM judged WHERE property_id = id) AS rejected
FROM afterwards"""

_REQUEST_SUMMARY = """
SELECT request_id, count(*) AS command_count, count(reason) = 0 AS committed,
       min(cmd_id) FILTER (reason IS NOT NULL) AS failed_cmd_id,
       first(reason ORDER BY cmd_id) FILTER (reason IS NOT NULL) AS reason
FROM judged JOIN c USING (cmd_id) GROUP BY request_id"""

SELL_REQUESTS_ATOMIC = f"WITH {_SELL_CTES} {_REQUEST_SUMMARY}"

CANCEL_REQUESTS_ATOMIC = f"WITH {_CANCEL_CTES} {_REQUEST_SUMMARY}"

DELETE_PROPERTIES = f"""
WITH {command_ctes("property", "unlink")},
screened AS (SELECT *, {lacks("perm_unlink")} AS denied FROM c),
judged AS (
    SELECT cmd_id, property_id, l.invoice_id AS kept_invoice_id,
           CASE WHEN denied THEN 'access_denied'
                WHEN l.id IS NULL OR row_number() OVER (PARTITION BY property_id, denied ORDER BY cmd_id) > 1
                    THEN 'not_found' END AS reason
    FROM screened LEFT JOIN listings l ON l.id = property_id)
SELECT cmd_id, property_id, reason,
       (SELECT count(*) FROM offers o WHERE o.property_id = j.property_id AND reason IS NULL) AS offers_deleted,
       {if_applied("kept_invoice_id")}
FROM judged j"""

CREATE_OFFERS = f"""
WITH {validated_new_offers_ctes(TODAY)} SELECT cmd_id, reason, {_new_id_sql("offers")} AS id, {_OFFER_VALUES} FROM judged"""

DUPLICATE_OFFERS = f"""
WITH {command_ctes("offer", "copy")},
judged AS (
    SELECT cmd_id, c.offer_id AS source_id, o.property_id, o.partner_id, o.price, NULL::VARCHAR AS status, o.validity,
           {TODAY} + coalesce(o.validity, 0) AS deadline,
           CASE WHEN {lacks("perm_create")} THEN 'access_denied'
                WHEN o.id IS NULL THEN 'not_found'
                WHEN l.state = 'sold' THEN 'offer_on_sold'
                WHEN l.id IS NULL OR p.id IS NULL THEN 'unknown_reference' END AS reason
    FROM c LEFT JOIN offers o ON o.id = c.offer_id LEFT JOIN listings l ON l.id = o.property_id
    LEFT JOIN partners p ON p.id = o.partner_id)
SELECT cmd_id, source_id, reason, {_new_id_sql("offers")} AS id, {_OFFER_VALUES} FROM judged"""

DUPLICATE_RECORDS = f"""
SELECT cmd_id, 'property' AS model, source_id, reason, id FROM ({DUPLICATE_PROPERTIES})
UNION ALL SELECT cmd_id, 'offer', source_id, reason, id FROM ({DUPLICATE_OFFERS})"""

REFUSE_OFFERS = f"""
WITH {command_ctes("offer", "refuse")},
judged AS (
    SELECT cmd_id, offer_id,
           CASE WHEN {NOT_MANAGER} THEN 'not_manager' WHEN o.id IS NULL THEN 'not_found' END AS reason,
           o.status AS old_status
    FROM c LEFT JOIN offers o ON o.id = c.offer_id)
SELECT *, if(bool_or(reason IS NULL) OVER (PARTITION BY offer_id), 'refused', old_status) AS status FROM judged"""

DELETE_OFFERS = f"""
WITH {command_ctes("offer", "unlink")}, entitled AS (SELECT offer_id FROM c WHERE NOT {lacks("perm_unlink")})
SELECT * FROM offers ANTI JOIN entitled ON offer_id = id"""

ACCEPT_OFFERS = f"""
WITH {ACCEPTANCES_CTES},
judged AS (
    SELECT cmd_id, offer_id, property_id, partner_id, price,
           CASE WHEN obstacle = 'not_manager' THEN obstacle
                WHEN min(cmd_id) FILTER (obstacle IS NULL) OVER (PARTITION BY property_id) < cmd_id THEN 'already_sold'
                ELSE obstacle END AS reason
    FROM acceptances)
SELECT *,
       CASE WHEN reason IS NULL THEN (
           SELECT count(*) FROM offers o WHERE o.property_id = j.property_id AND o.id <> j.offer_id AND status IS NULL)
       END AS refused_offers,
       {_new_id_sql("invoices")} AS invoice_id
FROM judged j"""

EXPIRE_OFFERS = f"""
SELECT * REPLACE (if(expired_now, 'expired', status) AS status, if(expired_now, {NOW}, write_date) AS write_date)
FROM (SELECT *, coalesce(status IS NULL AND deadline < {TODAY}, false) AS expired_now FROM offers)"""

ISSUE_INVOICES = f"""
SELECT o.id AS offer_id, property_id, {_new_id_sql("invoices", "o.id", "true")} AS invoice_id, partner_id,
       'out_invoice' AS move_type, 'posted' AS state, {TODAY} AS invoice_date, {TODAY} AS date,
       price AS amount_total_signed, price AS amount_total,
       'Sale of ' || name AS line_name, 1::DOUBLE AS quantity, price AS price_unit
FROM offers o JOIN listings l ON l.id = o.property_id WHERE status = 'accepted'"""

SALES_DAY_CLOSE = f"""
WITH sales AS (SELECT * FROM ({ACCEPT_OFFERS}) WHERE reason IS NULL),
all_offers AS (
    SELECT id, property_id, price, status, deadline FROM offers
    UNION ALL SELECT NULL, property_id, price, status, deadline FROM ({CREATE_OFFERS}) WHERE reason IS NULL),
closed_offers AS (
    SELECT property_id, o.price,
           CASE WHEN o.id = s.offer_id THEN 'accepted'
                WHEN status IS NOT NULL THEN status
                WHEN deadline < {TODAY} THEN 'expired'
                WHEN s.offer_id IS NOT NULL THEN 'refused' END AS status
    FROM all_offers o LEFT JOIN sales s USING (property_id)),
closed_listings AS (
    SELECT id, create_date, s.offer_id IS NOT NULL AS sold_now, if(sold_now, 'sold', state) AS state,
           if(sold_now, price, selling_price) AS selling_price, if(sold_now, {NOW}, write_date) AS write_date
    FROM listings LEFT JOIN sales s ON s.property_id = id),
{report("closed_listings", "closed_offers")}
SELECT id, state, selling_price, sold_now, best_offer, offer_count,
       count(property_id) FILTER (status IS NULL) AS pending, count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'refused') AS refused, count(*) FILTER (status = 'expired') AS expired, days_to_sell
FROM report LEFT JOIN closed_offers ON property_id = id GROUP BY ALL"""
