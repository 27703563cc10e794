"""DuckDB SQL reference queries for the list jobs."""

from deedflow.plans.common_sql import MONTH_START, POSTINGS_CTES, TODAY, below_floor

READ_BY_IDS = """
SELECT id, name, state, expected_price, property_type_id FROM listings WHERE id IN (SELECT property_id FROM commands)"""

SEARCH_READ = "SELECT id, invoice_id FROM listings WHERE state = 'sold' AND invoice_id IS NOT NULL"

FILTER_BY_STATE = """
SELECT id, name, state, expected_price, selling_price FROM listings WHERE state IN ('new', 'canceled')"""

SEARCH_BY_NAME = """
SELECT id, name, state, expected_price FROM listings
WHERE contains(lower(name), 'villa') OR contains(lower(name), 'căn hộ')"""

FILTER_BY_TYPE = """
SELECT id, name, state, property_type_id, expected_price FROM listings
WHERE property_type_id IN (SELECT id FROM property_types WHERE id IN (4, 9) OR contains(lower(name), 'house'))"""

PRICED_SALES = f"""
SELECT id, name, selling_price, create_date, write_date FROM listings
WHERE state = 'sold' AND selling_price > 0 AND write_date >= {MONTH_START}"""

OVERDUE_OFFERS = f"""
SELECT id, property_id, partner_id, price, deadline FROM offers WHERE status IS NULL AND deadline < {TODAY}"""

PRICE_FLOOR_VIOLATIONS = f"""
SELECT id, state, expected_price, selling_price, 0.9::DOUBLE * expected_price AS floor_price
FROM listings WHERE {below_floor("selling_price", "expected_price")}"""

ACTIONABLE_OFFERS = """
SELECT id, property_id, partner_id, price, deadline FROM offers
WHERE status IS NULL AND property_id NOT IN (SELECT id FROM listings WHERE state = 'sold')"""

PROPERTY_ACTIONS = """
SELECT id, state, state <> 'sold' AS show_sell, state NOT IN ('sold', 'canceled') AS show_cancel FROM listings"""

PROPERTY_LISTING = """
SELECT l.id, l.name, expected_price, selling_price, state, property_type_id, t.name AS type_name,
       bedrooms, garden, invoice_id
FROM listings l LEFT JOIN property_types t ON t.id = l.property_type_id"""

OFFER_LISTING = """
SELECT o.id, property_id, l.name AS property_name, partner_id, p.name AS buyer_name, price, status, deadline
FROM offers o JOIN listings l ON l.id = o.property_id JOIN partners p ON p.id = o.partner_id"""

_NESTED_OFFERS = """coalesce(
    list(struct_pack(id := o.id, partner_id, price, validity, deadline, status) ORDER BY price DESC NULLS FIRST, o.id)
        FILTER (o.id IS NOT NULL), []) AS offers"""

PROPERTY_OFFERS = f"""
SELECT l.id, name, state, {_NESTED_OFFERS}
FROM listings l LEFT JOIN offers o ON o.property_id = l.id GROUP BY l.id, name, state"""

PROPERTY_OFFER_PAGES = f"""
WITH o AS (
    SELECT *, (row_number() OVER (PARTITION BY property_id ORDER BY price DESC NULLS FIRST, id) + 79) // 80 AS page,
           count(*) OVER (PARTITION BY property_id) AS total
    FROM offers)
SELECT l.id AS property_id, name, state, coalesce(page, 1) AS page, coalesce(total, 0) AS offer_count, {_NESTED_OFFERS}
FROM listings l LEFT JOIN o ON o.property_id = l.id GROUP BY l.id, name, state, page, total"""

TYPE_PROPERTIES = """
WITH l AS (
    SELECT *, (row_number() OVER (PARTITION BY property_type_id ORDER BY id DESC) + 79) // 80 AS page,
           count(*) OVER (PARTITION BY property_type_id) AS total
    FROM listings)
SELECT t.id AS property_type_id, t.name AS type_name, coalesce(page, 1) AS page, coalesce(total, 0) AS property_count,
       coalesce(list(struct_pack(id := l.id, name := l.name, state, expected_price) ORDER BY l.id DESC)
                    FILTER (l.id IS NOT NULL), []) AS properties
FROM property_types t LEFT JOIN l ON l.property_type_id = t.id GROUP BY t.id, t.name, page, total"""

SALE_INVOICES = f"WITH {POSTINGS_CTES} SELECT * FROM sale_invoices"

COMPETING_OFFERS = """
SELECT id, property_id, partner_id, price, deadline,
       min(id) FILTER (status = 'accepted') OVER (PARTITION BY property_id) AS winner_id
FROM offers WHERE property_id IS NOT NULL QUALIFY status IS NULL AND winner_id IS NOT NULL"""

ORDERED = "SELECT row_number() OVER (ORDER BY id DESC) AS position, * FROM listings"

_LIST_ENTRIES_CTES = """described AS (
    SELECT l.id, l.name, t.name AS related_name, expected_price AS price, state, create_date
    FROM listings l LEFT JOIN property_types t ON t.id = l.property_type_id),
entries AS (
    SELECT 'property' AS list_name, row_number() OVER (ORDER BY id DESC) AS position, * EXCLUDE (create_date)
    FROM described
    UNION ALL
    SELECT 'report', row_number() OVER (ORDER BY create_date DESC NULLS FIRST, id), * EXCLUDE (create_date)
    FROM described
    UNION ALL
    SELECT 'offer', row_number() OVER (ORDER BY price DESC NULLS FIRST, o.id), o.id, l.name, p.name, price, status
    FROM offers o LEFT JOIN listings l ON l.id = o.property_id LEFT JOIN partners p ON p.id = o.partner_id
    UNION ALL
    SELECT 'property_type', row_number() OVER (ORDER BY id), id, name, NULL, NULL, NULL FROM property_types)"""

LIST_PAGE = f"""
WITH {_LIST_ENTRIES_CTES}
SELECT * EXCLUDE (list_name) FROM entries WHERE list_name = 'offer' AND position <= 80"""

LIST_PAGES = f"""
WITH {_LIST_ENTRIES_CTES}
SELECT list_name, (position + 79) // 80 AS page, (sum(count(*)) OVER (PARTITION BY list_name))::BIGINT AS total_rows,
       list(struct_pack(id, name, related_name, price, state) ORDER BY position) AS entries
FROM entries GROUP BY list_name, page"""

ORDERED_OFFERS = """
SELECT row_number() OVER (ORDER BY price DESC NULLS FIRST, id) AS position, id, property_id, partner_id, price, status
FROM offers"""

COMPUTE_DEADLINES = f"""
SELECT id, validity, deadline AS old_deadline, {TODAY} + coalesce(validity, 0) AS deadline FROM offers"""

VALIDITY_FROM_DEADLINE = f"""
SELECT id, deadline, validity AS old_validity, coalesce(deadline - {TODAY}, validity)::INT AS validity FROM offers"""
