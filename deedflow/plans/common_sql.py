"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output for its default arguments, in plain DuckDB SQL that is not optimized
for scale. The jobs never use these queries; the tests compare job output against them. Any unused number is a valid
new id, so the queries replicate the jobs' id assignment: the key's offset from the minimum key, plus the maximum
existing id, plus one.
"""

TODAY = "DATE '2024-03-15'"
NOW = "TIMESTAMP '2024-03-15 03:00:00'"
MONTH_START = "TIMESTAMP '2024-02-29 17:00:00'"


def local(timestamp: str) -> str:
    return f"({timestamp} + INTERVAL 7 HOUR)"


def month(value: str) -> str:
    return f"strftime({value}, '%Y-%m')"


def below_floor(price: str, expected_price: str) -> str:
    return f"({price} <> 0 AND {price} < 0.9::DOUBLE * {expected_price})"


def report(listings: str = "listings", offers: str = "offers") -> str:
    return f"""report AS (
    SELECT l.*, {month(local("l.create_date"))} AS month,
           coalesce((SELECT max(price) FROM {offers} o WHERE o.property_id = l.id), 0) AS best_offer,
           (SELECT count(*) FROM {offers} o WHERE o.property_id = l.id) AS offer_count,
           CASE WHEN state = 'sold' AND selling_price IS NOT NULL
                THEN (epoch_us(write_date) - epoch_us(create_date)) / 86400e6 END AS days_to_sell
    FROM {listings} l)"""


def merged(table: str, log: str) -> str:
    """Build the ``current_<table>`` CTE, which applies the latest change for each id to the stored rows."""
    return f"""current_{table} AS (
    SELECT * FROM {table} WHERE id NOT IN (SELECT id FROM {log})
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at)
    FROM (SELECT * FROM {log} QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1)
    WHERE op <> 'delete')"""


def kpis(listings: str = "listings") -> str:
    avg_template = "coalesce(floor(avg(selling_price) FILTER (state = 'sold' AND selling_price > 0 {}) + 0.5), 0)::BIGINT"
    return f"""kpis AS (
    SELECT count(*) AS total_properties,
           count(*) FILTER (state = 'new') AS for_sale,
           count(*) FILTER (state = 'sold' AND write_date >= {MONTH_START}) AS sold_this_month,
           {avg_template.format("")} AS avg_selling_price_all,
           {avg_template.format(f"AND write_date >= {MONTH_START}")} AS avg_selling_price_month
    FROM {listings})"""


POSTINGS_CTES = """postings AS (
    SELECT id, partner_id, move_type, coalesce(invoice_date, date) AS revenue_date,
           coalesce(amount_total_signed, amount_total, 0) AS amount
    FROM invoices WHERE state = 'posted' AND move_type IN ('out_invoice', 'out_refund')),
sale_invoices AS (
    SELECT * FROM postings
    WHERE revenue_date IS NOT NULL AND id IN (SELECT invoice_id FROM listings WHERE state = 'sold'))"""

LABELLED_OFFERS_CTE = """labelled AS (
    SELECT o.*, coalesce(nullif(t.name, ''), 'Unknown') AS type_name
    FROM offers o LEFT JOIN listings l ON l.id = o.property_id
    LEFT JOIN property_types t ON t.id = l.property_type_id)"""

EFFECTIVE_GROUPS_CTE = """RECURSIVE held(user_id, group_name) AS (
    SELECT user_id, group_name FROM user_groups
    UNION
    SELECT user_id, implied_group FROM held JOIN group_implied USING (group_name))"""

NOT_MANAGER = "c.user_id NOT IN (SELECT user_id FROM held WHERE group_name = 'manager')"


def lacks(permission: str) -> str:
    return f"""NOT EXISTS (SELECT 1 FROM held h JOIN access_rights a USING (group_name)
                           WHERE h.user_id = c.user_id AND a.model = c.model AND a.{permission})"""


def command_ctes(model: str, verb: str) -> str:
    """Build CTEs for effective user groups (``held``) and the deduplicated commands of one model and verb (``c``)."""
    return f"{EFFECTIVE_GROUPS_CTE}, c AS (SELECT DISTINCT * FROM commands WHERE model = '{model}' AND verb = '{verb}')"


def if_applied(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN reason IS NULL THEN {column} END AS {column}" for column in columns
    )


def validated_new_offers_ctes(today: str) -> str:
    return f"""{command_ctes("offer", "create")},
filled AS (
    SELECT * REPLACE (
        coalesce(partner_id, (SELECT min(partner_id) FROM user_groups u WHERE u.user_id = c.user_id)) AS partner_id,
        coalesce(deadline - {today}, validity, 7)::INT AS validity,
        coalesce(c.deadline, {today} + coalesce(c.validity, 7)) AS deadline)
    FROM c),
judged AS (
    SELECT c.*, CASE WHEN {lacks("perm_create")} THEN 'access_denied'
                     WHEN l.state = 'sold' THEN 'offer_on_sold'
                     WHEN c.price IS NULL OR c.property_id IS NULL THEN 'missing_required'
                     WHEN c.status NOT IN ('accepted', 'refused', 'expired') THEN 'invalid_value'
                     WHEN l.id IS NULL OR p.id IS NULL THEN 'unknown_reference' END AS reason
    FROM filled c LEFT JOIN listings l ON l.id = c.property_id LEFT JOIN partners p ON p.id = c.partner_id)"""


ACCEPTANCES_CTES = f"""{command_ctes("offer", "accept")},
acceptances AS (
    SELECT c.cmd_id, c.issued_at, c.offer_id, o.property_id, o.partner_id, o.price,
           CASE WHEN {NOT_MANAGER} THEN 'not_manager'
                WHEN l.id IS NULL THEN 'not_found'
                WHEN l.state = 'sold' THEN 'already_sold'
                WHEN {below_floor("o.price", "l.expected_price")} THEN 'below_price_floor' END AS obstacle
    FROM c LEFT JOIN offers o ON o.id = c.offer_id LEFT JOIN listings l ON l.id = o.property_id)"""
