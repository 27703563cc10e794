"""DuckDB reference queries for the analysis jobs. The pool and sketch jobs are tested separately."""

from deedflow.plans.common_sql import (
    NOW,
    POSTINGS_CTES,
    TODAY,
    below_floor,
    local,
    month,
)

SALE_AUDIT = """
WITH facts AS (
    SELECT l.id, l.state = 'sold' AS sold, l.selling_price, i.id AS invoice, i.state AS invoice_state, i.partner_id,
           (SELECT count(*) FROM offers WHERE property_id = l.id AND status = 'accepted') AS accepted,
           (SELECT count(*) FROM offers WHERE property_id = l.id AND status IS NULL) AS pending,
           (SELECT any_value(o) FROM offers o WHERE property_id = l.id AND status = 'accepted') AS winner,
           (SELECT count(*) FROM listings s WHERE s.state = 'sold' AND s.invoice_id = l.invoice_id) AS billed
    FROM listings l LEFT JOIN invoices i ON i.id = l.invoice_id),
flags AS (
    SELECT id,
           NOT sold AND accepted > 0 AS accepted_not_sold,
           sold AND (selling_price IS NULL OR selling_price <= 0) AS unpriced,
           sold AND accepted = 0 AS no_accepted_offer,
           sold AND accepted > 1 AS several_accepted_offers,
           sold AND pending > 0 AS pending_offers,
           sold AND accepted = 1 AND selling_price IS DISTINCT FROM winner.price AS price_mismatch,
           sold AND invoice_state IS DISTINCT FROM 'posted' AS no_posted_invoice,
           sold AND billed > 1 AS shared_invoice,
           sold AND accepted = 1 AND invoice IS NOT NULL
                AND partner_id IS DISTINCT FROM winner.partner_id AS buyer_mismatch
    FROM facts)
SELECT id AS property_id, name AS finding FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (id))) WHERE value"""

REVENUE_RECONCILIATION = f"""
WITH {POSTINGS_CTES},
sales AS (
    SELECT *, {month("coalesce(write_date, create_date)")} AS month,
           row_number() OVER (PARTITION BY invoice_id ORDER BY id) AS place
    FROM listings WHERE state = 'sold' AND selling_price > 0),
judged AS (
    SELECT month, selling_price, amount,
           CASE WHEN i.id IS NULL THEN 'no_invoice'
                WHEN revenue_date IS NULL THEN 'not_counted'
                WHEN place > 1 THEN 'shared'
                WHEN month IS DISTINCT FROM {month("revenue_date")} THEN 'other_month'
                WHEN amount <> selling_price THEN 'other_amount'
                ELSE 'matched' END AS outcome
    FROM sales s LEFT JOIN invoices i ON i.id = s.invoice_id LEFT JOIN postings p ON p.id = s.invoice_id)
SELECT month, outcome, count(*) AS sale_count, sum(selling_price) AS selling_total,
       sum(if(outcome IN ('no_invoice', 'not_counted', 'shared'), 0, amount)) AS invoiced_total
FROM judged GROUP BY month, outcome"""

UNLINKED_POSTINGS = f"""
WITH {POSTINGS_CTES}
SELECT {month("revenue_date")} AS month, move_type, count(*) AS invoice_count, sum(amount) AS amount
FROM postings p WHERE NOT EXISTS (SELECT 1 FROM listings WHERE state = 'sold' AND invoice_id = p.id) GROUP BY 1, 2"""

REPEATED_OFFERS = """
SELECT id, min(id) OVER form AS first_id, count(*) OVER form AS times_sent, property_id, partner_id, price, status
FROM offers
WINDOW form AS (PARTITION BY property_id, partner_id, price, status, validity, deadline, create_date, write_date)
QUALIFY id > first_id"""

BEST_ACCEPTABLE_OFFERS = f"""
SELECT property_id, (row_number() OVER (PARTITION BY property_id ORDER BY price DESC, o.id))::INT AS place,
       o.id AS offer_id, partner_id, price, deadline, count(*) OVER (PARTITION BY property_id) AS qualifying_offers
FROM offers o JOIN listings l ON l.id = o.property_id
WHERE status IS NULL AND coalesce(deadline >= {TODAY}, true) AND state = 'new'
  AND price > 0 AND price >= 0.9::DOUBLE * expected_price
QUALIFY place <= 3"""

OFFER_OUTCOMES = f"""
SELECT property_type_id, {month(local("o.create_date"))} AS month, count(*) AS offer_count,
       count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'refused') AS refused,
       count(*) FILTER (status = 'expired' OR status IS NULL AND deadline < {TODAY}) AS expired,
       count(*) FILTER (status IS NULL AND coalesce(deadline >= {TODAY}, true)) AS pending,
       offer_count - accepted - refused - expired - pending AS other_status,
       accepted / nullif(accepted + refused + expired, 0) AS acceptance_rate
FROM offers o JOIN listings l ON l.id = o.property_id GROUP BY 1, 2"""

BID_PROGRESSION = """
SELECT id, property_id, partner_id, price,
       row_number() OVER (PARTITION BY property_id ORDER BY create_date, id) AS offer_number,
       max(price) OVER earlier AS best_before,
       coalesce(price > max(price) OVER earlier, true) AS is_new_best,
       lag(price) OVER (PARTITION BY property_id, partner_id ORDER BY create_date, id) AS own_previous_price
FROM offers WHERE create_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY property_id ORDER BY create_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

BUYER_ACTIVITY = f"""
WITH {POSTINGS_CTES}
SELECT p.id AS partner_id, p.name, count(o.id) AS offer_count, count(DISTINCT property_id) AS property_count,
       count(*) FILTER (status = 'accepted') AS accepted_count,
       coalesce(sum(price) FILTER (status IS NULL), 0) AS pending_amount, max(create_date) AS last_offer_at,
       (SELECT coalesce(sum(amount), 0) FROM postings i WHERE i.partner_id = p.id) AS invoiced_amount
FROM partners p LEFT JOIN offers o ON o.partner_id = p.id GROUP BY p.id, p.name"""

BUYER_EXPOSURE = """
WITH spans AS (SELECT * FROM offers WHERE create_date IS NOT NULL AND (status IS NULL OR write_date > create_date)),
steps AS (
    SELECT partner_id, create_date AS moment, 1 AS step FROM spans
    UNION ALL SELECT partner_id, write_date, -1 FROM spans WHERE status IS NOT NULL),
levels AS (SELECT *, (sum(step) OVER (PARTITION BY partner_id ORDER BY moment))::BIGINT AS level FROM steps),
peaks AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY level DESC, moment) = 1)
SELECT partner_id, count(*) AS offer_count, level AS peak_open, moment AS peak_at,
       count(*) FILTER (status IS NULL) AS still_open
FROM spans JOIN peaks USING (partner_id) GROUP BY partner_id, level, moment"""

DAILY_STOCK = f"""
WITH spans AS (
    SELECT property_type_id, state, {local("create_date")}::DATE AS entered,
           CASE WHEN state IN ('sold', 'canceled')
                THEN {local("if(write_date > create_date, write_date, create_date)")}::DATE END AS exited
    FROM listings WHERE create_date IS NOT NULL),
days AS (
    SELECT property_type_id,
           unnest(generate_series(min(entered), max(coalesce(exited, entered)), INTERVAL 1 DAY))::DATE AS day
    FROM spans GROUP BY property_type_id),
moves AS (
    SELECT property_type_id AS kind, entered AS moved, 'listed' AS move FROM spans
    UNION ALL SELECT property_type_id, exited, state FROM spans),
counted AS (
    SELECT property_type_id, day, count(*) FILTER (move = 'listed') AS listed,
           count(*) FILTER (move = 'sold') AS sold, count(*) FILTER (move = 'canceled') AS canceled
    FROM days LEFT JOIN moves ON moved = day AND kind IS NOT DISTINCT FROM property_type_id GROUP BY 1, 2)
SELECT *, (sum(listed - sold - canceled) OVER (PARTITION BY property_type_id ORDER BY day))::BIGINT AS on_market
FROM counted"""

COMPARABLE_SALES = """
WITH sales AS (SELECT * FROM listings WHERE state = 'sold' AND selling_price > 0)
SELECT l.id, l.expected_price, count(s.id) AS comparable_count, avg(s.selling_price) AS avg_selling_price,
       l.expected_price / avg(s.selling_price) AS price_ratio
FROM listings l LEFT JOIN sales s
  ON s.property_type_id = l.property_type_id AND s.bedrooms = l.bedrooms
 AND s.write_date < l.create_date AND s.write_date >= l.create_date - INTERVAL 180 DAY
WHERE l.state = 'new' GROUP BY l.id, l.expected_price"""

RELISTED_PROPERTIES = """
SELECT l.id, p.id AS previous_id, l.expected_price, p.expected_price AS previous_price,
       (epoch_us(l.create_date) - epoch_us(p.write_date)) / 86400e6 AS days_off_market
FROM listings l JOIN listings p
  ON p.name = l.name AND p.property_type_id IS NOT DISTINCT FROM l.property_type_id AND p.write_date <= l.create_date
WHERE p.state = 'canceled' AND p.id <> l.id AND l.name <> ''
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY p.write_date DESC, p.id DESC) = 1"""

APPROX_BUSIEST_KEYS = """
WITH counts AS (
    SELECT 'buyer' AS kind, partner_id AS key_id, count(*) AS estimated_offers FROM offers GROUP BY partner_id
    UNION ALL SELECT 'property', property_id, count(*) FROM offers GROUP BY property_id)
SELECT *, (SELECT count(*) FROM offers) AS total_offers FROM counts
WHERE estimated_offers * 500 >= (SELECT count(*) FROM offers)"""

TIME_ON_MARKET = f"""
WITH spells AS (
    SELECT *, epoch_us(if(state IN ('sold', 'canceled'), write_date, {NOW})) - epoch_us(create_date) AS micros
    FROM listings),
ends AS (
    SELECT property_type_id, (micros // 86400000000)::INT AS days_listed,
           (sum(count(*)) OVER (PARTITION BY property_type_id ORDER BY days_listed DESC))::BIGINT AS at_risk,
           count(*) FILTER (state = 'sold') AS sold, count(*) FILTER (state <> 'sold') AS censored
    FROM spells WHERE micros >= 0 GROUP BY property_type_id, days_listed)
SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY property_type_id ORDER BY days_listed) AS unsold_share
FROM ends"""


def _change_images_sql(table: str, log: str, columns: str) -> str:
    """Build a query for the before image (``old``) and after image (``new``) of each distinct non-delete change."""
    return f"""
    SELECT id, change_id, changed_at, new, lag(new) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST) AS old
    FROM (SELECT *, if(op = 'delete', NULL, struct_pack({columns})) AS new FROM (FROM {log} UNION BY NAME FROM {table}))
    QUALIFY change_id IS NOT NULL AND new IS NOT NULL"""


AUDIT_CHANGE_LOGS = f"""
WITH listing_steps AS ({_change_images_sql("listings", "listing_changes", "state, expected_price, selling_price")}),
offer_steps AS ({_change_images_sql("offers", "offer_changes", "property_id, partner_id, price, status, validity, deadline")}),
placed AS (
    SELECT o.*, l.state, l.id IS NOT NULL AND l.op IS DISTINCT FROM 'delete' AS listed
    FROM offer_steps o LEFT JOIN (FROM listing_changes UNION ALL BY NAME FROM listings) l
        ON l.id = o.new.property_id AND coalesce(l.changed_at, '-infinity') <= o.changed_at
    QUALIFY row_number() OVER (PARTITION BY o.change_id ORDER BY l.change_id DESC NULLS LAST) = 1),
findings AS (
    SELECT 'listing' AS log_name, change_id,
           unnest([if(old.state = 'sold' AND new.state IS DISTINCT FROM 'sold', 'sale_undone', NULL),
                   if((old.expected_price, old.selling_price) IS DISTINCT FROM (new.expected_price, new.selling_price)
                      AND {below_floor("new.selling_price", "new.expected_price")}, 'below_price_floor', NULL)])
               AS finding, id, changed_at
    FROM listing_steps
    UNION ALL
    SELECT 'offer', change_id,
           unnest([if(old IS NULL AND listed AND state = 'sold', 'offer_on_sold', NULL),
                   if((old IS NULL OR old.property_id IS DISTINCT FROM new.property_id) AND NOT listed,
                      'unknown_listing', NULL),
                   if(old.status IS NOT NULL AND old IS DISTINCT FROM new, 'decided_changed', NULL)]), id, changed_at
    FROM placed)
SELECT * FROM findings WHERE finding IS NOT NULL"""
