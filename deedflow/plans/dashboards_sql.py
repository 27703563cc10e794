"""DuckDB SQL reference queries for the dashboard jobs."""

from deedflow.operators.dashboard import KPIS
from deedflow.plans.common_sql import (
    LABELLED_OFFERS_CTE,
    POSTINGS_CTES,
    kpis,
    local,
    month,
)

_REVENUE_CTES = f"""{POSTINGS_CTES},
months AS (
    SELECT {month("first_day")} AS month
    FROM generate_series(DATE '2023-04-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS series(first_day)),
sales AS (
    SELECT property_type_id, selling_price, {month("coalesce(write_date, create_date)")} AS month
    FROM listings WHERE state = 'sold' AND selling_price > 0)"""

_FORMATTED_KPIS = ", ".join(
    f"replace(format('{{:,}}', {name}), ',', '.') AS {name}_fmt" for name in KPIS
)

DASHBOARD_KPIS = f"WITH {kpis()} SELECT *, {_FORMATTED_KPIS} FROM kpis"

KPI_COUNTS = (
    f"WITH {kpis()} SELECT total_properties, for_sale, sold_this_month FROM kpis"
)

AVG_SELLING_PRICE = (
    f"WITH {kpis()} SELECT avg_selling_price_all, avg_selling_price_month FROM kpis"
)

MONTHLY_REVENUE = f"""
WITH {_REVENUE_CTES},
series AS (
    SELECT month,
           (SELECT coalesce(sum(amount), 0) FROM sale_invoices
            WHERE {month("revenue_date")} = m.month) AS invoice_revenue,
           (SELECT coalesce(sum(selling_price), 0) FROM sales WHERE sales.month = m.month) AS sales_revenue
    FROM months m)
SELECT *, if(bool_and(invoice_revenue = 0) OVER (), sales_revenue, invoice_revenue) AS revenue,
       if(bool_and(invoice_revenue = 0) OVER (), 'sales', 'invoices') AS source
FROM series"""

INVOICE_REVENUE = f"SELECT month, invoice_revenue AS revenue FROM ({MONTHLY_REVENUE})"

SALES_REVENUE = f"SELECT month, sales_revenue AS revenue FROM ({MONTHLY_REVENUE})"

MONTHLY_REVENUE_BY_TYPE = f"""
WITH {_REVENUE_CTES},
cells AS (SELECT property_type_id, unnest((SELECT list(month) FROM months)) AS month FROM listings GROUP BY 1),
typed AS (
    SELECT DISTINCT i.id, l.property_type_id, {month("revenue_date")} AS month, amount
    FROM sale_invoices i JOIN listings l ON l.invoice_id = i.id AND l.state = 'sold'),
series AS (
    SELECT *,
           (SELECT coalesce(sum(amount), 0) FROM typed t
            WHERE t.month = c.month AND t.property_type_id IS NOT DISTINCT FROM c.property_type_id) AS invoiced,
           (SELECT coalesce(sum(selling_price), 0) FROM sales s
            WHERE s.month = c.month AND s.property_type_id IS NOT DISTINCT FROM c.property_type_id) AS sold
    FROM cells c)
SELECT property_type_id, month, if(bool_and(invoiced = 0) OVER per_type, sold, invoiced) AS revenue,
       if(bool_and(invoiced = 0) OVER per_type, 'sales', 'invoices') AS source
FROM series WINDOW per_type AS (PARTITION BY property_type_id)"""

OFFERS_PER_PROPERTY = """
SELECT property_id, count(*) AS offer_count, row_number() OVER (ORDER BY count(*) DESC, property_id) AS position
FROM offers GROUP BY property_id"""

OFFERS_BY_TYPE = f"""
WITH {LABELLED_OFFERS_CTE}
SELECT type_name, sum(n)::BIGINT AS offer_count, max(n) AS busiest_count,
       (row_number() OVER (ORDER BY max(n) DESC, type_name))::INT AS position
FROM (SELECT type_name, count(*) AS n FROM labelled GROUP BY type_name, property_id) GROUP BY type_name"""

DASHBOARD_LOAD = f"""
WITH {kpis()}
SELECT 'kpi' AS section, name AS label, value::DOUBLE AS value FROM (UNPIVOT kpis ON COLUMNS(*))
UNION ALL SELECT 'revenue', month, revenue FROM ({MONTHLY_REVENUE})
UNION ALL SELECT 'offers', type_name, offer_count FROM ({OFFERS_BY_TYPE})"""

DASHBOARD_BACKFILL = f"""
WITH changes AS (SELECT *, {local("changed_at")}::DATE AS changed_on FROM listing_changes),
days AS (SELECT DISTINCT changed_on AS day FROM changes),
standing AS (
    SELECT *, state = 'sold' AND selling_price > 0 AS priced,
           {local("write_date")} >= date_trunc('month', day) AS recent
    FROM days JOIN (FROM changes UNION ALL BY NAME FROM listings) ON coalesce(changed_on, day) <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY change_id DESC NULLS LAST) = 1
        AND op IS DISTINCT FROM 'delete')
SELECT day, count(id) AS total_properties, count(*) FILTER (state = 'new') AS for_sale,
       count(*) FILTER (state = 'sold' AND recent) AS sold_this_month,
       coalesce(floor(avg(selling_price) FILTER (priced) + 0.5), 0)::BIGINT AS avg_selling_price_all,
       coalesce(floor(avg(selling_price) FILTER (priced AND recent) + 0.5), 0)::BIGINT AS avg_selling_price_month
FROM days LEFT JOIN standing USING (day) GROUP BY day"""
