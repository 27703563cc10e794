"""DuckDB reference queries for the report jobs."""

from deedflow.plans.common_sql import month, report

_MEASURES = (
    "selling_price",
    "expected_price",
    "best_offer",
    "offer_count",
    "days_to_sell",
)


def _sum_sql(measure: str, where: str = "true", name: str = "") -> str:
    return f"(sum({measure}) FILTER ({where}))::{'BIGINT' if measure == 'offer_count' else 'DOUBLE'} AS {name}{measure}"


_GROUP_TOTALS = "count(*) AS row_count, " + ", ".join(
    map(_sum_sql, ("expected_price", "selling_price", *_MEASURES[2:]))
)

PROPERTY_REPORT = f"""
WITH {report()}
SELECT id, id AS property_id, name, create_date, state, property_type_id, expected_price, selling_price,
       best_offer, offer_count, days_to_sell
FROM report"""

REPORT_THIS_MONTH = f"""
SELECT * EXCLUDE (property_id) FROM ({PROPERTY_REPORT}) WHERE create_date >= TIMESTAMP '2024-03-01'"""

REPORT_PAGE = f"""
WITH {report()}
SELECT row_number() OVER (ORDER BY create_date DESC NULLS FIRST, r.id) AS position, r.id, r.name, t.name AS type_name,
       state, expected_price, best_offer, selling_price, offer_count, days_to_sell, create_date
FROM report r LEFT JOIN property_types t ON t.id = r.property_type_id
QUALIFY position BETWEEN 81 AND 160"""

GROUP_PROPERTIES = """
SELECT property_type_id, state, count(*) AS row_count, sum(expected_price) AS expected_price,
       sum(selling_price) AS selling_price, sum(bedrooms)::BIGINT AS bedrooms
FROM listings GROUP BY property_type_id, state"""

GROUP_REPORT = f"""
WITH {report()}
SELECT property_type_id, t.name AS type_name, {_GROUP_TOTALS}
FROM report r LEFT JOIN property_types t ON t.id = r.property_type_id GROUP BY property_type_id, t.name"""

REPORT_DRILLDOWN = f"""
WITH {report()}
SELECT state, month, {_GROUP_TOTALS}
FROM report r JOIN property_types t ON t.id = r.property_type_id
WHERE contains(lower(r.name), 'quiet') AND contains(lower(t.name), 'house') AND state IN ('new', 'sold')
GROUP BY state, month"""

REPORT_PIVOT = f"""
WITH {report()}
SELECT grouping(property_type_id, state, month)::INT AS grouping_id, property_type_id, state, month,
       count(*) AS row_count, {", ".join(map(_sum_sql, _MEASURES))}
FROM report GROUP BY ROLLUP (property_type_id, state), ROLLUP (month) HAVING count(*) > 0"""

_CELLS = (
    _sum_sql(measure, f"month = '2024-0{n}'", f"m2024_0{n}_")
    for n in (1, 2, 3)
    for measure in _MEASURES
)

REPORT_CROSSTAB = f"""
WITH {report()}
SELECT property_type_id, state, {", ".join(_CELLS)}
FROM report WHERE month IN ('2024-01', '2024-02', '2024-03') GROUP BY property_type_id, state"""

MONTHLY_TREND = f"""
WITH {report()},
months AS (
    SELECT unnest(generate_series(min(month || '-01')::DATE, max(month || '-01')::DATE, INTERVAL 1 MONTH)) AS first_day
    FROM report)
SELECT {month("first_day")} AS month, coalesce(sum(selling_price), 0) AS selling_price,
       coalesce(sum(offer_count), 0)::BIGINT AS offer_count
FROM months LEFT JOIN report ON report.month = {month("first_day")} GROUP BY first_day"""

_SEARCHES = {
    "sunny_villas": """contains(lower(name), 'sunny') AND state IN ('sold', 'canceled')
                       AND property_type_id IN (SELECT id FROM property_types WHERE contains(lower(name), 'villa'))""",
    "this_month": "create_date >= TIMESTAMP '2024-03-01'",
}

REPORT_SEARCH = " UNION ALL BY NAME ".join(
    f"""(WITH listings AS (SELECT * FROM listings WHERE {condition})
         SELECT '{search}' AS search_name, '{view}' AS view_name, * FROM ({query}))"""
    for search, condition in _SEARCHES.items()
    for view, query in (("pivot", REPORT_PIVOT), ("trend", MONTHLY_TREND))
)
