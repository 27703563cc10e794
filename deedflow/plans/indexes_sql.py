"""DuckDB SQL reference queries for the indexing jobs."""

from deedflow.operators.paging import MARK_STRIDE


def _page_marks_sql(list_name: str, table: str, order_by: str) -> str:
    return f"""
    SELECT '{list_name}' AS list, row_number() OVER (ORDER BY {order_by}) AS position, id
    FROM {table} QUALIFY position % {MARK_STRIDE} = 1"""


INDEX_PAGES = " UNION ALL ".join(
    [
        _page_marks_sql("listings", "listings", "id DESC"),
        _page_marks_sql("offers", "offers", "price DESC NULLS FIRST, id"),
        _page_marks_sql("report", "listings", "create_date DESC NULLS FIRST, id"),
    ]
)

INDEX_NAMES = """
SELECT substr(name, start, 3) AS gram, count(DISTINCT id) AS listings
FROM (SELECT *, unnest(range(1, length(name) + 1)) AS start
      FROM (SELECT id, lower(replace(name, chr(304), 'i' || chr(775))) AS name FROM listings))
GROUP BY gram"""
