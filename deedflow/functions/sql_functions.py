"""Sales business rules as SQL UDFs, for querying the tables with Spark SQL.

Spark inlines their bodies into the calling query, so they add no overhead. Each has an equivalent column expression
in this package, and the tests check the two for parity.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from deedflow.clock import BUSINESS_ZONE
from deedflow.functions.dates import MICROS_PER_DAY
from deedflow.functions.rules import PRICE_FLOOR_RATIO
from deedflow.functions.text import UNKNOWN_TYPE
from deedflow.model import SOLD
from deedflow.sources.external_tables import sql_name, sql_string


class SqlFunction(NamedTuple):
    purpose: str
    parameters: str
    returns: str
    body: str


_TIMESTAMP_ZONE_PARAMS = f"moment TIMESTAMP_NTZ, zone STRING DEFAULT '{BUSINESS_ZONE}'"
_LOCAL_DAY = "date(convert_timezone('UTC', zone, moment))"

FUNCTIONS = {
    "below_price_floor": SqlFunction(
        "Whether a selling price is too low for the expected one. Zero stands for no price and passes.",
        "price DOUBLE, expected_price DOUBLE",
        "BOOLEAN",
        f"price <> 0 AND price < expected_price * {PRICE_FLOOR_RATIO}D",
    ),
    "days_to_sell": SqlFunction(
        "Fractional days from listing to sale; null unless sold with a price.",
        "state STRING, selling_price DOUBLE, create_date TIMESTAMP_NTZ, write_date TIMESTAMP_NTZ",
        "DOUBLE",
        f"CASE WHEN state = '{SOLD}' AND selling_price IS NOT NULL "
        f"THEN bigint(CAST(write_date - create_date AS DECIMAL(18, 6)) * 1000000) / {MICROS_PER_DAY} END",
    ),
    "is_overdue": SqlFunction(
        "Whether an offer is pending and past its deadline.",
        "status STRING, deadline DATE, today DATE",
        "BOOLEAN",
        "status IS NULL AND deadline < today",
    ),
    "deadline_after": SqlFunction(
        "The deadline of an offer whose validity is set today.",
        "today DATE, validity INT",
        "DATE",
        "date_add(today, coalesce(validity, 0))",
    ),
    "validity_until": SqlFunction(
        "The days left until a deadline, or the stored validity without one.",
        "today DATE, deadline DATE, validity INT",
        "INT",
        "coalesce(datediff(deadline, today), validity)",
    ),
    "invoice_amount": SqlFunction(
        "What an invoice adds to revenue: its signed total, else its plain one, else zero.",
        "amount_total_signed DOUBLE, amount_total DOUBLE",
        "DOUBLE",
        "coalesce(amount_total_signed, amount_total, 0D)",
    ),
    "local_day": SqlFunction(
        "The business day of a stored timestamp.",
        _TIMESTAMP_ZONE_PARAMS,
        "DATE",
        _LOCAL_DAY,
    ),
    "local_month": SqlFunction(
        "The month, as yyyy-MM, under which the report shows a stored timestamp.",
        _TIMESTAMP_ZONE_PARAMS,
        "STRING",
        f"date_format({_LOCAL_DAY}, 'yyyy-MM')",
    ),
    "month_start": SqlFunction(
        "The UTC moment at which the dashboard's month began: local midnight on the first.",
        _TIMESTAMP_ZONE_PARAMS,
        "TIMESTAMP_NTZ",
        f"convert_timezone(zone, 'UTC', CAST(trunc({_LOCAL_DAY}, 'month') AS TIMESTAMP_NTZ))",
    ),
    "type_label": SqlFunction(
        "A type's name as charts show it.",
        "name STRING",
        "STRING",
        f"CASE WHEN name <> '' THEN name ELSE '{UNKNOWN_TYPE}' END",
    ),
    "dotted_thousands": SqlFunction(
        "A whole number in Vietnamese notation.",
        "number BIGINT",
        "STRING",
        "translate(format_number(number, 0), ',', '.')",
    ),
}


def define_functions(spark: SparkSession, database: str | None = None) -> None:
    """Create or replace all functions in ``database``, or as session-scoped temporary functions if none is given."""
    for name, function in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}FUNCTION {sql_name(database, name)}"
            f"({function.parameters}) RETURNS {function.returns} COMMENT {sql_string(function.purpose)} "
            f"RETURN {function.body}"
        )
