"""Sales business rules, each defined once as a column expression.

Functions without arguments read the standard columns of the table they apply to.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit, when

from deedflow.functions.dates import days_between
from deedflow.model import CUSTOMER_MOVES, POSTED, SOLD

PRICE_FLOOR_RATIO = 0.9

# A (failure condition, failure reason) pair. A null condition passes.
Check = tuple[Column, str]


def first_failure_reason(*checks: Check) -> Column:
    """Return the reason for the first failed check, or null if all pass."""
    return coalesce(*(when(failed, reason) for failed, reason in checks))


def floor_price(expected_price: Column, ratio: float = PRICE_FLOOR_RATIO) -> Column:
    return expected_price * ratio


def is_below_price_floor(
    price: Column, expected_price: Column, ratio: float = PRICE_FLOOR_RATIO
) -> Column:
    """Check whether a selling price is below the floor, with no tolerance. Zero means "no price" and passes."""
    return (price != 0) & (price < floor_price(expected_price, ratio))


def is_sold() -> Column:
    return col("state") == SOLD


def is_priced_sale() -> Column:
    """Check for a sale with a positive price. Listings can be sold without one; averages and revenue exclude those."""
    return is_sold() & (col("selling_price") > 0)


def sale_time() -> Column:
    """Return the listing's last-modified time as a proxy for the sale time, which is not stored."""
    return coalesce("write_date", "create_date")


def days_to_sell() -> Column:
    """Return fractional days from listing to sale, or null unless sold with a non-null price (including zero)."""
    has_price = col("selling_price").isNotNull()
    return when(
        is_sold() & has_price, days_between(col("create_date"), col("write_date"))
    )


def is_pending() -> Column:
    return col("status").isNull()


def is_overdue(today: Column) -> Column:
    """Check whether a pending offer is past its deadline. Offers due today or without a deadline are not overdue."""
    return is_pending() & (col("deadline") < today)


def deadline_after(today: Column, validity: Column) -> Column:
    """Return the offer deadline. Validity counts from the day it is set, not the day the offer was made."""
    return date_add(today, coalesce(validity, lit(0)))


def validity_until(today: Column, deadline: Column, default: Column) -> Column:
    """Return the days until the deadline (negative once it has passed), or ``default`` if there is no deadline."""
    return coalesce(datediff(deadline, today), default)


def is_customer_posting() -> Column:
    return (col("state") == POSTED) & col("move_type").isin(*CUSTOMER_MOVES)


def revenue_date() -> Column:
    return coalesce("invoice_date", "date")


def invoice_amount() -> Column:
    """Return the signed total if non-null (even if zero), falling back to the unsigned total and then to zero."""
    return coalesce("amount_total_signed", "amount_total", lit(0.0))
