"""Jobs that resolve and audit user permissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedflow.model import PROPERTY
from deedflow.operators.access import AccessPolicy
from deedflow.sources.snapshots import load_tables


def effective_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's direct and implied group memberships."""
    return AccessPolicy(load_tables(spark, source)).effective_groups()


def effective_permissions(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's read, write, create and delete permissions on each model."""
    return AccessPolicy(load_tables(spark, source)).effective_permissions()


def authorize_commands(spark: SparkSession, source: str) -> DataFrame:
    """Check each queued command against its user's permissions, without applying any commands."""
    tables = load_tables(spark, source)
    return AccessPolicy(tables).authorize(
        tables.commands.select("cmd_id", "user_id", "model", "verb")
    )


def enforce_row_rules(spark: SparkSession, source: str) -> DataFrame:
    """Check queued commands against permissions and row-level rules, and flag whether the user can read the target."""
    tables = load_tables(spark, source)
    return AccessPolicy(tables).enforce_row_rules(tables.commands)


def visible_rows(
    spark: SparkSession,
    source: str,
    user_id: int | None = None,
    member_of: str = "accountant",
) -> DataFrame:
    """Return the listings a user can read. Defaults to the direct member of ``member_of`` with the lowest user id."""
    tables = load_tables(spark, source)
    if user_id is None:
        user_id = (
            tables.user_groups.where(col("group_name") == member_of)
            .agg(F.min("user_id"))
            .first()[0]
        )
    visible_df = AccessPolicy(tables).visible_rows(tables.listings, PROPERTY, user_id)
    return visible_df.select("id", "name", "state", "expected_price", "selling_price")


def visible_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the listings each user can read under their permissions and row-level rules."""
    tables = load_tables(spark, source)
    return (
        AccessPolicy(tables)
        .visible_row_counts(tables.listings, PROPERTY)
        .withColumnRenamed("visible", "visible_listings")
    )
