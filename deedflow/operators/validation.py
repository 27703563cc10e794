"""Extract validation: table-level checks that fail the load, and row-level checks that quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from deedflow import reasons
from deedflow.functions.rules import Check, is_below_price_floor, first_failure_reason
from deedflow.model import ENTITY_TABLES, SCHEMAS, STATES, STATUSES
from deedflow.scaling.joins import select_with_foreign_key, salted_lookup
from deedflow.sources.scratch import materialize
from deedflow.tables import Tables, union_all


class InvalidExtractError(ValueError):
    """Raised when an extract has an error that can't be handled by quarantining individual rows."""


def check_columns(table: str, actual_schema: StructType) -> None:
    """Fail on a missing or mistyped column. Reading with a declared schema would mask missing columns as nulls."""
    types = {field.name: field.dataType.simpleString() for field in actual_schema}
    errors = [
        f"{table}.{field.name} should be {field.dataType.simpleString()} but is {types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise InvalidExtractError("; ".join(errors))


def check_required_and_unique(tables: Tables) -> None:
    """Fail if an entity table has a null in a required column or a duplicate id. One query checks all five tables."""

    def find_violations(table: str) -> DataFrame:
        required = [field.name for field in SCHEMAS[table] if not field.nullable]
        counts_by_id = (
            tables[table]
            .groupBy("id")
            .agg(
                count("*").alias("rows"),
                *(count(c).alias(f"{c}_set") for c in required),
            )
        )
        checks = [
            when(col(f"{c}_set") < col("rows"), f"{table}.{c} is null")
            for c in required
        ]
        checks.append(when(col("id_set") > 1, f"{table}.id is repeated"))
        return counts_by_id.select("id", coalesce(*checks).alias("fault")).where(
            col("fault").isNotNull()
        )

    summary = (
        union_all(*map(find_violations, ENTITY_TABLES))
        .groupBy("fault")
        .agg(count("*"), F.min("id"))
        .collect()
    )
    if summary:
        raise InvalidExtractError(
            "; ".join(
                sorted(
                    f"{error} ({id_count} ids, such as {min_id})"
                    for error, id_count, min_id in summary
                )
            )
        )


def validate_listings(tables: Tables) -> DataFrame:
    """Return every listing with its rejection ``reason``, which is null for valid rows."""
    dangling = _find_dangling_references(
        tables.listings,
        property_type_id=tables.property_types,
        invoice_id=tables.invoices,
    )
    reason = first_failure_reason(
        (~col("state").isin(*STATES), reasons.INVALID_VALUE),
        _foreign_key_check("property_type_id"),
        _foreign_key_check("invoice_id"),
        (
            is_below_price_floor(col("selling_price"), col("expected_price")),
            reasons.BELOW_PRICE_FLOOR,
        ),
    )
    checked = _with_reference_faults(
        tables.listings, dangling, "property_type_id", "invoice_id"
    )
    return checked.select(*tables.listings.columns, reason.alias("reason"))


def validate_offers(tables: Tables, rejected_listings: DataFrame) -> DataFrame:
    """Return every offer with its rejection ``reason``, which is null for valid rows."""
    dangling = _find_dangling_references(
        tables.offers, property_id=tables.listings, partner_id=tables.partners
    )
    rejected_parents = select_with_foreign_key(
        rejected_listings, "property_id", lit(reasons.PARENT_REJECTED).alias("fault")
    )
    reason = first_failure_reason(
        (~col("status").isin(*STATUSES), reasons.INVALID_VALUE),
        _foreign_key_check("property_id"),
        _foreign_key_check("partner_id"),
        (col("property_id_fault").isNotNull(), reasons.PARENT_REJECTED),
    )
    checked = _with_reference_faults(
        tables.offers,
        union_all(dangling, rejected_parents),
        "property_id",
        "partner_id",
    )
    return checked.select(*tables.offers.columns, reason.alias("reason"))


def _find_dangling_references(df: DataFrame, **targets: DataFrame) -> DataFrame:
    """Return the distinct foreign key values with no match in their target table, each under its original column name.

    All foreign keys are checked in one scan. Rows are then joined only to the unmatched values, which avoids shuffling
    full rows as long as those values are few.
    """
    foreign_keys = df.unpivot([], list(targets), "link", "id").dropna().distinct()
    target_ids = union_all(
        *(table.select(lit(key).alias("link"), "id") for key, table in targets.items())
    )
    key_columns = (when(col("link") == key, col("id")).alias(key) for key in targets)
    dangling = materialize(
        foreign_keys.join(target_ids, ["link", "id"], "left_anti").select(*key_columns)
    )
    return dangling.withColumn("fault", lit(reasons.UNKNOWN_REFERENCE))


def _with_reference_faults(
    df: DataFrame, violations: DataFrame, *foreign_keys: str
) -> DataFrame:
    """Add ``<key>_fault`` for each foreign key: the reason its reference is invalid, or null if there is none."""
    checked = df
    for key in foreign_keys:
        checked = salted_lookup(
            checked,
            violations.select(key, col("fault").alias(f"{key}_fault")),
            key,
            source=df,
        )
    return checked


def _foreign_key_check(key: str) -> Check:
    return col(f"{key}_fault") == reasons.UNKNOWN_REFERENCE, reasons.UNKNOWN_REFERENCE
