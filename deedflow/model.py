"""The data model: table schemas, foreign key relationships and enumerated column values."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NEW, SOLD, CANCELED = STATES = ("new", "sold", "canceled")

# A null status means that the offer is still pending.
ACCEPTED, REFUSED, EXPIRED = STATUSES = ("accepted", "refused", "expired")

POSTED = "posted"
CUSTOMER_INVOICE = "out_invoice"
CUSTOMER_MOVES = (CUSTOMER_INVOICE, "out_refund")

# Model names that commands and the access policy use for the three editable tables.
PROPERTY = "property"
OFFER = "offer"
PROPERTY_TYPE = "property_type"
TABLE_BY_MODEL = {
    PROPERTY: "listings",
    OFFER: "offers",
    PROPERTY_TYPE: "property_types",
}

MANAGER = "manager"

_ID = LongType()
_INT = IntegerType()
_MONEY = DoubleType()
_TEXT, _FLAG = StringType(), BooleanType()
_DAY, _UTC = DateType(), TimestampNTZType()


def _build_schema(columns: dict[str, DataType], *required: str) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


_LISTING_FIELDS = {
    "id": _ID,
    "name": _TEXT,
    "expected_price": _MONEY,
    "selling_price": _MONEY,
    "state": _TEXT,
    "property_type_id": _ID,
    "bedrooms": _INT,
    "garden": _FLAG,
    "invoice_id": _ID,
    "create_date": _UTC,
    "write_date": _UTC,
}
_OFFER_FIELDS = {
    "id": _ID,
    "property_id": _ID,
    "partner_id": _ID,
    "price": _MONEY,
    "status": _TEXT,
    "validity": _INT,
    "deadline": _DAY,
    "create_date": _UTC,
    "write_date": _UTC,
}
_INVOICE_FIELDS = {
    "id": _ID,
    "partner_id": _ID,
    "move_type": _TEXT,
    "state": _TEXT,
    "invoice_date": _DAY,
    "date": _DAY,
    "amount_total_signed": _MONEY,
    "amount_total": _MONEY,
}
_INVOICE_LINE_FIELDS = {
    "id": _ID,
    "move_id": _ID,
    "offer_id": _ID,
    "name": _TEXT,
    "quantity": DoubleType(),
    "price_unit": _MONEY,
}
_COMMAND_FIELDS = {
    "cmd_id": _ID,
    "request_id": _ID,
    "issued_at": _UTC,
    "user_id": _ID,
    "model": _TEXT,
    "verb": _TEXT,
}
_COMMAND_VALUE_FIELDS = {
    "property_id": _ID,
    "offer_id": _ID,
    "property_type_id": _ID,
    "set_cols": ArrayType(_TEXT),
    "name": _TEXT,
    "expected_price": _MONEY,
    "selling_price": _MONEY,
    "state": _TEXT,
    "bedrooms": _INT,
    "garden": _FLAG,
    "partner_id": _ID,
    "price": _MONEY,
    "status": _TEXT,
    "validity": _INT,
    "deadline": _DAY,
}
_CHANGE_FIELDS = {"change_id": _ID, "op": _TEXT, "changed_at": _UTC}
_GRANTEE_FIELDS = {"model": _TEXT, "group_name": _TEXT}
_PERMISSION_FIELDS = {
    "perm_read": _FLAG,
    "perm_write": _FLAG,
    "perm_create": _FLAG,
    "perm_unlink": _FLAG,
}

SCHEMAS = {
    "listings": _build_schema(_LISTING_FIELDS, "id", "name", "expected_price", "state"),
    "offers": _build_schema(_OFFER_FIELDS, "id", "property_id", "partner_id", "price"),
    "property_types": _build_schema({"id": _ID, "name": _TEXT}, "id", "name"),
    "partners": _build_schema({"id": _ID, "name": _TEXT}, "id"),
    "invoices": _build_schema(_INVOICE_FIELDS, "id"),
    "invoice_lines": _build_schema(_INVOICE_LINE_FIELDS, "id", "move_id"),
    "user_groups": _build_schema(
        {"user_id": _ID, "partner_id": _ID, "group_name": _TEXT},
        "user_id",
        "partner_id",
        "group_name",
    ),
    "group_implied": _build_schema(
        {"group_name": _TEXT, "implied_group": _TEXT}, "group_name", "implied_group"
    ),
    "access_rights": _build_schema(
        _GRANTEE_FIELDS | _PERMISSION_FIELDS, *_GRANTEE_FIELDS
    ),
    "record_rules": _build_schema(
        _GRANTEE_FIELDS | {"predicate": _TEXT} | _PERMISSION_FIELDS, *_GRANTEE_FIELDS
    ),
    "commands": _build_schema(
        _COMMAND_FIELDS | _COMMAND_VALUE_FIELDS, *_COMMAND_FIELDS
    ),
    "applied_commands": _build_schema(_COMMAND_FIELDS, *_COMMAND_FIELDS),
    "rejected_commands": _build_schema(
        _COMMAND_FIELDS | {"reason": _TEXT, "message": _TEXT},
        *_COMMAND_FIELDS,
        "reason"
    ),
    "listing_changes": _build_schema(
        _CHANGE_FIELDS | _LISTING_FIELDS, *_CHANGE_FIELDS, "id"
    ),
    "offer_changes": _build_schema(
        _CHANGE_FIELDS | _OFFER_FIELDS, *_CHANGE_FIELDS, "id"
    ),
    "merged_listing_changes": _build_schema(
        _CHANGE_FIELDS | {"id": _ID}, *_CHANGE_FIELDS, "id"
    ),
    "merged_offer_changes": _build_schema(
        _CHANGE_FIELDS | {"id": _ID}, *_CHANGE_FIELDS, "id"
    ),
}

ENTITY_TABLES = ("listings", "offers", "property_types", "partners", "invoices")

# Tables populated by upstream systems. Jobs only read them.
INBOUND_TABLES = ("commands", "listing_changes", "offer_changes")

CHANGE_LOGS = {"listings": "listing_changes", "offers": "offer_changes"}

# Maps each list sort order to the table that stores its pagination markers.
PAGE_MARK_TABLES = {
    "listings": "listing_page_marks",
    "offers": "offer_page_marks",
    "report": "report_page_marks",
}

# Maps each index table to its source table. Indexes only speed up reads and become stale when the source changes.
INDEXES = {
    "listing_page_marks": "listings",
    "offer_page_marks": "offers",
    "report_page_marks": "listings",
    "name_trigrams": "listings",
    "name_trigram_counts": "listings",
}

LISTING_COLUMNS = tuple(_LISTING_FIELDS)
OFFER_COLUMNS = tuple(_OFFER_FIELDS)
INVOICE_COLUMNS = tuple(_INVOICE_FIELDS)
COMMAND_COLUMNS = tuple(_COMMAND_FIELDS)
CHANGE_COLUMNS = tuple(_CHANGE_FIELDS)
PERMISSIONS = tuple(_PERMISSION_FIELDS)

# For each table that jobs insert into, its primary key and the foreign keys that reference it, as (table, column).
ID_COLUMNS = {
    "listings": (
        ("listings", "id"),
        ("offers", "property_id"),
        ("commands", "property_id"),
    ),
    "offers": (
        ("offers", "id"),
        ("invoice_lines", "offer_id"),
        ("commands", "offer_id"),
    ),
    "property_types": (
        ("property_types", "id"),
        ("listings", "property_type_id"),
        ("commands", "property_type_id"),
    ),
    "invoices": (("invoices", "id"), ("listings", "invoice_id")),
}
