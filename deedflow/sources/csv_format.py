"""Column expressions for encoding and parsing the CSV dialect of the application's database exports.

Fields are comma-delimited, and an empty field is null. Strings that are empty or contain a comma, double quote or line
break are double-quoted, with embedded quotes doubled; backslash is not an escape character. Booleans are ``t`` and
``f``, and timestamps have variable-length fractional seconds.

Spark's CSV source is unsuitable here: in multiline mode it reads each file in a single task, and it preserves neither
the raw text of every malformed record nor carriage returns inside quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_VALID_FIELD = rf'(?:{_OPEN_QUOTE}"|[^",]*+)'

# Only a leading quote opens a quoted field, so a stray quote corrupts only its own record.
_ANY_FIELD = rf'(?:{_OPEN_QUOTE}"|(?!"))[^,]*+'

_INTEGER = r"[+-]?\d++"
_DATE = r"\d{4}-\d\d-\d\d"

# Accepted format for each type. Spark's casts alone would also accept values such as "1d", "2024" and " 7 ".
_TYPE_PATTERNS = {
    LongType(): _INTEGER,
    IntegerType(): _INTEGER,
    DoubleType(): r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity",
    BooleanType(): "t|f|true|false",
    DateType(): _DATE,
    TimestampNTZType(): rf"{_DATE} \d\d:\d\d:\d\d(?:\.\d{{1,6}})?",
}


def encode(field: StructField) -> Column:
    """Serialize the column described by ``field`` as a CSV field."""
    value = col(field.name)
    if field.dataType == StringType():
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        value = when((value == "") | value.rlike('[",\r\n]'), quoted).otherwise(value)
    if field.dataType == BooleanType():
        value = substring(value.cast("string"), 1, 1)
    return coalesce(value.cast("string"), lit(""))


def ends_within_quotes(line: Column, starts_within: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_within else line
    return when(
        line.contains('"'), text.rlike(rf"\A(?:{_ANY_FIELD},)*+{_OPEN_QUOTE}\z")
    ).otherwise(starts_within)


def is_well_quoted(record: Column) -> Column:
    return ~record.contains('"') | record.rlike(
        rf"\A(?:{_VALID_FIELD},)*+{_VALID_FIELD}\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, stopping before any field with an unterminated quote."""
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_ANY_FIELD}),"), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def decode(text: Column, data_type: DataType) -> Column:
    """Parse an unquoted field as ``data_type``, returning null if it is invalid for that type."""
    if data_type == StringType():
        return text
    value = when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
    if data_type == DoubleType():
        return when((F.abs(value) != float("inf")) | text.endswith("Infinity"), value)
    return value
