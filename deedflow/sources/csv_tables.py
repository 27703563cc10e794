"""Write tables as CSV files with headers, and read them against a declared schema without dropping malformed
records."""

import csv
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from deedflow.functions.rules import first_failure_reason
from deedflow.sources import csv_format
from deedflow.sources.csv_records import read_records
from deedflow.tables import union_all

BAD_QUOTING = "bad_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"


class InvalidHeaderError(ValueError):
    """Raised when a CSV header doesn't contain every declared column exactly once."""


def write_csv(df: DataFrame, path: str, fields: Sequence[Column] | None = None) -> None:
    """Write a new directory of CSV files, each with a header. ``fields`` overrides the default column encodings."""
    header = ",".join(df.columns)
    record = concat_ws(",", *(fields or map(csv_format.encode, df.schema)))
    is_first_in_file = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    lines = df.select(
        concat(when(is_first_in_file, f"{header}\n").otherwise(""), record)
    )
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(lit(header))
    lines.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory into one row per record, with the declared columns and a ``reason`` (null if valid).

    A malformed record has ``file`` and ``text`` instead of values, plus its ``id`` if parseable. Columns are resolved
    by name from each file's header, and undeclared columns are ignored. Repeated header lines are skipped.
    """
    records = read_records(spark, path)
    if not records.headers:
        raise InvalidHeaderError(f"{path} has no header")
    parsed_dfs = []
    for header, files in records.headers.items():
        header_columns = next(csv.reader([header]), [])
        if invalid_columns := [
            column for column in schema.names if header_columns.count(column) != 1
        ]:
            raise InvalidHeaderError(
                f"the header of {files[0]} lacks or repeats {', '.join(invalid_columns)}"
            )
        raw_df = (
            records.rows
            if len(records.headers) == 1
            else records.rows.where(col("file").isin(files))
        )
        parsed_dfs.append(
            _parse_records(raw_df.where(col("text") != header), header_columns, schema)
        )
    return union_all(*parsed_dfs)


def _parse_records(
    records: DataFrame, header_columns: list[str], schema: StructType
) -> DataFrame:
    text = col("text")
    raw_values = col("texts")
    parsed_values = col("values")
    unquoted = (
        csv_format.unquote(get("fields", header_columns.index(name))).alias(name)
        for name in schema.names
    )
    decoded = (
        csv_format.decode(raw_values[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    cast_failures = (
        raw_values[name].isNotNull() & parsed_values[name].isNull()
        for name in schema.names
    )
    reason = first_failure_reason(
        (~col("whole") | ~csv_format.is_well_quoted(text), BAD_QUOTING),
        (size("fields") != len(header_columns), WRONG_FIELD_COUNT),
        (reduce(or_, cast_failures, ~is_valid_utf8(text)), BAD_VALUE),
    )
    validated_df = (
        records.withColumn("fields", csv_format.split_fields(text))
        .withColumn("texts", struct(*unquoted))
        .withColumn("values", struct(*decoded))
        .withColumn("reason", reason)
    )
    is_valid = col("reason").isNull()
    return validated_df.select(
        *(
            when(is_valid | lit(name == "id"), parsed_values[name]).alias(name)
            for name in schema.names
        ),
        "reason",
        *(when(~is_valid, col(name)).alias(name) for name in ("file", "text")),
    )
