"""Cast raw string values to warehouse types and flag rows that fail validation.

Nulls are always valid. Non-null values must parse as the column's type or fit within its length limit.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, length, lit, struct, when

from tickyard.functions.text_forms import PARSERS_BY_TYPE
from tickyard.operators.parsing import with_columns_no_pushdown
from tickyard.schemas import RAW_LINEAGE_COLUMNS, Feed

# Maximum length, in characters, of the warehouse's string columns.
LENGTH_LIMITS = {
    "symbol": 10,
    "alert_type": 20,
    "data_type": 20,
    "data_source": 50,
    "kafka_topic": 50,
}
_ERROR_REASON_BY_TYPE = {
    "string": "too_long",
    "double": "bad_number",
    "bigint": "bad_integer",
    "date": "bad_date",
    "timestamp_ntz": "bad_timestamp",
}
VALIDATION_ERRORS_TYPE = (
    "array<struct<column_name string, reason string, raw_value string>>"
)


def _get_columns_to_cast(feed: Feed) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in feed.typed_schema.items()
        if dtype != feed.raw_schema[name]
    }


def _build_error_conditions(feed: Feed) -> dict[str, Column]:
    conditions = {
        name: length(name) > limit
        for name, limit in LENGTH_LIMITS.items()
        if name in feed.typed_schema
    }
    conditions |= {
        name: col(f"typed_{name}").isNull() for name in _get_columns_to_cast(feed)
    }
    return {
        name: col(name).isNotNull() & is_invalid
        for name, is_invalid in conditions.items()
    }


def validate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``is_good`` validity flag and a ``typed_<column>`` column for each parsed column."""
    typed_columns = {
        f"typed_{name}": PARSERS_BY_TYPE[dtype](col(name))
        for name, dtype in _get_columns_to_cast(feed).items()
    }
    return with_columns_no_pushdown(raw_df, typed_columns).withColumn(
        "is_good", ~reduce(or_, _build_error_conditions(feed).values())
    )


def convert_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast all rows to warehouse types, preserving lineage. Invalid rows keep their raw values in ``rejected``."""
    errors = (
        when(
            is_invalid,
            struct(
                lit(name).alias("column_name"),
                lit(_ERROR_REASON_BY_TYPE[feed.typed_schema[name]]).alias("reason"),
                col(name).alias("raw_value"),
            ),
        )
        for name, is_invalid in _build_error_conditions(feed).items()
    )
    rejected = when(
        ~col("is_good"), struct(*feed.raw_schema, array(*errors).alias("faults"))
    )
    cast_columns = _get_columns_to_cast(feed)
    columns = (
        col(f"typed_{name}").alias(name) if name in cast_columns else name
        for name in feed.typed_schema
    )
    return validate_rows(raw_df, feed).select(
        *RAW_LINEAGE_COLUMNS, *columns, "is_good", rejected.alias("rejected")
    )


def get_valid_rows(converted_df: DataFrame) -> DataFrame:
    """Return the converted rows that passed validation."""
    return converted_df.filter("is_good").drop("is_good", "rejected")


def get_rejected_rows(converted_df: DataFrame) -> DataFrame:
    """Return the invalid rows in raw form, with their validation errors in ``faults``."""
    return (
        converted_df.filter("NOT is_good")
        .select("rejected.*")
        .withColumn("faults", array_compact("faults"))
    )
