"""Parse text once per row and read JSON objects whose fields may not match the schema."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    stack,
    try_parse_json,
    try_variant_get,
    when,
)

from tickyard.functions.prices import finite_or_null
from tickyard.schemas import Schema, to_ddl

# The JSON reader populates this field if any value doesn't match its declared type.
_CORRUPT_RECORD_COLUMN = "misfit"
_READER_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Field name for the document's wrapper and trailing sentinel. It is random so that input can't spoof it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
# Variant parsing rejects duplicate keys by default. With this setting it keeps the last value, like from_json.
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Matches numbers, booleans, arrays and objects that the JSON reader has coerced to strings.
_JSON_VALUE_PATTERN = r'\A(?:[-.\dE]+\z|true\z|false\z|["\[{])'
# Doubles represent every integer below this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown on them so that later filters don't recompute them.

    Pushdown normally inlines a column's full expression at every reference in a filter. Filters on the
    output of a single-row ``stack`` can't be pushed below it, while filters on the other columns still
    reach the scan.
    """
    other_cols = (name for name in df.columns if name not in columns)
    return df.withColumns(dict(columns)).select(
        *other_cols, stack(lit(1), *columns).alias(*columns)
    )


@dataclass(frozen=True, eq=False)
class JsonObject:
    """Typed accessors for a string expected to hold one JSON object. Invalid fields are null and don't affect others.

    ``schema`` declares numeric fields as ``double`` and text or mixed-type fields as ``string``. ``parse``
    reads each document once with this schema. When a value is ambiguous, such as ``12`` versus ``"12"`` in a
    string field, the accessors fall back to a second, slower parse of that document.
    """

    document: Column
    schema: Schema

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse each document and add the internal columns that the accessors require.

        ``from_json`` ignores content after the first value and returns partial results for truncated input. The
        document is therefore wrapped in an array with a trailing sentinel, which is the second element only if the
        document is exactly one complete value. ``from_json`` also reports some syntax errors as type mismatches, so
        a strict parse distinguishes the two. For that parse, this method sets the session to allow duplicate keys.
        """
        df.sparkSession.conf.set(_DUPLICATE_KEYS_CONF, True)
        wrapped_json = concat(
            lit(f'{{"{_SENTINEL}":['), self.document, lit(f',{{"{_SENTINEL}":true}}]}}')
        )
        wrapper_schema = f"{_SENTINEL} array<struct<{to_ddl(self.schema)}, {_SENTINEL} boolean>>, {_CORRUPT_RECORD_COLUMN} string"
        items = col("_frame")[_SENTINEL]
        is_corrupt = col("_frame")[_CORRUPT_RECORD_COLUMN].isNotNull()
        is_single_value = get(items, 1)[_SENTINEL]
        fields = when(
            is_single_value & (~is_corrupt | try_parse_json(self.document).isNotNull()),
            items[0],
        )
        parsed_df = df.withColumn(
            "_frame", from_json(wrapped_json, wrapper_schema, _READER_OPTIONS)
        )
        return with_columns_no_pushdown(
            parsed_df, {"_json": fields, "_has_misfit": is_corrupt}
        ).drop("_frame")

    def is_object(self) -> Column:
        """Return whether the document is a single, complete JSON object. If not, all its fields are null."""
        return col("_json").isNotNull()

    def __getitem__(self, name: str) -> Column:
        """Return a field as its declared type."""
        return col("_json")[name]

    def variant(self, name: str) -> Column:
        """Return a field as a variant, preserving its JSON type. This reparses the document."""
        return try_variant_get(try_parse_json(self.document), f"$['{name}']", "variant")

    def text(self, name: str) -> Column:
        """Return a ``string`` field if it is a JSON string, otherwise null."""
        is_string = ~self[name].rlike(_JSON_VALUE_PATTERN) | (
            schema_of_variant(self.variant(name)) == "STRING"
        )
        return when(self[name].isNotNull() & is_string, self[name])

    def as_written(self, name: str) -> Column:
        """Return a field of any JSON type as text, avoiding scientific notation for large numbers in ``string`` fields."""
        variant_text = self.variant(name).try_cast("string")
        if self.schema[name] == "string":
            return when(self[name].contains("E"), variant_text).otherwise(self[name])
        return coalesce(
            self[name].cast("string"), when(col("_has_misfit"), variant_text)
        )

    def number(self, name: str) -> Column:
        """Return a ``double`` field if it is a finite JSON number, otherwise null."""
        return finite_or_null(self[name])

    def whole_number(self, name: str) -> Column:
        """Return a ``double`` field as a bigint if it is integral (12, 12.0 or 1.2e1) and fits in 64 bits."""
        value = self[name]
        exact_int = when(F.abs(value) < _MAX_EXACT_DOUBLE_INT, value.cast("bigint"))
        return when(
            value % 1 == 0, exact_int.otherwise(self.variant(name).try_cast("bigint"))
        )
