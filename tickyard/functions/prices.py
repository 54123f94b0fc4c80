"""Price arithmetic and alert band classification."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, try_divide, when

HIGH_PRICE = "HIGH_PRICE"
LOW_PRICE = "LOW_PRICE"


def is_finite(price: Column) -> Column:
    # Spark orders NaN above infinity, so the second comparison excludes it too.
    return (price > -math.inf) & (price < math.inf)


def finite_or_null(price: Column) -> Column:
    """Replace NaN and infinite prices with null."""
    return when(is_finite(price), price)


def is_tradable(price: Column) -> Column:
    """Check whether the price is finite and positive, using comparisons that support Parquet predicate pushdown."""
    return (price > 0) & (price < math.inf)


def percent_change(price: Column, base: Column) -> Column:
    """Return the percent change from base to price, or null if base is 0."""
    return try_divide(price - base, base) * 100


def rounded_percent_change(price: Column, base: Column) -> Column:
    """Return the percent change rounded to two decimals, with ties rounded away from zero.

    Rounding to six decimals first removes floating-point error, so 1.004999999 (representing 1.005) gives 1.01.
    """
    return F.round(F.round(percent_change(price, base), 6), 2)


def band_state(price: Column, high_limit: Column, low_limit: Column) -> Column:
    """Classify a finite price as HIGH, LOW or NORMAL. Comparisons are strict; null or NaN limits are ignored."""
    return (
        when(price > high_limit, "HIGH")
        .when((price < low_limit) & ~isnan(low_limit), "LOW")
        .otherwise("NORMAL")
    )
