"""Current values and revision history of the provider's daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, regexp_substr, row_number, struct

from tickyard.feeds.series import BAR_FIELDS, extract_daily_bars
from tickyard.functions.times import HOUR, to_epoch
from tickyard.operators.ordering import filter_with_lag
from tickyard.schemas import PRICE_COLUMNS
from tickyard.sources.layout import TableLayout
from tickyard.sources.versioned_table import VersionedTable

_BAR_KEY = ["symbol", "bar_date"]
_FETCH_ORDER = ["fetched_at", "response_id"]
_KEY_SCHEMA = dict.fromkeys(_BAR_KEY, "string")
_VALUE_SCHEMA = {**PRICE_COLUMNS, "volume": "bigint"}

CURRENT_BARS_LAYOUT = TableLayout(
    {
        **_KEY_SCHEMA,
        **_VALUE_SCHEMA,
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "bar_month": "string",
    },
    partition_by=["bar_month"],
    sort_by=_BAR_KEY,
)
BAR_VERSIONS_LAYOUT = TableLayout(
    {
        **_KEY_SCHEMA,
        "version": "bigint",
        **_VALUE_SCHEMA,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "bar_month": "string",
    },
    partition_by=["bar_month"],
    sort_by=[*_BAR_KEY, "version"],
)


def _extract_bar_month() -> Column:
    """Extract the yyyy-MM prefix of bar_date, which is the provider's raw key and may not be a valid date."""
    return regexp_substr("bar_date", lit(r"\A\d{4}-\d\d"))


def _get_latest_bars(bars: DataFrame) -> DataFrame:
    latest_bars = bars.groupBy(*_BAR_KEY).agg(
        F.max(struct(*_FETCH_ORDER, *BAR_FIELDS)).alias("bar")
    )
    return latest_bars.select(
        *_BAR_KEY, "bar.*", _extract_bar_month().alias("bar_month")
    )


def upsert_daily_bars(responses: DataFrame, path: str) -> VersionedTable:
    """Upsert daily bars, keeping the most recently fetched values regardless of arrival order."""
    table = VersionedTable(responses.sparkSession, path, CURRENT_BARS_LAYOUT)
    table.upsert(_get_latest_bars(extract_daily_bars(responses)), _get_latest_bars)
    return table


def build_bar_versions(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of identical fetches of a bar, with its validity interval.

    Unchanged snapshots are dropped within hourly buckets first, so only the revisions of a frequently fetched bar
    are shuffled to a single task.
    """
    snapshots = extract_daily_bars(responses).select(
        *_BAR_KEY, *_FETCH_ORDER, struct(*BAR_FIELDS).alias("bar")
    )
    has_changed = ~col("bar").eqNullSafe(col("previous"))
    changes = filter_with_lag(
        snapshots,
        _BAR_KEY,
        _FETCH_ORDER,
        to_epoch(col("fetched_at"), HOUR),
        "bar",
        has_changed,
    )
    window = Window.partitionBy(*_BAR_KEY).orderBy(*_FETCH_ORDER)
    return changes.select(
        *_BAR_KEY,
        row_number().over(window).cast("bigint").alias("version"),
        "bar.*",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
    )


def write_bar_versions(responses: DataFrame, path: str) -> VersionedTable:
    """Rebuild the version history table from the given responses."""
    table = VersionedTable(responses.sparkSession, path, BAR_VERSIONS_LAYOUT)
    table.rebuild(
        build_bar_versions(responses).withColumn("bar_month", _extract_bar_month())
    )
    return table
