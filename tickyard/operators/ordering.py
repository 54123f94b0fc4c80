"""Skew-resistant window operations for keys with any number of rows.

A window partitioned by symbol processes all of a symbol's rows in one task. These operators instead split
the ordered rows into evenly sized slices, process each slice independently, and exchange only a row or two
between adjacent slices. All sort orders are ascending with nulls first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize

SLICE_COLUMN = "_slice"
NEIGHBOURHOOD_BLOCK_ROWS = 4096


def with_range_slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add SLICE_COLUMN, a partition ID that is non-decreasing in that order.

    Ties are broken by input partition ID, so heavily duplicated rows are also spread out. Range boundaries
    are sampled and vary between evaluations, so materialize the result before reusing it.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .withColumn(SLICE_COLUMN, spark_partition_id())
        .drop("_origin")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_by``. Equivalent to ``row_number``."""
    sorted_df = with_range_slice(df, [*keys, *order_by]).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    stats_df = indexed_df.groupBy(*keys, SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    )
    offsets_df = stats_df.select(
        *keys, SLICE_COLUMN, (cumulative_count - col("_last")).alias("_shift")
    )
    return join_lookup(indexed_df, offsets_df, [*keys, SLICE_COLUMN]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_neighbourhood(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    reach: int,
    block_rows: int = NEIGHBOURHOOD_BLOCK_ROWS,
) -> DataFrame:
    """Add ``neighbourhood``, an array of the values from ``reach`` rows before each row to ``reach`` rows after it.

    Positions before a key's first row or after its last are null. Rows are processed in fixed-size blocks, and
    rows near a block boundary are replicated to the adjacent block.
    """

    def get_block_id(offset: int) -> Column:
        return floor((col("_position") + offset) / block_rows)

    replicated_df = with_row_number(df, keys, order_by, "_position").withColumn(
        "_block", explode(sequence(get_block_id(-reach), get_block_id(reach)))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")
    values = array(
        *(
            lead(value_col, offset).over(block_window)
            for offset in range(-reach, reach + 1)
        )
    )
    return (
        replicated_df.withColumn("neighbourhood", values)
        .filter(col("_block") == get_block_id(0))
        .drop("_position", "_block")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` with the last preceding non-null value for the same key."""
    sliced_df = materialize(with_range_slice(df, [*keys, *order_by]))
    non_null_sort_key = when(col(value_col).isNotNull(), struct(*order_by))
    last_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        max_by(value_col, non_null_sort_key).alias("_last")
    )
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = last_df.select(
        *keys,
        SLICE_COLUMN,
        last("_last", ignorenulls=True).over(prior_slices).alias("_carried")
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = sliced_df.withColumn(
        value_col, last(value_col, ignorenulls=True).over(slice_window)
    )
    return (
        join_lookup(filled_df, carry_df, [*keys, SLICE_COLUMN])
        .withColumn(value_col, coalesce(value_col, "_carried"))
        .select(*df.columns)
    )


def filter_with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    keep: Column,
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` within each key, and filter by the ``keep`` predicate.

    ``bucket`` splits each key into ranges of bounded size; it must be non-null and non-decreasing in sort order.
    One window computes the lag for all but the first row of each bucket. A second window, over only the first
    and last rows of the buckets, computes the lag across bucket boundaries.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    is_boundary = col("_opens") | col("_closes")
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col("_bucket"))
    ).orderBy("_bucket", "_closes")
    return (
        df.withColumn("_bucket", bucket)
        .withColumns(
            {
                "previous": lag(value_col).over(bucket_window),
                "_opens": lag("_bucket").over(bucket_window).isNull(),
                "_closes": lead("_bucket").over(bucket_window).isNull(),
            }
        )
        .filter(is_boundary | keep)
        .withColumn(
            "previous",
            when(col("_opens"), lag(value_col).over(boundary_window)).otherwise(
                col("previous")
            ),
        )
        .filter(keep)
        .drop("_bucket", "_opens", "_closes")
    )
