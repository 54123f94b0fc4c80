"""Exponential smoothing using window functions instead of a loop over each series."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, last, lit, pmod, when

# Total decay across one block: far below double precision, but well within the range of a double.
_BLOCK_DECAY = 1e-100


def with_exponential_average(
    df: DataFrame,
    keys: Sequence[str],
    step: Column,
    value: Column,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add an exponential moving average per key: ``s[0] = value[0]``, ``s[n] = alpha * value[n] + (1 - alpha) * s[n - 1]``.

    ``step`` is the index n and must have no gaps. Rows before step 0 must have a null value and produce null.

    The recurrence is a running sum of values scaled by ``(1 - alpha) ** -n``. To keep that factor from
    overflowing, the sum restarts in each block and carries over the final value of the previous block.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie strictly between 0 and 1.")
    decay = 1 - alpha
    block_size = math.ceil(math.log(_BLOCK_DECAY, decay))
    block_offset = pmod("_step", lit(block_size))
    decay_to_end = F.pow(lit(decay), block_size - 1 - block_offset)
    weight = when(col("_step") == 0, 1.0).otherwise(alpha)
    block_window = Window.partitionBy(*keys, floor(col("_step") / block_size)).orderBy(
        "_step"
    )
    prior_rows = (
        Window.partitionBy(*keys)
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = last(
        when(block_offset == block_size - 1, col("_own")), ignorenulls=True
    ).over(prior_rows)
    return (
        df.withColumn("_step", step)
        .withColumn(
            "_own",
            F.sum(weight * value * decay_to_end).over(block_window) / decay_to_end,
        )
        .withColumn(
            output_col,
            col("_own")
            + coalesce(carry, lit(0.0)) * F.pow(lit(decay), block_offset + 1),
        )
        .drop("_step", "_own")
    )
