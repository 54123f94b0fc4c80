"""Approximate percentiles from KLL sketches (Karnin, Lang and Liberty, FOCS 2016)."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    count,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

# A sketch of this size takes about 100 KB. It is exact up to this many values; beyond that, the rank error
# is below 0.1% with 99% confidence.
_SKETCH_SIZE = 4096


def approximate_percentiles(column: str, probabilities: Iterable[float]) -> Column:
    """Aggregate a column into an array with one observed value per quantile, or null if it has no values."""
    sketch = kll_sketch_agg_double(column, _SKETCH_SIZE)
    return when(
        count(column) > 0,
        kll_sketch_get_quantile_double(sketch, lit(list(probabilities))),
    )
