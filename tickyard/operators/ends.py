"""Find the first and last row of each group without a full sort.

``max(struct(time, ...))`` finds a group's last row, but aggregating structs forces a sort-based aggregate
over every task's rows. On large inputs it is several times faster to find the latest timestamp with a hash
aggregate, then sort only the few rows with that timestamp.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct

from tickyard import settings
from tickyard.operators.lookup import estimate_plan_bytes, prefilter_by_hash
from tickyard.session import materialize


def aggregate_first_last(
    df: DataFrame,
    keys: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Return one row per group with ``first`` and ``last`` structs and the aggregates in ``measures``.

    The ``first`` struct holds the ``first`` columns of the row that sorts lowest by them; ``last`` does the same
    for the highest. If both are given, they must share the same leading column, which must not be null.
    Set ``small_groups`` to skip the prefilter pass when it would remove too few rows to justify its cost.
    """
    specs = {
        name: (agg_fn, cols)
        for name, agg_fn, cols in (("first", F.min, first), ("last", F.max, last))
        if cols
    }
    measures, leading_col = measures or {}, (first or last)[0]
    df = df.withColumns({name: struct(*cols) for name, (_, cols) in specs.items()})
    if not small_groups and estimate_plan_bytes(df) >= settings.TWO_PASS_BYTES.of(df):
        bounds = array(*(agg_fn(leading_col) for agg_fn, _ in specs.values()))
        groups_df = materialize(_aggregate(df, keys, {"_leads": bounds, **measures}))
        bounds_df = groups_df.withColumn(leading_col, explode("_leads"))
        df = prefilter_by_hash(
            df, bounds_df, [*keys, leading_col], groups_df.count() * len(specs)
        ).select(*keys, *specs)
        if measures:
            df = df.unionByName(groups_df, allowMissingColumns=True)
            measures = {name: F.max(name) for name in measures}
    return _aggregate(
        df,
        keys,
        {**{name: agg_fn(name) for name, (agg_fn, _) in specs.items()}, **measures},
    )


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
