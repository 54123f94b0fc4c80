"""Pairwise Pearson correlation using block matrix multiplication.

A self-join on time would shuffle one row per symbol pair and hour. Instead, symbols are partitioned into
blocks and time into chunks. Each tile (two blocks over one chunk) is multiplied in a single task, which
outputs only the partial sums for each pair.
"""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    dense_rank,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
)

from tickyard.functions.times import period_start
from tickyard.schemas import to_ddl
from tickyard.session import materialize

BLOCK_SYMBOLS = 256
CHUNK_DURATION = timedelta(hours=2048)

# Statistics over each pair's shared hours: the count, and sums of returns, ranks, their squares and return products.
_SUMS_SCHEMA = {
    "n": "bigint",
    **dict.fromkeys(["a", "b", "aa", "bb", "ab"], "double"),
    **dict.fromkeys(["rank_a", "rank_b", "rank_aa", "rank_bb"], "bigint"),
}
_NUMPY_TYPES = {"bigint": "int64", "double": "float64"}


def pairwise_correlation(
    returns: DataFrame,
    min_shared: int,
    block_symbols: int = BLOCK_SYMBOLS,
    chunk: timedelta = CHUNK_DURATION,
) -> DataFrame:
    """Compute the correlation of hourly ``log_return`` for each symbol pair over their shared hours.

    Returns one row per pair with at least ``min_shared`` shared hours, where symbol_a < symbol_b. The
    correlation is null if either series is constant over those hours.
    """
    # Equal returns get equal integer ranks, so rank sums detect a constant series without floating-point error.
    rank = dense_rank().over(Window.partitionBy("symbol").orderBy("log_return"))
    ranked_df = materialize(
        returns.filter(col("log_return").isNotNull()).select(
            "symbol", "bar_start", "log_return", rank.alias("rank")
        )
    )
    num_symbols = ranked_df.agg(approx_count_distinct("symbol")).first()[0]
    num_blocks = max(1, math.ceil(num_symbols / block_symbols))
    tiles_df = (
        ranked_df.withColumn("chunk", period_start("bar_start", chunk))
        .withColumn("block", pmod(F.hash("symbol"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {
                "row_block": least("block", "partner"),
                "column_block": greatest("block", "partner"),
            }
        )
    )
    sums_df = (
        _compute_tile_sums(tiles_df)
        .groupBy("symbol_a", "symbol_b")
        .agg(*(F.sum(name).alias(name) for name in _SUMS_SCHEMA))
        .filter(col("n") >= min_shared)
    )
    pearson = expr(
        "try_divide(n * ab - a * b, sqrt(greatest((n * aa - a * a) * (n * bb - b * b), 0)))"
    )
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return sums_df.select(
        least("symbol_a", "symbol_b").alias("symbol_a"),
        greatest("symbol_a", "symbol_b").alias("symbol_b"),
        col("n").alias("shared_hours"),
        when(
            _has_variance("rank_a", "rank_aa") & _has_variance("rank_b", "rank_bb"),
            clamped,
        ).alias("correlation"),
    )


def _has_variance(sum_col: str, sum_squares_col: str) -> Column:
    return expr(
        f"{sum_col} % n != 0 OR {sum_squares_col} != {sum_col} * ({sum_col} DIV n)"
    )


def _compute_tile_sums(tiles_df: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so executors don't need this package installed.
    def build_block_matrices(
        table: pa.Table, block: pa.Scalar, hours: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        """Return a block's symbols and three symbol-by-hour matrices: presence mask, returns and ranks."""
        table = table.filter(pc.equal(table["block"], block))
        symbols = table["symbol"].unique()
        rows = pc.index_in(table["symbol"], symbols)
        columns = pc.index_in(table["bar_start"], hours)
        matrices = np.zeros((3, len(symbols), len(hours)))
        matrices[:, rows, columns] = (
            np.ones(len(table)),
            table["log_return"],
            table["rank"],
        )
        return symbols, matrices

    def multiply_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        row_block, column_block, _ = key
        hours = table["bar_start"].unique()
        symbols_a, (mask_a, a, rank_a) = build_block_matrices(table, row_block, hours)
        symbols_b, (mask_b, b, rank_b) = build_block_matrices(
            table, column_block, hours
        )
        sums = {"n": mask_a @ mask_b.T, "ab": a @ b.T}
        for prefix, left, right in (("", a, b), ("rank_", rank_a, rank_b)):
            sums |= {f"{prefix}a": left @ mask_b.T, f"{prefix}aa": left**2 @ mask_b.T}
            sums |= {f"{prefix}b": mask_a @ right.T, f"{prefix}bb": mask_a @ right.T**2}
        rows, columns = np.nonzero(sums["n"])
        pair_sums = {
            name: sums[name][rows, columns].astype(_NUMPY_TYPES[dtype])
            for name, dtype in _SUMS_SCHEMA.items()
        }
        pairs = pa.table(
            {
                "symbol_a": symbols_a.take(rows),
                "symbol_b": symbols_b.take(columns),
                **pair_sums,
            }
        )
        return (
            pairs.filter(pc.less(pairs["symbol_a"], pairs["symbol_b"]))
            if row_block == column_block
            else pairs
        )

    schema = to_ddl({"symbol_a": "string", "symbol_b": "string", **_SUMS_SCHEMA})
    return tiles_df.groupBy("row_block", "column_block", "chunk").applyInArrow(
        multiply_blocks, schema
    )
