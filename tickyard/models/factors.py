"""Common factors of hourly returns, computed by PCA on the symbols' correlation matrix."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from tickyard.operators.bars import hourly_returns
from tickyard.operators.lookup import join_lookup
from tickyard.operators.ordering import with_row_number
from tickyard.session import materialize
from tickyard.sources.tables import empty_table

_LOADINGS_SCHEMA = {
    "symbol": "string",
    "factor": "int",
    "eigenvalue": "double",
    "loading": "double",
}


def return_factors(
    quotes: DataFrame, num_factors: int = 3, min_returns: int = 20
) -> DataFrame:
    """Compute each symbol's loadings on the leading factors. Missing hourly returns are treated as 0.

    Symbols with fewer than ``min_returns`` returns or with constant returns are excluded. Each factor's
    loading vector has unit norm, and its sign is chosen so that its sum is non-negative.
    """
    symbol_window = Window.partitionBy("symbol")
    return_col = col("log_return")
    is_eligible = (count(return_col).over(symbol_window) >= min_returns) & (
        F.min(return_col).over(symbol_window) < F.max(return_col).over(symbol_window)
    )
    returns = materialize(
        hourly_returns(quotes)
        .withColumn("is_kept", is_eligible)
        .filter(col("is_kept") & return_col.isNotNull())
    )
    symbol_positions = with_row_number(
        returns.select("symbol").distinct(), [], ["symbol"], "place"
    )
    num_symbols = symbol_positions.count()
    if num_symbols == 0:
        return empty_table(quotes.sparkSession, _LOADINGS_SCHEMA)
    hourly_vectors = materialize(
        _build_hourly_vectors(
            join_lookup(returns, symbol_positions, ["symbol"]), num_symbols
        )
    )
    eigenvalues, eigenvectors = _leading_eigenpairs(
        hourly_vectors, num_symbols, min(num_factors, num_symbols)
    )
    eigenvectors = eigenvectors * np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
    symbol_idx, factor_idx = np.indices(eigenvectors.shape).reshape(2, -1)
    loadings = pa.table(
        [
            symbol_idx + 1,
            np.int32(factor_idx + 1),
            eigenvalues[factor_idx],
            eigenvectors[symbol_idx, factor_idx],
        ],
        names=["place", "factor", "eigenvalue", "loading"],
    )
    return symbol_positions.join(
        quotes.sparkSession.createDataFrame(loadings), "place"
    ).select(*_LOADINGS_SCHEMA)


def _build_hourly_vectors(returns: DataFrame, num_symbols: int) -> DataFrame:
    """Build one dense return vector per hour, indexed by symbol position, with missing returns zero-filled."""
    zero_filled_sql = """
        flatten(transform(cells, (cell, i) -> array_append(
            array_repeat(0D, int(cell.place - coalesce(get(cells, i - 1).place, 0) - 1)), cell.log_return)))
    """
    padding_sql = f"array_repeat(0D, int({num_symbols} - element_at(cells, -1).place))"
    return (
        returns.groupBy("bar_start")
        .agg(sort_array(collect_list(struct("place", "log_return"))).alias("cells"))
        .select(
            array_to_vector(expr(f"concat({zero_filled_sql}, {padding_sql})")).alias(
                "returns"
            )
        )
    )


def _leading_eigenpairs(
    hourly_vectors: DataFrame, num_symbols: int, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenpairs by truncated SVD of the standardised returns, without collecting the rows."""
    scaler = StandardScaler(inputCol="returns", outputCol="scores", withMean=True)
    z_scores = MLUtils.convertVectorColumnsFromML(
        scaler.fit(hourly_vectors).transform(hourly_vectors).select("scores")
    )
    matrix = RowMatrix(z_scores, numCols=num_symbols)
    svd = matrix.computeSVD(num_factors, rCond=0.0)
    return svd.s.toArray() ** 2 / (matrix.numRows() - 1), svd.V.toArray()
