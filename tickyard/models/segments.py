"""Risk segmentation by k-means clustering on each symbol's volatility, mean return and maximum drawdown."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_samp,
)

from tickyard.analytics.trends import compute_drawdowns
from tickyard.operators.bars import log_return
from tickyard.session import materialize

MEASURES = ("volatility", "mean_return", "max_drawdown")
_SEED = 1
# k-means samples its initial centroids per partition, so reproducible results need deterministic partitioning.
_PARTITIONS = 8


def compute_risk_profiles(quotes: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute the risk measures for each symbol with at least ``min_returns`` hourly returns."""
    return (
        compute_drawdowns(quotes)
        .withColumn("log_return", log_return())
        .groupBy("symbol")
        .agg(
            count("log_return").alias("returns"),
            stddev_samp("log_return").alias("volatility"),
            avg("log_return").alias("mean_return"),
            F.min("drawdown").alias("max_drawdown"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def assign_segments(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add ``segment`` to risk profiles. Segments are numbered from 0 in ascending order of mean volatility."""
    partitioned = materialize(
        profiles.repartition(_PARTITIONS, "symbol").sortWithinPartitions("symbol")
    )
    if partitioned.isEmpty():
        return partitioned.withColumn("segment", lit(0))
    vectors = partitioned.withColumn("measures", array_to_vector(array(*MEASURES)))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    standardised = scaler.fit(vectors).transform(vectors)
    clustered = (
        KMeans(k=num_segments, seed=_SEED).fit(standardised).transform(standardised)
    )
    cluster_means = clustered.groupBy("prediction").agg(avg("volatility")).collect()
    ranked_clusters = [
        cluster
        for _, cluster in sorted(
            (volatility, cluster) for cluster, volatility in cluster_means
        )
    ]
    segment = array_position(lit(ranked_clusters), col("prediction")) - 1
    return clustered.select(*profiles.columns, segment.cast("int").alias("segment"))
