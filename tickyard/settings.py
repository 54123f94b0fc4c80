"""Size thresholds that select operator execution strategies. They are Spark settings and never affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the setting's value in the DataFrame's Spark session."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum size of a lookup table to broadcast.
BROADCAST_BYTES = IntSetting("spark.tickyard.broadcastBytes", 64 << 20)
# Maximum number of 8-byte hashes to broadcast when prefiltering a table before a sort or shuffle.
BROADCAST_HASHES = IntSetting("spark.tickyard.broadcastHashes", 4_000_000)
# Rows per task for a single key in a salted join.
ROWS_PER_TASK = IntSetting("spark.tickyard.rowsPerTask", 5_000_000)
# Minimum input size at which scanning twice is faster than sorting.
TWO_PASS_BYTES = IntSetting("spark.tickyard.twoPassBytes", 128 << 20)
# Minimum write size at which each partition is split into several files, clustered by symbol.
CLUSTER_BYTES = IntSetting("spark.tickyard.clusterBytes", 16 << 20)
