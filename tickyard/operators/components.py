"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct, xxhash64

from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize_as_parquet

_EDGE_COLUMNS = ("source", "target")
# With a fixed hash seed, a star graph contracts to one node in two passes. Reseeding would only halve it each pass.
_PASSES_PER_HASH = 4


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with a ``node`` column, given ``edges`` with ``source`` and ``target``.

    Each component is identified by one of its nodes. Every pass relabels each contracted node with the
    lowest-hash node among itself and its neighbours. This removes a constant fraction of the nodes regardless
    of graph topology, so even a long chain needs only a logarithmic number of passes.
    """
    labelled_nodes = nodes.withColumn("component", col("node"))
    num_passes = 0
    symmetric_edges = expr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )
    remaining_edges = _deduplicate_edges(edges.select(symmetric_edges))
    while not remaining_edges.isEmpty():
        seed = lit(num_passes // _PASSES_PER_HASH)
        hashed_endpoints = (
            struct(xxhash64(column, seed), col(column).alias("node"))
            for column in _EDGE_COLUMNS
        )
        min_hash_node = F.min(least(*hashed_endpoints))["node"]
        node_mapping = materialize_as_parquet(
            remaining_edges.groupBy("source").agg(min_hash_node.alias("_moved")),
            "moves",
        )
        labelled_nodes = _relabel_nodes(labelled_nodes, "component", node_mapping)
        remaining_edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "source", node_mapping),
                "target",
                node_mapping,
            )
        )
        num_passes += 1
    return labelled_nodes


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize_as_parquet(edges.filter("source != target").distinct(), "links")


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, node_mapping.withColumnRenamed("source", column), [column], "left"
    )
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")
