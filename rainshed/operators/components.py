"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the edge
count never increases. Each task first contracts its own edges locally, so the iterations are needed
only for components that span partitions.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, least, when

from rainshed.sources.scratch import iterate_until_done

# About a million edges, which bounds memory use per task.
_BATCHES_PER_CONTRACTION = 100


def _contract_local_edges(pairs_df: DataFrame) -> DataFrame:
    """Replace each partition's edges with edges from every node to the minimum node of its local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_batch in map(
            pa.concat_batches, batched(batches, _BATCHES_PER_CONTRACTION)
        ):
            nodes = pc.unique(pa.concat_arrays(edge_batch.columns)).sort()
            endpoints = np.array(
                [pc.index_in(column, nodes) for column in edge_batch.columns]
            )
            parents = np.arange(len(nodes))
            while ((roots := parents[endpoints])[0] != roots[1]).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while (parents[parents] != parents).any():
                    parents = parents[parents]
            star_edges = pa.record_batch(
                {"node": nodes, "neighbour": nodes.take(parents)}
            )
            yield star_edges.filter(parents != np.arange(len(nodes)))

    edges_df = pairs_df.toDF("node", "neighbour")
    return edges_df.mapInArrow(contract_partition, edges_df.schema)


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours.

    Uses an aggregation and a join instead of a window, because Spark can split the skewed join partition of a
    high-degree node.
    """
    min_neighbour_df = edges_df.groupBy("node").agg(
        least(F.min("neighbour"), col("node")).alias("least")
    )
    return edges_df.join(min_neighbour_df, "node")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    larger_neighbours_df = _with_min_neighbour(bidirectional_df).filter(
        "neighbour > node"
    )
    return larger_neighbours_df.selectExpr("neighbour AS node", "least AS neighbour")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(edges_df)
        .select(source_node.alias("node"), col("least").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, downward)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), bool_or("downward").alias("downward")
    )
    return degrees_df.filter("downward AND degree > 1").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each node of an undirected, two-column edge list with the minimum node in its component.

    Returns ``node`` and ``component`` columns, omitting the minimum node of each component.
    Fewer iterations are needed when the partitions of ``pairs_df`` align with the components.
    """
    star_edges_df = iterate_until_done(
        _contract_local_edges(pairs_df),
        lambda df: _small_star(_large_star(df)),
        _is_star_forest,
    )
    return star_edges_df.withColumnRenamed("neighbour", "component")
