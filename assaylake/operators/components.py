"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic in the length of the longest path, and the edge count never increases.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup
from assaylake.operators.sizing import materialize
from assaylake.sources.files import scratch_folder


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the smallest node in its component.

    The result has the columns `node` and `root`. Root nodes themselves are omitted.
    """
    edges = materialize(_contract_locally(edge_list)).frame
    if _is_star_forest(edges):
        return edges
    with scratch_folder(edge_list.sparkSession) as folder:
        while True:
            edges = materialize(
                _contract_locally(_small_star_step(_large_star_step(edges))), folder
            ).frame
            if _is_star_forest(edges):
                return materialize(edges).frame


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each Arrow batch into stars with union-find, shortening paths without a shuffle."""

    def contract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for endpoints in zip(*batch.to_pydict().values(), strict=True):
            low, high = sorted(map(find_root, endpoints))
            if low != high:
                parents[high] = low
        stars = {"node": list(parents), "root": [find_root(node) for node in parents]}
        return pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in stars.items()}
        )

    return edges.mapInArrow(
        lambda batches: map(contract_batch, batches), "node bigint, root bigint"
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "root"), "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges, "node"), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
