"""Connected components by iterative randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020), except
that each task contracts whole components of its local edges instead of single neighbourhoods.
"""

import itertools
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize

_EDGES_PER_GROUP = 500_000

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_group: int = _EDGES_PER_GROUP
) -> DataFrame:
    """Label every connected ``node`` with a ``root``, the representative node of its component.

    Each iteration contracts neighbouring nodes and relabels the edges between them. Roots are
    random, so each iteration removes a constant fraction of nodes and even a long path takes
    O(log n) iterations. Edges are partitioned by edge hash, so high-degree nodes cause no skew.

    Args:
        edges: Undirected edges with endpoints ``a`` and ``b``, both strings or both integers.
        edges_per_group: Target number of edges that a task holds in memory at a time.
    """
    root_mappings = []
    for seed in itertools.count():
        edges = materialize(_deduplicate_edges(edges), "links")
        group_count = math.ceil(edges.count() / edges_per_group)
        root_mapping = materialize(
            _merge_neighbours(edges, max(group_count, 1), seed), "roots"
        )
        root_mappings.append(root_mapping)
        if group_count <= 1:
            break
        edges = _relabel(_relabel(edges, "a", root_mapping), "b", root_mapping)

    # Later mappings have fewer nodes, so compose them in reverse to minimise join sizes.
    roots = root_mappings.pop()
    while root_mappings:
        roots = materialize(_relabel(root_mappings.pop(), "root", roots), "roots")
    return roots


def min_component_labels(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each zero-indexed node with its component's minimum node, given edges ``a``-``b``."""
    root = np.arange(node_count)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    relabelled = lookup(df, mapping, column).withColumn(
        column, F.coalesce("_root", column)
    )
    return relabelled.select(*df.columns)


def _merge_neighbours(edges: DataFrame, group_count: int, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash reachable within any one edge group."""

    def find_local_roots(group: pa.Table) -> pa.Table:
        endpoints = pa.chunked_array(
            group["a"].chunks + group["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[codes] = np.concatenate(
            [group["a_draw"].to_numpy(), group["b_draw"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        nodes = nodes.take(hash_order)
        a, b = np.split(np.argsort(hash_order)[codes], 2)
        return pa.table(
            {"node": nodes, "root": nodes.take(min_component_labels(a, b, len(nodes)))}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    hash_cols = {
        f"{endpoint}_draw": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return (
        edges.withColumns(
            {**hash_cols, "group": F.pmod(F.hash("a", "b"), F.lit(group_count))}
        )
        .repartitionById(group_count, "group")
        .groupBy("group")
        .applyInArrow(find_local_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(
            F.min_by("root", F.struct(F.xxhash64(F.lit(seed), "root"), "root")).alias(
                "root"
            )
        )
    )
