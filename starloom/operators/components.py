"""Connected components in a number of iterations logarithmic in the longest path length.

Each iteration merges every node into the node with the smallest hash among itself and its
neighbours. This shrinks any graph by a constant fraction, regardless of topology or id ordering
(randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import lookup
from starloom.sources.scratch import materialize


def connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = 100_000
) -> DataFrame:
    """Label each `node` with its `component` (the smallest id in it) and the component's `size`.

    `nodes` has one column of distinct ids and `edges` has two id columns. The graph is contracted
    until at most `links_per_task` edges remain, which are then resolved in a single task.
    """
    edges = _normalize_edges(edges)
    id_mappings = []
    while not id_mappings or edges.count() > links_per_task:
        id_mapping = _merge_targets(edges, seed=len(id_mappings))
        id_mappings.append(id_mapping)
        edges = _normalize_edges(
            _remap_ids(_remap_ids(edges, "a", id_mapping), "b", id_mapping)
        )

    roots = _resolve_components_locally(edges)
    for id_mapping in reversed(id_mappings):
        roots = _remap_ids(id_mapping, "target", roots)
    roots = materialize(roots)

    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return (
        nodes.toDF("node")
        .join(lookup(roots, components, "target"), "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("size", F.lit(1)).alias("size"),
        )
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge as `a` < `b`, dropping self-loops and duplicates."""
    ordered = edges.select(
        F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias("b")
    )
    return materialize(ordered.where(F.col("a") < F.col("b")).distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), side), F.col(side).alias("id"))
        for side in ("a", "b")
    )
    return materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("target"))
    )


def _remap_ids(df: DataFrame, id_col: str, id_mapping: DataFrame) -> DataFrame:
    """Replace each id in `id_col` with the id it was merged into, if any."""
    return (
        df.join(id_mapping.toDF(id_col, "_into"), id_col, "left")
        .withColumn(id_col, F.coalesce("_into", id_col))
        .select(*df.columns)
    )


def _resolve_components_locally(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's root, `target`. `edges` must fit in a single task."""

    # Nested so that it is serialized with the job; executors don't need this package installed.
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = {}

        def find_root(node):
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = parent[parent_node]
                node = parent_node
            return node

        for batch in batches:
            for a, b in batch.itertuples(index=False):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pd.DataFrame(
                {"node": list(parent), "target": [find_root(node) for node in parent]}
            )

    renamed_edges = edges.toDF("node", "target")
    return renamed_edges.coalesce(1).mapInPandas(union_find, renamed_edges.schema)
