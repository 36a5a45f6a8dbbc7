"""Connected components of the near-duplicate graph, labelled by their minimum node ID."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.tables import materialize_compressed, stored_alone
from dealwright.primitives.frames import attach
from dealwright.primitives.graphs import contract_graph, propagate_labels

# The graph is contracted to at most this many edges (8 MB), then labelled in a single task.
MAX_LOCAL_EDGES = 500_000


@stored_alone
def smallest_reachable(
    links: DataFrame, final_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Compute connected components from the edges ``(a, b)``, ignoring self-loops.

    Returns each ``node`` with its ``component``, the minimum node ID in that component.
    """
    canonical_edges = links.filter("a != b").select(
        *alias_columns(a="least(a, b)", b="greatest(a, b)")
    )
    edges = materialize_compressed(canonical_edges.distinct())
    contractions = []
    while edges.count() > final_links:
        contraction, edges = contract_graph(edges, seed=len(contractions))
        contractions.append(contraction)
    labels = edges.coalesce(1).mapInArrow(_label_nodes, "node long, component long")
    if not contractions:
        return labels
    labels = propagate_labels(materialize_compressed(labels), contractions)
    min_nodes = materialize_compressed(
        labels.groupBy("component").agg(*alias_columns(least="min(node)"))
    )
    return attach(labels, min_nodes, "component").select(
        "node", *alias_columns(component="least")
    )


def with_components(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` and ``kept``. Rows with no edges or a null key are singletons."""
    return (
        attach(df, components.toDF(key, "component_id"), key)
        .withColumn("component_id", F.coalesce("component_id", key))
        .withColumn("kept", F.expr(f"{key} <=> component_id"))
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to each pair ``(a, b)``. ``roots`` maps elements to their set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.array([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
