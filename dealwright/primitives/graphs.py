"""Tree traversal and connected components using joins, in a logarithmic number of iterations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.primitives.frames import merge_totals, union_all
from dealwright.sources.scratch import materialize


@dataclass(frozen=True)
class Forest:
    """Nodes with at most one parent each, resolved to their roots.

    ``rooted`` has ``node``, ``root`` and ``depth``, excluding nodes in or descended from a cycle.
    ``jumps[k]`` maps a ``node`` to its ``ancestor`` ``2**k`` levels up.
    """

    rooted: DataFrame
    jumps: list[DataFrame]

    @classmethod
    def trace(cls, edges: DataFrame) -> "Forest":
        """Resolve roots by pointer jumping over materialized ``node``, ``parent`` edges."""
        current = edges.select(
            "node",
            *alias_columns(
                ancestor="parent",
                root="if(parent IS NULL, node, NULL)",
                depth="if(parent IS NULL, 0, NULL)",
            ),
        )
        resolved = [current.filter("root IS NOT NULL")]
        jumps = []
        while True:
            unresolved = current.filter("root IS NULL")
            ancestors = union_all([*resolved, unresolved]).toDF(
                "ancestor", "next", "root", "depth"
            )
            jump_table = unresolved.select("node", "ancestor")
            current = materialize(
                jump_table.join(ancestors, "ancestor").select(
                    "node",
                    *alias_columns(
                        ancestor="next", root="root", depth=f"depth + {2 ** len(jumps)}"
                    ),
                )
            )
            newly_resolved = current.filter("root IS NOT NULL")
            # Depths are contiguous, so if nothing was resolved, all remaining nodes lead to cycles.
            if newly_resolved.isEmpty():
                return cls(union_all(resolved).drop("ancestor"), jumps)
            resolved.append(newly_resolved)
            jumps.append(jump_table)

    def subtree_totals(self, node_totals: DataFrame) -> DataFrame:
        """Sum additive totals over each ``node`` and all of its descendants.

        Every distance is a unique sum of distinct powers of two, so propagating totals through each
        jump table in turn reaches every ancestor exactly once, without enumerating ancestors.
        """
        totals = node_totals
        for jump_table in self.jumps:
            target_nodes = F.expr(
                "explode(if(ancestor IS NULL, array(node), array(node, ancestor)))"
            )
            propagated = totals.join(jump_table, "node", "left").withColumn(
                "node", target_nodes
            )
            totals = merge_totals(["node"], propagated.drop("ancestor"))
        return totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``a``, ``b`` to its ``component`` representative.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. Using a
    new hash each time shrinks the graph by a constant fraction, even for a path graph
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        mapping, edges = contract_graph(edges, seed=len(mappings))
        mappings.append(mapping)
    return propagate_labels(mappings[-1], mappings[:-1])


def contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract once, returning the ``node`` to ``component`` mapping and inter-component edges."""
    mapping = materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            *alias_columns(
                lower=f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
            ),
        )
        .groupBy("node")
        .agg(*alias_columns(component=f"min_by(lower, xxhash64({seed}, lower))"))
    )
    return mapping, materialize(
        edges.join(mapping.toDF("a", "x"), "a")
        .join(mapping.toDF("b", "y"), "b")
        .filter("x != y")
        .select(*alias_columns(a="least(x, y)", b="greatest(x, y)"))
        .distinct()
    )


def propagate_labels(labels: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    """Propagate component labels back through each contraction to the original nodes."""
    for mapping in reversed(mappings):
        labels = materialize(
            mapping.join(labels.toDF("component", "final"), "component", "left").select(
                "node", *alias_columns(component="coalesce(final, component)")
            )
        )
    return labels
