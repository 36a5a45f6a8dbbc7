"""Connect matching members within arbitrarily large groups without materializing all pairs.

Each task compares the members of a tile, skips pairs that are already connected, and emits at most
one edge per member. A group too large for one tile is split into blocks, and its pivot (smallest
node) is replicated to every block, so a group of near-duplicates is connected in linear time.
Members still outside the group's largest component are then compared against every other block, so
no connection is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.batches import is_run_start, rebatch_by_key
from dealwright.llm.components import union_sets, smallest_reachable, with_components
from dealwright.llm.tables import materialize_compressed, stored_alone
from dealwright.llm.workers import lean
from dealwright.primitives.frames import repartition_by_keys

# Takes a batch of payloads and returns a vectorized match predicate over pairs of row indices.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


@stored_alone
def spanning_links(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all matching pairs in each group.

    ``members`` has ``group``, ``node`` and ``weight``; ``payloads`` has ``node`` and ``payload``.
    """
    num_blocks_expr = f"ceil(sum(weight) / {block_weight})"
    groups = (
        members.groupBy("group")
        .agg(
            *alias_columns(
                pivot="min(node)", shared="count(*) > 1", blocks=num_blocks_expr
            )
        )
        .filter("shared")
        .drop("shared")
    )
    members = materialize_compressed(
        members.join(materialize_compressed(groups), "group")
    )
    block_ids_expr = (
        "if(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    tile_assignments = members.selectExpr(
        "group", "node", f"explode({block_ids_expr}) AS block"
    ).select("node", *alias_columns(label="node", tile="xxhash64(group, block)"))
    edges = _find_matching_pairs(tile_assignments, payloads, matcher)
    multi_block_members = members.filter("blocks > 1").select("group", "node", "weight")
    if multi_block_members.isEmpty():
        return edges
    edges = materialize_compressed(edges)
    member_components = materialize_compressed(
        with_components(multi_block_members, smallest_reachable(edges), "node")
    )
    return edges.union(
        _find_matching_pairs(
            _assign_cross_block_tiles(member_components, block_weight),
            payloads,
            matcher,
        )
    )


def _assign_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build two-block tiles with at least one block outside the group's largest component."""
    groups = (
        members.groupBy("group", "component_id")
        .agg(*alias_columns(weight="sum(weight)"))
        .groupBy("group")
        .agg(
            *alias_columns(
                main="max_by(component_id, weight)",
                main_blocks=f"ceil(max(weight) / {block_weight})",
                stray_blocks=f"ceil((sum(weight) - max(weight)) / {block_weight})",
            )
        )
        .filter("stray_blocks > 0")
    )
    # Blocks of the largest component get negative ids; all other blocks are numbered from 0.
    block_id_expr = (
        "if(component_id = main, -1 - pmod(xxhash64(node), main_blocks),"
        " pmod(xxhash64(node), stray_blocks))"
    )
    other_blocks_expr = "sequence(if(own < 0, 0, -main_blocks), stray_blocks - 1)"
    tile_id_expr = "xxhash64(group, least(own, other), greatest(own, other))"
    return (
        members.join(materialize_compressed(groups), "group")
        .withColumn("own", F.expr(block_id_expr))
        .withColumn("other", F.explode(F.expr(other_blocks_expr)))
        .filter("own != other")
        .select("node", *alias_columns(label="component_id", tile=tile_id_expr))
    )


def _find_matching_pairs(
    tile_assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the edges from all tiles, deduplicated because a pair can match in many groups."""
    return (
        repartition_by_keys(
            tile_assignments.join(payloads, "node").select("tile", "label", "payload"),
            "tile",
        )
        .sortWithinPartitions("tile", "label")
        .mapInArrow(
            lean(partial(_match_within_tiles, matcher=matcher)), "a long, b long"
        )
        .distinct()
    )


def _match_within_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Compare rows within each tile at increasing offsets, vectorized across tiles."""
    for batch in rebatch_by_key(batches, "tile", "payload"):
        is_match = matcher(batch["payload"])
        labels, set_ids = np.unique(batch["label"].to_numpy(), return_inverse=True)
        roots = np.arange(len(labels))
        is_tile_start = is_run_start(batch["tile"].to_numpy())
        tile_starts = np.flatnonzero(is_tile_start)
        tile_indices = np.cumsum(is_tile_start) - 1
        tile_ends = np.append(tile_starts[1:], len(batch))[tile_indices]
        pending, offset = np.arange(len(batch)), 1
        while len(pending := pending[pending + offset < tile_ends[pending]]):
            candidates = pending[
                roots[set_ids[pending]] != roots[set_ids[pending + offset]]
            ]
            matched = candidates[is_match(candidates, candidates + offset)]
            if len(matched):
                roots = union_sets(roots, set_ids[matched], set_ids[matched + offset])
                has_multiple_roots = np.logical_or.reduceat(
                    is_run_start(roots[set_ids]) & ~is_tile_start, tile_starts
                )
                pending = pending[has_multiple_roots[tile_indices[pending]]]
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch({"a": labels[roots[non_roots]], "b": labels[non_roots]})
