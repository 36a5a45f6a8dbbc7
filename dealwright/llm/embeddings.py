"""Exact near-duplicate detection for embeddings using an epsilon grid order similarity join.

Unit vectors with cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart,
and remain so when projected onto their leading principal axes. Vectors are sorted by their cell in
an epsilon-wide grid on those axes. The sorted sequence is self-joined by recursively splitting it
into intervals and pruning interval pairs whose bounding boxes are more than epsilon apart (Böhm,
Braunmüller, Krebs and Kriegel, "Epsilon grid order", 2001). Spark splits down to blocks and groups
the candidate block pairs into square tiles, so each block is shuffled once per tile rather than
once per pair. Each task continues splitting and filters on an upper bound from the leading axes
before computing exact cosines.

Pruning effectiveness depends on the data. If vectors are spread uniformly over many dimensions, no
intervals can be pruned and the cost is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealwright.functions.expressions import alias_columns
from dealwright.llm.components import union_sets, smallest_reachable, with_components
from dealwright.llm.sharding import sort_globally
from dealwright.llm.tables import materialize_compressed, stored_alone
from dealwright.primitives.frames import (
    attach,
    create_empty_df,
    repartition_by_keys,
    union_all,
)

MIN_COSINE = 0.9
BLOCK_VECTORS = 4096
GRID_AXES = 8

_LEAF_VECTORS = 512
_FAN_OUT = 8
# Maximum number of vector components per tile side. A side always fits at least one block.
_TILE_COMPONENTS = 2**21
_TILES_PER_CORE = 2
# Larger than any rounding error. Values this close to a threshold always get the exact check.
_TOLERANCE = 1e-9
_TILE_RESULT_SCHEMA = "variant long, node long, root long, links long"


@stored_alone
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. Each
    connected component is identified by its smallest id, which is the one kept. A vector is never
    linked if it is null, empty or all zeros, contains a null or non-finite value, or has a null id.
    Vectors of different lengths are never linked to each other. Rows with the same id have separate
    link counts but belong to the same component.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine must be above 0 and at most 1")
    is_valid = (
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    rows = vectors.select(
        *alias_columns(
            vec_id="bigint(vec_id)", vector=f"if({is_valid}, embedding, NULL)"
        )
    )
    distinct_df = materialize_compressed(
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(*alias_columns(node="min(vec_id)", copies="count(*)"))
        .withColumn("variant", F.monotonically_increasing_id())
    )
    length_counts = (
        distinct_df.groupBy(F.size("vector")).count().filter("count > 1").collect()
    )
    self_joins = [
        _self_join(
            distinct_df.filter(F.size("vector") == length),
            length,
            min_cosine,
            block_vectors,
        )
        for length, _ in length_counts
    ]
    empty_df = create_empty_df(
        rows.sparkSession, StructType.fromDDL(_TILE_RESULT_SCHEMA)
    )
    tile_results = materialize_compressed(union_all([empty_df, *self_joins]))

    members = materialize_compressed(_map_rows_to_nodes(rows, distinct_df))
    edges = (
        tile_results.select("node", "root")
        .union(members.select("node", "vec_id"))
        .toDF("a", "b")
    )
    link_totals = materialize_compressed(
        tile_results.groupBy("variant").agg(*alias_columns(links="sum(links)"))
    )
    row_link_counts = attach(members, link_totals, "variant").select(
        "vec_id", *alias_columns(n_links="coalesce(copies - 1, 0) + coalesce(links, 0)")
    )
    return with_components(row_link_counts, smallest_reachable(edges), "vec_id")


def _map_rows_to_nodes(rows: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Add ``variant``, ``node`` and ``copies`` to each row, looking up only duplicated vectors."""
    singletons = distinct_df.filter("copies = 1").withColumn("vec_id", F.col("node"))
    joined_df = attach(
        rows, materialize_compressed(distinct_df.filter("copies > 1")), "vector"
    )
    return (
        joined_df.filter("copies > 1 OR vector IS NULL")
        .unionByName(singletons)
        .drop("vector")
    )


def _self_join(
    distinct_df: DataFrame, length: int, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Self-join vectors by similarity, returning ``links`` counts and local ``root`` per tile."""
    epsilon = math.sqrt(2 - 2 * min_cosine + _TOLERANCE)
    axes = _compute_principal_axes(distinct_df, length)
    grid_axes = min(length, GRID_AXES)
    projected_df = distinct_df.withColumn(
        "point", _project_vectors(axes[:, :grid_axes])
    )
    cells = [F.floor(F.col("point")[axis] / epsilon) for axis in range(grid_axes)]
    sort_result = sort_globally(projected_df, [*cells, F.col("node")], F.lit(1))
    sorted_df = materialize_compressed(
        sort_result.records.select(
            "position", "row.*", *alias_columns(block=f"position DIV {block_vectors}")
        )
    )
    content_expr = (
        "sort_array(collect_list(struct(position, variant, node, copies, vector)))"
    )
    blocks = materialize_compressed(
        sorted_df.groupBy("block").agg(*alias_columns(content=content_expr))
    )
    cores = distinct_df.sparkSession.sparkContext.defaultParallelism
    width = max(
        _choose_tile_size(sort_result.total_size, length, cores) // block_vectors, 1
    )
    tile_assignments = _assign_blocks_to_tiles(
        _find_candidate_block_pairs(sorted_df, grid_axes, epsilon), width
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.sort_by("block"), axes, epsilon, min_cosine)

    partitioned_df = repartition_by_keys(
        tile_assignments.join(blocks, "block"), "first", "second"
    )
    return partitioned_df.groupBy("first", "second").applyInArrow(
        join_tile, _TILE_RESULT_SCHEMA
    )


def _choose_tile_size(vectors: int, length: int, cores: int) -> int:
    """Return the largest tile side, in vectors, that fits in a task and keeps every core busy."""
    return min(
        vectors // math.isqrt(2 * _TILES_PER_CORE * cores), _TILE_COMPONENTS // length
    )


def _assign_blocks_to_tiles(block_pairs: DataFrame, width: int) -> DataFrame:
    """Return one row for each tile and ``block`` it needs.

    A ``stretch`` is a range of ``width`` blocks. A tile joins ranges ``first`` and ``second``.
    """
    return (
        block_pairs.selectExpr(
            f"a DIV {width} AS first",
            f"b DIV {width} AS second",
            "explode(array(a, b)) AS block",
        )
        .distinct()
        .withColumn("stretch", F.expr(f"block DIV {width}"))
    )


def _compute_principal_axes(distinct_df: DataFrame, length: int) -> np.ndarray:
    """Run PCA on the unit vectors using aggregated moments and return the leading axes as columns.

    Keeps about half of the axes, and at least as many as the grid uses.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((length + 1, length + 1))
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [_l2_normalize(_to_scaled_matrix(batch["vector"])), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        if moments.any():
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "moment": moments.ravel()}
            )

    partial_sums = distinct_df.select("vector").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(*alias_columns(moment="sum(moment)"))
        .toArrow()
        .sort_by("cell")
    )
    moments = sums["moment"].to_numpy().reshape(length + 1, length + 1)
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return (
        np.linalg.eigh(scatter)
        .eigenvectors[:, ::-1][:, : max(GRID_AXES, length // 2)]
        .copy()
    )


def _project_vectors(axes: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = _l2_normalize(_to_scaled_matrix(vectors)) @ axes
        offsets = np.arange(0, points.size + 1, axes.shape[1], dtype="i4")
        return pa.ListArray.from_arrays(offsets, points.ravel())

    return project("vector")


def _find_candidate_block_pairs(
    sorted_df: DataFrame, axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` that remain after hierarchical bounding-box pruning."""

    def compute_bounding_boxes(
        df: DataFrame, interval_expr: str, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(*alias_columns(interval=interval_expr)).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in range(axes))).alias(
                "low"
            ),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in range(axes))).alias(
                "high"
            ),
        )

    def explode_subintervals(col_name: str) -> Column:
        return F.expr(
            f"explode(sequence({col_name} * {_FAN_OUT}, ({col_name} + 1) * {_FAN_OUT} - 1))"
        )

    block_boxes = materialize_compressed(
        compute_bounding_boxes(sorted_df, "block", "point", "point")
    )
    num_blocks, width = block_boxes.count(), 1
    while width < num_blocks:
        width *= _FAN_OUT
    squared_distance = " + ".join(
        f"pow(greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0), 2)"
        for axis in range(axes)
    )
    pairs = sorted_df.sparkSession.range(1).select(*alias_columns(a="id", b="id"))
    while width := width // _FAN_OUT:
        boxes = compute_bounding_boxes(
            block_boxes, f"`interval` DIV {width}", "low", "high"
        )
        pairs = materialize_compressed(
            repartition_by_keys(
                pairs.withColumn("a", explode_subintervals("a")), "a", "b"
            )
            .withColumn("b", explode_subintervals("b"))
            .filter("a <= b")
            .join(boxes.toDF("a", "low_a", "high_a"), "a")
            .join(boxes.toDF("b", "low_b", "high_b"), "b")
            .filter(F.expr(squared_distance) <= epsilon**2)
            .select("a", "b")
        )
    return pairs


@dataclass(frozen=True)
class _Sequence:
    """A tile's vectors in grid order, with their projections onto the grid axes.

    Each row of ``outlines`` is a unit vector's projection onto the leading axes, followed by its
    residual norm. The dot product of two such rows is a cheap upper bound on cosine similarity.
    """

    vectors: np.ndarray
    units: np.ndarray
    points: np.ndarray
    outlines: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, axes: np.ndarray) -> "_Sequence":
        """Normalize the vectors and project them onto the principal axes."""
        vectors = _to_scaled_matrix(column)
        unit_vectors = _l2_normalize(vectors)
        projected = unit_vectors @ axes
        residual_norms = np.sqrt((1 - (projected * projected).sum(1)).clip(min=0))
        outlines = np.column_stack([projected, residual_norms]).astype(np.float32)
        return cls(vectors, unit_vectors, projected[:, :GRID_AXES].T.copy(), outlines)

    def close_leaves(
        self, a: slice, b: slice, epsilon: float
    ) -> Iterator[tuple[slice, slice]]:
        """Bisect two intervals into leaf pairs, pruning pairs more than ``epsilon`` apart."""
        left, right = self.points[:, a], self.points[:, b]
        gaps = np.maximum(left.min(1) - right.max(1), right.min(1) - left.max(1)).clip(
            min=0
        )
        if a.start >= b.stop or gaps @ gaps > epsilon**2:
            return
        if max(left.shape[1], right.shape[1]) <= _LEAF_VECTORS:
            yield a, b
        else:
            for halves in product(_split_interval(a), _split_interval(b)):
                yield from self.close_leaves(*halves, epsilon)

    def links(
        self, a: slice, b: slice, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the linked index pairs ``i < j``, with ``i`` in ``a`` and ``j`` in ``b``."""
        rounding_margin = (self.outlines.shape[1] + 4) * float(np.finfo(np.float32).eps)
        upper_bounds = (self.outlines[b] @ self.outlines[a].T).max(axis=0)
        candidates = a.start + np.flatnonzero(
            upper_bounds >= min_cosine - rounding_margin
        )
        cosines = (self.units[candidates] @ self.units[b].T).ravel()
        pair_indices = np.flatnonzero(cosines >= min_cosine - _TOLERANCE)
        i, j = np.divmod(pair_indices, b.stop - b.start)
        i = candidates[i]
        j = j + b.start
        is_match = cosines[pair_indices] >= min_cosine + _TOLERANCE
        # Recompute borderline pairs individually so results do not depend on block boundaries.
        x = self.vectors[i[~is_match]]
        y = self.vectors[j[~is_match]]
        is_match[~is_match] = (x * y).sum(1) / np.sqrt(
            (x * x).sum(1) * (y * y).sum(1)
        ) >= min_cosine
        is_match &= i < j
        return i[is_match], j[is_match]


def _join_tile(
    tile: pa.Table, axes: np.ndarray, epsilon: float, min_cosine: float
) -> pa.Table:
    """Join a tile's two ranges of sorted blocks, or self-join if it has only one range."""
    blocks = tile["content"].combine_chunks()
    rows = blocks.flatten()
    sequence = _Sequence.of(rows.field("vector"), axes)
    nodes = rows.field("node").to_numpy()
    copies = rows.field("copies").to_numpy()
    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), dtype=np.int64)
    range_ids = np.repeat(tile["stretch"].to_numpy(), blocks.value_lengths().to_numpy())
    range_sizes = np.unique(range_ids, return_counts=True)[1].tolist()
    join_sides = slice(0, range_sizes[0]), slice(len(rows) - range_sizes[-1], len(rows))
    for leaf_pair in sequence.close_leaves(*join_sides, epsilon):
        i, j = sequence.links(*leaf_pair, min_cosine)
        if len(i):
            np.add.at(link_counts, i, copies[j])
            np.add.at(link_counts, j, copies[i])
            roots = union_sets(roots, i, j)
    columns = [rows.field("variant"), nodes, nodes[roots], link_counts]
    return pa.table(columns, ["variant", "node", "root", "links"]).filter(
        link_counts > 0
    )


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
