"""Distributed k-nearest-neighbour search by Euclidean distance, without an all-pairs comparison.

The feature space is partitioned into cells of bounded size. Each point is first queried against its own cell
to bound the search radius, then only against the cells within that radius. The number of duplicates per
point is capped beforehand, so heavily duplicated points cannot skew a cell.

With many features of similar variance, nearly all cells fall within the radius. For such data, use the
approximate search over a fixed number of random-projection trees (Dasgupta and Freund, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from riskframe.functions.scalar import uniform_draw
from riskframe.functions.sql import literal, over, quoted
from riskframe.operators import space_tree
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import join_with_hot_keys
from riskframe.operators.matrix import FEATURES, FeatureMatrix
from riskframe.operators.reshaping import union_by_name
from riskframe.operators.space_tree import (
    NEIGHBOURS_SCHEMA,
    KDTree,
    to_numpy_arrays,
    to_list_array,
    compute_tree_depth,
    find_nearest_neighbours,
)
from riskframe.session import map_concurrently
from riskframe.sources.storage import checkpointed

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(space_tree)

# Target DEFAULT_CELLS cells, unless each would exceed CELL_VALUES (32 MB) or fall below MIN_CELL_POINTS.
DEFAULT_CELLS = 256
CELL_VALUES = 4_000_000
MIN_CELL_POINTS = 2000

# The tree splits are broadcast. At this depth they define four million cells and take 80 MB.
MAX_DEPTH = 22

# The slack at which approximate search still achieves well over 90% recall.
APPROXIMATE_SLACK = 0.5

FOREST_TREES = 8
_PROJECTED_AXES = 16

_LEVELS_PER_PASS = 8
_SAMPLE_PER_CELL = 64


def nearest_neighbours(
    matrix: FeatureMatrix,
    key: str,
    k: int = 5,
    slack: float = 0.0,
    cell_points: int | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Return the key, ``neighbour_no``, ``neighbour_id`` and ``distance`` for each row's ``k`` nearest neighbours.

    A row is never its own neighbour. The key must be a unique integer, and ties are broken by the smaller key.
    Features must not contain nulls. With ``slack`` above 0 the search is approximate and scans fewer cells:
    the reported distances are still accurate, and at most ``1 + slack`` times those of an exact search.

    If ``trees`` is set, each point is compared only within its own cell in that many random-projection trees.
    The cost per point is then independent of the row count, but the error is unbounded.
    """
    points = project(matrix.rows, {"id": f"bigint({quoted(key)})", "point": FEATURES})
    copy_no = f"row_number() {over(['point'], ['id'])}"
    capped_df = checkpointed(
        derive(points, {"copy_no": copy_no}).filter(f"copy_no <= {k + 1}")
    )
    is_invalid = "exists(point, x -> x IS NULL OR NOT abs(x) < double('inf'))"
    count, width, max_copies, invalid_count = capped_df.selectExpr(
        "count(*)",
        "coalesce(max(size(point)), 1)",
        "max(copy_no)",
        f"count_if({is_invalid})",
    ).first()
    if invalid_count:
        raise ValueError("coordinates must be finite; fill the gaps first")
    if cell_points is None:
        target_cell_points = (
            0 if trees else min(count // DEFAULT_CELLS, CELL_VALUES // width)
        )
        cell_points = max(MIN_CELL_POINTS, target_cell_points)

    depth = compute_tree_depth(count, cell_points)
    search_points = capped_df.select("id", "point")
    if trees and depth:
        candidates = _search_forest(search_points, count, depth, k, width, trees)
    else:
        candidates = _search_tree(search_points, count, depth, k, slack, cell_points)
    rank_expr = (
        f"row_number() {over(['id'], ['distance', 'neighbour_id'])} AS neighbour_no"
    )
    neighbours = candidates.selectExpr(
        "id", rank_expr, "neighbour_id", "distance"
    ).filter(f"neighbour_no <= {k}")
    if max_copies == k + 1:
        neighbours = neighbours.unionByName(
            _find_duplicate_neighbours(points, capped_df, k)
        )
    return neighbours.withColumnRenamed("id", key)


def _find_duplicate_neighbours(
    points: DataFrame, capped_df: DataFrame, k: int
) -> DataFrame:
    """Return neighbours for the duplicates excluded from the search: the first ``k`` copies of the same point."""
    duplicate_groups = aggregate(
        capped_df, ["point"], {"ids": "sort_array(collect_list(id))"}
    ).filter(f"size(ids) > {k}")
    excluded_df = join_with_hot_keys(
        points, duplicate_groups, ["point"], "inner"
    ).filter(f"id > get(ids, {k})")
    return excluded_df.selectExpr(
        "id", f"posexplode(slice(ids, 1, {k})) AS (place, neighbour_id)"
    ).selectExpr("id", "place + 1 AS neighbour_no", "neighbour_id", "0D AS distance")


def _search_tree(
    points: DataFrame, count: int, depth: int, k: int, slack: float, cell_points: int
) -> DataFrame:
    splits = _build_partition_tree(points, count, depth)
    neighbours = _search_own_cells(_assign_cells(points, splits), k, slack)
    if depth:
        own_cell_df = checkpointed(neighbours)
        other_cells_df = _search_other_cells(
            own_cell_df, splits, k, slack, max(cell_points, MIN_CELL_POINTS)
        )
        neighbours = own_cell_df.select(other_cells_df.columns).unionByName(
            other_cells_df
        )
    return _to_neighbour_pairs(neighbours)


def _search_forest(
    points: DataFrame, count: int, depth: int, k: int, width: int, trees: int
) -> DataFrame:
    """Search trees built on independent random projections. Distances are computed in the original space."""

    def search_tree(seed: int) -> DataFrame:
        axes = np.random.default_rng(seed).standard_normal((width, _PROJECTED_AXES))

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                # Unlike matmul, einsum rounds each row the same way regardless of batch size.
                projected = np.einsum("pw,wa->pa", to_numpy_arrays(batch)[1], axes)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "point": to_list_array(projected),
                        "whole": batch["point"],
                    }
                )

        projected_df = points.mapInArrow(
            project_batches, "id bigint, point array<double>, whole array<double>"
        )
        assigned_df = _assign_cells(
            projected_df,
            _build_partition_tree(projected_df.drop("whole"), count, depth),
        )
        return _to_neighbour_pairs(
            _search_own_cells(
                assigned_df.selectExpr("id", "whole AS point", "cell"), k, 0.0
            )
        )

    return (
        union_by_name(map_concurrently(points.sparkSession, search_tree, range(trees)))
        .repartition("id")
        .distinct()
    )


def _to_neighbour_pairs(neighbours: DataFrame) -> DataFrame:
    pairs = neighbours.selectExpr(
        "id", "inline(arrays_zip(neighbour_ids, distances)) AS (neighbour_id, distance)"
    )
    return pairs.filter("distance < double('inf')")


def _search_own_cells(assigned_df: DataFrame, k: int, slack: float) -> DataFrame:
    def search(cell: pa.Table) -> pa.Table:
        cell_arrays = to_numpy_arrays(cell)
        neighbours = find_nearest_neighbours(
            *cell_arrays, *cell_arrays, np.full(len(cell), np.inf), k, slack
        )
        return neighbours.append_column(
            "point", to_list_array(cell_arrays[1])
        ).append_column("cell", cell["cell"])

    return assigned_df.groupBy("cell").applyInArrow(
        search, f"{NEIGHBOURS_SCHEMA}, point array<double>, cell bigint"
    )


def _search_other_cells(
    own_cell_df: DataFrame, splits: Broadcast, k: int, slack: float, bucket_size: int
) -> DataFrame:
    """Query each point against the other cells that are closer than its current k-th neighbour.

    Each cell's queries are salted into buckets of bounded size, and the cell is replicated to every bucket.
    """

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = KDTree(*splits.value)
        for batch in filter(len, batches):
            rows, cell_ids = tree.reach(
                to_numpy_arrays(batch)[1], batch["radius"].to_numpy() / (1 + slack)
            )
            is_other_cell = cell_ids != batch["cell"].to_numpy()[rows]
            yield batch.drop_columns("cell").take(rows[is_other_cell]).append_column(
                "cell", pa.array(cell_ids[is_other_cell])
            )

    def search(cell: pa.Table, queries: pa.Table) -> pa.Table:
        return find_nearest_neighbours(
            *to_numpy_arrays(cell),
            *to_numpy_arrays(queries),
            queries["radius"].to_numpy(),
            k,
            slack,
        )

    queries_df = own_cell_df.selectExpr(
        "id", "point", f"distances[{k - 1}] AS radius", "cell"
    ).mapInArrow(
        route_queries, "id bigint, point array<double>, radius double, cell bigint"
    )
    queries_df = checkpointed(queries_df)
    bucket_counts = checkpointed(
        aggregate(queries_df, ["cell"], {"parties": f"ceil(count(*) / {bucket_size})"})
    )
    salted_queries = derive(
        join_with_hot_keys(queries_df, bucket_counts, ["cell"], "inner"),
        {"party": "pmod(xxhash64(id), parties)"},
    )
    reference_points = own_cell_df.select("id", "point", "cell").join(
        bucket_counts, "cell"
    )
    reference_points = derive(
        reference_points, {"party": "explode(sequence(0, parties - 1))"}
    )
    cogrouped = reference_points.groupBy("cell", "party").cogroup(
        salted_queries.groupBy("cell", "party")
    )
    return cogrouped.applyInArrow(search, NEIGHBOURS_SCHEMA)


def _build_partition_tree(points: DataFrame, count: int, depth: int) -> Broadcast:
    """Build the k-d tree and broadcast its arrays. Each pass splits the cells in parallel, using a sample."""
    if depth > MAX_DEPTH:
        raise ValueError(
            f"{count} points need more than {2**MAX_DEPTH} cells; raise cell_points"
        )
    tree_arrays = KDTree.blank(depth).arrays()

    def broadcast_top_levels(levels: int) -> Broadcast:
        return points.sparkSession.sparkContext.broadcast(
            [values[: 2**levels] for values in tree_arrays.values()]
        )

    for current_depth in range(0, depth, _LEVELS_PER_PASS):
        levels = min(_LEVELS_PER_PASS, depth - current_depth)
        sample_fraction = _SAMPLE_PER_CELL * 2 ** (current_depth + levels) / count
        sample = points.filter(
            f"{uniform_draw('id', current_depth)} < {literal(sample_fraction)}"
        )
        splits = _compute_splits(
            _assign_cells(sample, broadcast_top_levels(current_depth)), levels
        ).toArrow()
        for name, values in tree_arrays.items():
            values[splits["node"].to_numpy()] = splits[name].to_numpy()
    return broadcast_top_levels(depth)


def _compute_splits(sample: DataFrame, levels: int) -> DataFrame:
    def split_cell(cell: pa.Table) -> pa.Table:
        subtree = KDTree.fit(*to_numpy_arrays(cell), levels)
        root = cell["cell"][0].as_py()
        nodes = np.concatenate(
            [np.arange(root << level, (root + 1) << level) for level in range(levels)]
        )
        return pa.table(
            {
                "node": nodes,
                **{name: values[1:] for name, values in subtree.arrays().items()},
            }
        )

    return sample.groupBy("cell").applyInArrow(
        split_cell, "node bigint, axis int, cut double, tie_id bigint"
    )


def _assign_cells(points: DataFrame, splits: Broadcast) -> DataFrame:
    if KDTree(*splits.value).depth == 0:
        return derive(points, {"cell": "1L"})

    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = KDTree(*splits.value)
        for batch in filter(len, batches):
            yield batch.append_column(
                "cell", pa.array(tree.locate(*to_numpy_arrays(batch)))
            )

    return points.mapInArrow(add_cell_ids, f"{points.schema.toDDL()}, cell bigint")
