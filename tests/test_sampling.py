"""Tests for train/validation splits, nearest neighbour search and SMOTE oversampling."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.operators import neighbours, space_tree, splitting
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.neighbours import (
    APPROXIMATE_SLACK,
    FOREST_TREES,
    nearest_neighbours,
)
from riskframe.operators.oversampling import synthetic_rows
from riskframe.plans import sampling
from riskframe.plans.sampling_sql import APPLICATION_POINTS, NEAREST_DEFAULTS
from tests.support import (
    assert_same_table,
    data_dir,
    create_df,
    recorded_calls,
    collect_sorted_rows,
    run_sql,
    write_sources,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_feature_matrix(points, labels=None):
    labels = [1] * len(points) if labels is None else labels
    rows = [
        (i, label, list(point)) for i, (label, point) in enumerate(zip(labels, points))
    ]
    return FeatureMatrix(
        create_df("id bigint, y int, features array<double>", rows),
        tuple("abcdefgh"[: points.shape[1]]),
    )


def brute_force_neighbors(points, k=5):
    rows = []
    for i, point in enumerate(points):
        distances = np.sqrt(np.square(points - point).sum(axis=1))
        neighbour_ids = [
            j for j in np.argsort(distances, kind="stable")[: k + 1] if j != i
        ][:k]
        rows += [(i, rank, j, distances[j]) for rank, j in enumerate(neighbour_ids, 1)]
    return rows


def make_edge_case_points(count, seed=4):
    """Generate random points with tied distances on a grid, one-third duplicates, a shared coordinate and outliers."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, 4)) * [1, 1, 10, 0.01]
    points[rng.random(count) < 0.2, 2] = 0.0
    points[: count // 5] = rng.integers(-2, 3, size=(count // 5, 4))
    points[rng.random(count) < 1 / 3] = [0.5, -0.0, 0.5, 0.0]
    points[-3:] *= 1e6
    return points


@pytest.mark.parametrize(
    "split",
    [splitting.holdout_split, lambda df, key: splitting.stratified_split(df, key, "y")],
)
def test_split_is_independent_of_partitioning_and_row_order(spark, split):
    df = spark.range(2000).selectExpr("id", "int(id % 10 = 0) AS y")
    assert collect_sorted_rows(split(df, "id")) == collect_sorted_rows(
        split(df.repartition(5).sortWithinPartitions("y"), "id")
    )


def test_holdout_and_fold_sizes_are_within_tolerance(spark):
    df = splitting.assign_folds(
        splitting.holdout_split(spark.range(20_000), "id"), "id"
    )
    counts = {
        (fold, split): count
        for fold, split, count in df.groupBy("fold", "split").count().collect()
    }
    assert counts.keys() == {
        (1, "valid"),
        (2, "train"),
        (3, "train"),
        (4, "train"),
        (5, "train"),
    }
    assert all(abs(count - 4000) < 1.6 * math.sqrt(20_000) for count in counts.values())


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("sizes", "valid"), [((90, 10), {0: 27, 1: 3}), ((300_000, 1), {0: 90_000})]
)
def test_stratified_split_has_exact_class_counts(spark, sizes, valid):
    df = spark.range(sum(sizes)).selectExpr("id", f"int(id >= {sizes[0]}) AS y")
    holdout_df = splitting.split_side(
        splitting.stratified_split(df, "id", "y"), "valid"
    )
    assert dict(holdout_df.groupBy("y").count().collect()) == valid
    midpoint = sum(sizes) // 2
    assert abs(
        holdout_df.where(f"id < {midpoint}").count() - 0.3 * midpoint
    ) < 2 + 2 * math.sqrt(midpoint)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("cell_points", [None, 200, 2])
def test_neighbours_match_brute_force_for_any_cell_size(cell_points):
    points = make_edge_case_points(1500)
    assert collect_sorted_rows(
        nearest_neighbours(make_feature_matrix(points), "id", cell_points=cell_points)
    ) == brute_force_neighbors(points)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_neighbour_search_returns_all_other_points_when_fewer_than_k(count):
    points = np.arange(count * 2.0).reshape(count, 2)
    assert collect_sorted_rows(
        nearest_neighbours(make_feature_matrix(points), "id")
    ) == brute_force_neighbors(points)


def test_neighbour_search_rejects_nan_coordinates():
    with pytest.raises(ValueError, match="finite"):
        nearest_neighbours(make_feature_matrix(np.array([[0.0], [np.nan]])), "id")


def test_kd_tree_cells_are_balanced_when_most_points_are_duplicates():
    ids, points = np.arange(4096), np.zeros((4096, 2))
    points[:100] = np.random.default_rng(5).normal(size=(100, 2))
    assert set(
        Counter(space_tree.KDTree.fit(ids, points, 5).locate(ids, points)).values()
    ) == {128}


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_high_dimensional_search_computes_exact_distances_only_for_candidates(offset):
    ids = np.arange(600)
    points = np.random.default_rng(10).integers(0, 9, size=(600, 200)) + offset
    with recorded_calls(space_tree, "_distances") as distance_calls:
        actual = space_tree.find_nearest_neighbours(
            ids, points, ids, points, np.full(600, np.inf), 5, 0.0
        )
    assert (
        sum(np.isfinite(distances).sum() for _, distances in distance_calls) < 600 * 40
    )
    assert np.ravel(actual["neighbour_ids"].to_pylist()).tolist() == [
        j for _, _, j, _ in brute_force_neighbors(points)
    ]


def test_extreme_outlier_does_not_reduce_distance_precision_for_close_points():
    ids = np.arange(100)
    points = np.random.default_rng(11).integers(0, 3, size=(100, 40)).astype(float)
    points[0, 0] = 1e12
    actual = space_tree.find_nearest_neighbours(
        ids, points, ids[1:], points[1:], np.full(99, np.inf), 5, 0.0
    )
    expected = [
        neighbour_id
        for point_id, _, neighbour_id, _ in brute_force_neighbors(points)
        if point_id
    ]
    assert np.ravel(actual["neighbour_ids"].to_pylist()).tolist() == expected


def test_approx_neighbours_are_within_error_bound():
    points = np.random.default_rng(6).normal(size=(5000, 6))
    approx = np.array(
        collect_sorted_rows(
            nearest_neighbours(
                make_feature_matrix(points),
                "id",
                slack=APPROXIMATE_SLACK,
                cell_points=700,
            )
        )
    )
    exact = np.array(brute_force_neighbors(points))
    true_distances = np.linalg.norm(
        points[approx[:, 0].astype(int)] - points[approx[:, 2].astype(int)], axis=1
    )
    np.testing.assert_allclose(approx[:, 3], true_distances)
    assert (approx[:, :2] == exact[:, :2]).all() and (
        approx[:, 3] <= exact[:, 3] * (1 + APPROXIMATE_SLACK)
    ).all()
    assert (approx[:, 3] > exact[4::5, 3].repeat(5)).mean() < 0.05


def test_random_tree_search_bounds_work_per_point_as_input_grows():
    """Use 284 standardised features driven by eight latent factors so that no feature dominates the distance."""
    rng = np.random.default_rng(7)
    for count in (1000, 4000):
        points = (
            rng.normal(size=(count, 8)) @ rng.normal(size=(8, 284))
            + rng.normal(size=(count, 284)) / 2
        )
        points /= points.std(axis=0)
        with recorded_calls(neighbours, "_search_own_cells") as search_calls:
            approx = collect_sorted_rows(
                nearest_neighbours(
                    make_feature_matrix(points),
                    "id",
                    cell_points=250,
                    trees=FOREST_TREES,
                )
            )
        cell_sizes = search_calls[0][0][0].groupBy("cell").count().toPandas()["count"]
        assert (
            len(search_calls) == FOREST_TREES
            and cell_sizes.sum() == count
            and cell_sizes.max() < 400
        )
        exact = np.argsort(np.square(points).sum(axis=1) - 2 * points @ points.T)[
            :, 1:6
        ]
        assert (
            len(approx) == exact.size
            and sum(j in exact[i] for i, _, j, _ in approx) > 0.95 * exact.size
        )


def test_approx_neighbours_are_independent_of_core_count(spark, monkeypatch):
    matrix = make_feature_matrix(np.random.default_rng(8).normal(size=(9000, 6)))
    results = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        results.append(
            collect_sorted_rows(
                nearest_neighbours(matrix, "id", slack=APPROXIMATE_SLACK)
            )
        )
    assert results[0] == results[1]


def test_neighbours_match_brute_force_when_hot_cell_queries_are_batched(monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_CELL_POINTS", 20)
    points = np.random.default_rng(9).integers(0, 50, size=(400, 8)).astype(float)
    assert collect_sorted_rows(
        nearest_neighbours(make_feature_matrix(points), "id")
    ) == brute_force_neighbors(points)


def test_minority_neighbours_match_sql_reference_across_multiple_cells(spark, tmp_path):
    applications = (
        pq.read_table(f"{data_dir('sf0.1')}/application_train.parquet")
        .slice(0, 4500)
        .to_pylist()
    )
    sources = write_sources(
        tmp_path, {"application_train": [row | {"target": 1} for row in applications]}
    )
    assert_same_table(
        sampling.minority_neighbours(spark, sources), run_sql(sources, NEAREST_DEFAULTS)
    )


def test_approx_minority_neighbours_have_high_recall_on_sample_data(spark):
    exact = run_sql(
        data_dir("sf0.1"), f"FROM ({NEAREST_DEFAULTS}) WHERE neighbour_no = 5"
    ).to_pandas()
    approx = sampling.minority_neighbours_approx(spark, data_dir("sf0.1")).toPandas()
    assert approx.groupby(
        "sk_id_curr"
    ).neighbour_id.nunique().to_dict() == dict.fromkeys(exact.sk_id_curr, 5)
    assert (
        approx.distance
        > approx.sk_id_curr.map(exact.set_index("sk_id_curr").distance) + 1e-9
    ).mean() < 0.1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_smote_samples_are_uniform_deterministic_and_interpolate_neighbours():
    points = make_edge_case_points(4040)
    matrix = make_feature_matrix(points, [1] * 40 + [0] * 4000)
    samples = collect_sorted_rows(synthetic_rows(matrix, "id", "y").rows)
    assert samples == collect_sorted_rows(
        synthetic_rows(matrix.transform(lambda df: df.repartition(3)), "id", "y").rows
    )

    base_ids, neighbour_ids, gaps, labels, features = map(np.array, zip(*samples))
    assert len(samples) == 3960 and set(labels) == {1}
    np.testing.assert_allclose(
        features,
        points[base_ids] + gaps[:, None] * (points[neighbour_ids] - points[base_ids]),
    )
    pair_counts = Counter(zip(base_ids, neighbour_ids))
    assert pair_counts.keys() == {
        (i, j) for i, _, j, _ in brute_force_neighbors(points[:40])
    }
    assert max(pair_counts.values()) < 45
    np.testing.assert_allclose(
        np.quantile(gaps, [0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.03
    )


@pytest.mark.parametrize(
    ("labels", "wanted"),
    [([1, 0, 0, 0], 0), ([1, 1, 1, 0], 0), ([0, 0], 0), ([1, 1, 0, 0, 0], 1)],
)
def test_smote_requires_positive_minority_class_with_at_least_two_rows(labels, wanted):
    points = np.arange(float(len(labels)))[:, None]
    assert (
        synthetic_rows(make_feature_matrix(points, labels), "id", "y").rows.count()
        == wanted
    )


def test_balanced_table_contains_each_original_row_once(
    spark, awkward_sources, tmp_path
):
    samples = sampling.oversample_smote(
        spark, awkward_sources, str(tmp_path)
    ).toPandas()
    originals = (
        run_sql(awkward_sources, APPLICATION_POINTS).to_pandas().set_index("sk_id_curr")
    )
    start, end = (
        np.stack(originals.point[ids])
        for ids in (samples.base_id, samples.neighbour_id)
    )
    np.testing.assert_allclose(
        samples[list(sampling.DISTANCE_FEATURES)],
        start + samples.gap.to_numpy()[:, None] * (end - start),
    )

    balanced = spark.read.parquet(f"{tmp_path}/balanced").toPandas()
    assert sorted(balanced[~balanced.synthetic].sk_id_curr) == sorted(originals.index)
    assert balanced.synthetic.sum() == len(samples) and balanced.target.mean() == 0.5
