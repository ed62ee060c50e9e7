"""Tests for centroid convergence, density-based clustering against brute force, and end-to-end upload clustering."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tablescope.operators.components import connected_components
from tablescope.plans import clusters
from tablescope.plans.features import CATEGORIES, SCALE_NUMERIC_SQL, SIZES
from tests import brute_force
from tests.support import (
    query_duckdb,
    assert_rows,
    group_by_first_column,
    read_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def specimens(folder):
    return {row["specimen_id"]: row for row in read_records(folder, "specimens")}


@pytest.fixture(scope="module")
def scaled(folder):
    return np.array(
        [row[1:] for row in sorted(query_duckdb(folder, SCALE_NUMERIC_SQL)[1])]
    )


def squared_distances_to_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )


def mismatches_with_modes(
    categorical_rows: list[list], labels: np.ndarray, modes: dict[int, list]
) -> np.ndarray:
    for label, mode in modes.items():
        for index, category in enumerate(mode):
            counts = Counter(
                row[index]
                for row, row_label in zip(categorical_rows, labels, strict=True)
                if row_label == label
            )
            assert counts[category] == max(counts.values())
    return np.array(
        [
            (np.array(categorical_rows, dtype=object) != modes[label]).sum(axis=1)
            for label in range(5)
        ]
    )


def test_kmeans_converges_and_explains_at_least_half_the_variance(
    spark, folder, scaled
):
    _, labels, actual_costs = map(
        np.array,
        zip(
            *sorted(collect_tuples(clusters.kmeans_clusters(spark, folder))),
            strict=True,
        ),
    )
    costs = squared_distances_to_means(scaled, labels)
    assert np.allclose(actual_costs, costs[labels, np.arange(len(labels))])
    assert (costs.argmin(axis=0) == labels).mean() >= 0.99
    assert actual_costs.sum() <= (scaled**2).sum() / 2


def test_kmodes_reaches_a_fixed_point(spark, folder, specimens):
    ids, labels, modes, actual_costs = zip(
        *collect_tuples(clusters.kmodes_clusters(spark, folder)), strict=True
    )
    categorical_rows = [
        [specimens[key][column] for column in CATEGORIES] for key in ids
    ]
    costs = mismatches_with_modes(
        categorical_rows, labels, dict(zip(labels, modes, strict=True))
    )
    assert sorted(ids) == sorted(specimens) and len(set(map(tuple, modes))) == 5
    assert (
        list(actual_costs)
        == costs[labels, np.arange(len(ids))].tolist()
        == costs.min(axis=0).tolist()
    )


def test_kprototypes_converges(spark, folder, specimens):
    ids, labels, modes, actual_costs, gammas = zip(
        *collect_tuples(clusters.kprototypes_clusters(spark, folder)), strict=True
    )
    numeric_rows = np.array(
        [[specimens[key][column] for column in SIZES] for key in ids]
    )
    categorical_rows = [
        [specimens[key][column] for column in CATEGORIES] for key in ids
    ]
    assert gammas[0] == pytest.approx(numeric_rows.std(axis=0).mean() / 2)
    costs = squared_distances_to_means(numeric_rows, np.array(labels))
    costs += gammas[0] * mismatches_with_modes(
        categorical_rows, labels, dict(zip(labels, modes, strict=True))
    )
    assert np.allclose(actual_costs, costs[labels, np.arange(len(ids))])
    assert (costs.argmin(axis=0) == labels).mean() >= 0.99


def test_connected_components_merges_long_paths_across_small_tasks(spark):
    edges_df = (
        spark.range(600)
        .filter("id != 299")
        .selectExpr("id AS a", "id + 1 AS b")
        .repartition(8, "a")
    )
    components = group_by_first_column(
        [
            (component, node)
            for node, component in collect_tuples(
                connected_components(edges_df, edges_per_task=150)
            )
        ]
    )
    assert sorted(sorted(np.ravel(nodes)) for nodes in components.values()) == [
        list(range(300)),
        list(range(300, 601)),
    ]


def test_dbscan_matches_brute_force(spark, folder, specimens):
    points = {
        key: np.array([row["pos_x"], row["pos_y"]], dtype=float)
        for key, row in specimens.items()
    }
    ids = [key for key, point in points.items() if np.isfinite(point).all()]
    expected = brute_force.dbscan(ids, np.array([points[key] for key in ids]), 0.5, 5)
    assert_rows(clusters.dbscan_clusters(spark, folder), expected)


def test_hdbscan_approximates_brute_force(spark, folder, scaled):
    ids, labels, strengths = map(
        np.array,
        zip(
            *sorted(collect_tuples(clusters.hdbscan_clusters(spark, folder))),
            strict=True,
        ),
    )
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    min_size = max(5, len(ids) // 100)
    expected_labels = brute_force.hdbscan(
        lambda index: 1 - unit_vectors @ unit_vectors[index], len(ids), min_size
    )
    assert brute_force.adjusted_rand(labels, expected_labels) >= 0.85
    assert ((strengths > 0) == (labels != -1)).all()
    for label in set(labels) - {-1}:
        in_cluster = labels == label
        assert (
            in_cluster.sum() >= min_size
            and ids[in_cluster].min() == label
            and strengths[in_cluster].max() == 1
        )


@pytest.fixture
def upload(tmp_path):
    templates = [("1.0", "tin", "small dull cup"), ("9.0", "oak", "large carved chest")]
    lines = [
        f"{templates[n % 2][0]}{n:02},{templates[n % 2][1]},{templates[n % 2][2]}"
        for n in range(40)
    ]
    (tmp_path / "in.csv").write_text("\n".join(["size.cm,stuff,note", *lines]))
    return str(tmp_path / "in.csv")
