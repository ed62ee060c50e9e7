"""Tests for fitted encoders on unseen rows and for dimensionality reduction against NumPy."""

import numpy as np
import pytest
from tablescope.plans import features
from tests.support import query_duckdb, assert_rows, read_records, collect_tuples


def test_truncated_svd_is_close_to_optimal_rank_50_approximation(spark, folder):
    ids, terms, weights = zip(
        *query_duckdb(folder, features.TFIDF_WEIGHTS_SQL)[1], strict=True
    )
    projections = dict(collect_tuples(features.truncated_svd(spark, folder)))
    tfidf_matrix = np.zeros((len(projections), len(set(terms))))
    tfidf_matrix[
        np.searchsorted(sorted(projections), ids),
        np.unique(terms, return_inverse=True)[1],
    ] = weights
    optimal_energy = np.linalg.eigvalsh(tfidf_matrix @ tfidf_matrix.T)[-50:].sum()
    component_energy = (np.array(list(projections.values())) ** 2).sum(axis=0)
    assert len(component_energy) == 50 and (np.diff(component_energy) <= 0).all()
    assert 0.98 * optimal_energy <= component_energy.sum() <= optimal_energy + 1e-9
    assert not any(
        any(projections[review_id]) for review_id in projections.keys() - set(ids)
    )


def test_embeddings_are_l2_normalized_encoder_outputs(spark, folder):
    expected = {}
    for review in read_records(folder, "reviews"):
        counts = np.bincount(
            [
                ord(c) % 32
                for c in f"{review['product'] or ''} {review['review'] or ''}"
            ],
            minlength=32,
        )
        expected[review["review_id"]] = (counts / np.linalg.norm(counts)).tolist()
    assert_rows(
        features.embed_review_text(spark, folder),
        list(expected.items()),
        tolerance=1e-6,
    )


def test_pca_projection_matches_numpy(spark, folder):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], dtype=float)
        for row in read_records(folder, "embeddings")
    }
    unit_vectors = {
        key: v / np.linalg.norm(v)
        for key, v in vectors.items()
        if len(v) == 64 and 0 < np.abs(v).sum() < np.inf
    }
    centered = np.array(list(unit_vectors.values())) - np.mean(
        list(unit_vectors.values()), axis=0
    )
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centered, full_matrices=False).Vh[:2]
    ]
    expected = [
        (key, *coords)
        for key, coords in zip(unit_vectors, centered @ np.transpose(axes), strict=True)
    ]
    assert_rows(features.pca_projection(spark, folder), expected, tolerance=1e-7)
