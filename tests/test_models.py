"""Tests that validate models against NumPy, brute-force search and held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from petalworks import FLOWERS
from petalworks.functions.literals import create_literal_df
from petalworks.learning import clustering
from petalworks.learning.classifier import GaussianClassifier
from petalworks.learning.linear import (
    compute_principal_components,
    fit_linear_regression,
)
from petalworks.learning.neighbours import nearest_neighbours, route_queries
from petalworks.operators.features import add_derived, add_interactions, add_totals
from petalworks.plans import models
from petalworks.plans.selections_sql import (
    MEASURES_PLAUSIBLE,
    READINGS,
    SAMPLES,
    SPECIES,
    TRAINING_ROWS,
)
from tests.support import assert_rows_equal, collect_rows, run_sql

MEASURES = list(FLOWERS.measures)
POINT_SCHEMA = "x double, y double, label string"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(other_points), axis=2
    )


def mean_log_likelihood(points, weights, means, covariances) -> float:
    weighted_log_probs = []
    for weight, mean, covariance in zip(weights, means, covariances, strict=True):
        mahalanobis_sq = (
            (points - mean) @ np.linalg.inv(covariance) * (points - mean)
        ).sum(axis=1)
        weighted_log_probs.append(
            np.log(weight)
            - (mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.logaddexp.reduce(weighted_log_probs).mean()


@pytest.fixture
def training(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, f"FROM {TRAINING_ROWS}").to_pandas()


@pytest.fixture
def new_samples(data_dir) -> pd.DataFrame:
    query = f"SELECT *, {SPECIES} AS species FROM {SAMPLES} WHERE {MEASURES_PLAUSIBLE} ORDER BY 1"
    return run_sql(data_dir, query).to_pandas()


def test_k_means_converges_with_inertia_no_worse_than_species_grouping(
    spark, data_dir, training
):
    result = to_pandas(models.cluster_flowers(spark, data_dir))
    assert_rows_equal(
        result[list(FLOWERS.key)].values, training[list(FLOWERS.key)].values
    )
    scaled = (result[MEASURES] - result[MEASURES].mean()) / result[MEASURES].std()

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(result["cluster"]).mean()
    assert list(centroids.index) == [0, 1, 2]
    assert centroids["petal_length_cm"].is_monotonic_increasing
    assert compute_inertia(result["cluster"]) <= compute_inertia(result["species"])
    assert (
        distances(scaled, centroids).argmin(axis=1) == result["cluster"]
    ).mean() >= 0.99


@pytest.mark.parametrize(
    ("values", "labels", "expected"),
    [
        ([0.1], "a", [0]),
        ([0.1, 0.1, 0.1], "abc", [0, 0, 0]),
        ([0.1, 0.1, 0.7], "abb", [0, 0, 1]),
        ([0.1, 0.2, 0.7], "aaa", [0, 1, 2]),
        ([1.0, 2.0, 2.0, 3.0], "abca", [0, 1, 1, 2]),
    ],
)
def test_k_means_assigns_one_cluster_per_distinct_point_up_to_k(
    spark, values, labels, expected
):
    df = create_literal_df(
        spark,
        [(x, 1.0, label) for x, label in zip(values, labels, strict=True)],
        POINT_SCHEMA,
    )
    clustered_df = clustering.k_means(df, ["x", "y"], "label", 3, order_by="x")
    assert_rows_equal(
        clustered_df.select("x", "cluster"), zip(values, expected, strict=True)
    )


def test_gaussian_mixture_has_valid_parameters(spark, data_dir):
    result = to_pandas(models.fit_gaussian_mixture(spark, data_dir))
    assert list(result["component"]) == [0, 1, 2]
    assert result["mean_petal_length_cm"].is_monotonic_increasing
    assert (result["weight"] > 0).all()
    assert result["weight"].sum() == pytest.approx(1)
    for covariance in np.stack(result["covariance"]).reshape(3, 4, 4):
        assert (covariance == covariance.T).all()
        assert np.linalg.eigvalsh(covariance)[0] > 0


def test_gaussian_mixture_likelihood_is_no_worse_than_per_species_baseline(
    spark, typical_dir
):
    result = to_pandas(models.fit_gaussian_mixture(spark, typical_dir))
    training_rows = run_sql(typical_dir, f"FROM {TRAINING_ROWS}").to_pandas()
    species_points = [
        group[MEASURES].to_numpy() for _, group in training_rows.groupby("species")
    ]
    baseline_params = zip(
        *(
            (len(s) / len(training_rows), s.mean(axis=0), np.cov(s.T, bias=True))
            for s in species_points
        ),
        strict=True,
    )
    fitted_params = (
        result["weight"],
        result.filter(like="mean_").to_numpy(),
        np.stack(result["covariance"]).reshape(3, 4, 4),
    )
    points = training_rows[MEASURES].to_numpy()
    assert mean_log_likelihood(points, *fitted_params) >= mean_log_likelihood(
        points, *baseline_params
    )


def test_gaussian_mixture_returns_all_components_for_single_point(spark):
    mixture = clustering.gaussian_mixture(
        create_literal_df(spark, [(1.0, 2.0, "a")], POINT_SCHEMA),
        ["x", "y"],
        "label",
        3,
    )
    assert sum(component.weight for component in mixture) == pytest.approx(1)
    assert [
        np.linalg.eigvalsh(component.covariance)[0] > 0 for component in mixture
    ] == [True] * 3


def test_principal_components_are_eigenvectors_of_correlation_matrix(
    spark, data_dir, training
):
    result = to_pandas(models.principal_components(spark, data_dir))
    loadings = result.filter(like="loading_").to_numpy()
    variances = result["variance"].to_numpy()
    assert list(result["component"]) == [1, 2, 3, 4]
    assert result["variance"].is_monotonic_decreasing
    np.testing.assert_allclose(result["explained_share"], variances / 4)
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(
        loadings.T * variances @ loadings, training[MEASURES].corr(), atol=1e-12
    )
    assert (loadings.max(axis=1) >= -loadings.min(axis=1)).all()


def test_principal_components_are_empty_with_constant_column(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("double(id) AS x", "0.1D AS y")
    assert compute_principal_components(df, ["x", "y"]).isEmpty()


def test_regression_matches_least_squares(spark, data_dir, training):
    terms = {
        "intercept": np.ones(len(training)),
        **{measure: training[measure] for measure in MEASURES[:3]},
        "sepal_length_x_petal_length": training["sepal_length_cm"]
        * training["petal_length_cm"],
        "is_versicolor": training["target"] == 1,
        "is_virginica": training["target"] == 2,
    }
    design_matrix = np.column_stack(list(terms.values()))
    petal_width = training["petal_width_cm"].to_numpy()
    coefficients = np.linalg.lstsq(design_matrix, petal_width)[0]
    rmse = np.sqrt(np.mean((design_matrix @ coefficients - petal_width) ** 2))
    expected = [
        (term, value, len(training), rmse)
        for term, value in zip(terms, coefficients, strict=True)
    ]
    assert_rows_equal(models.petal_width_regression(spark, data_dir), expected)


def test_regression_handles_collinear_and_constant_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "2 * id AS b", "7 AS c", "3 + 4 * id AS y"
    )
    coefs = {
        term: value
        for term, value, _, _ in collect_rows(
            fit_linear_regression(df, "y", ["a", "b", "c"])
        )
    }
    assert (
        coefs["intercept"],
        coefs["a"] + 2 * coefs["b"],
        coefs["c"],
    ) == pytest.approx((3, 4, 0))


def test_imputation_matches_least_squares_per_species(spark, data_dir, training):
    columns = ", ".join(["measurement_id", "species", *MEASURES])
    readings = run_sql(data_dir, f"SELECT {columns} FROM {READINGS}")
    expected = []
    for measurement_id, species, *values in collect_rows(readings):
        observed = [value for value in values if value is not None]
        if (
            species is None
            or len(observed) != 3
            or not all(0 < value < 20 for value in observed)
        ):
            continue
        missing_column = MEASURES[values.index(None)]
        species_rows = training.loc[training["species"] == species, MEASURES]
        design_matrix = np.column_stack(
            [np.ones(len(species_rows)), species_rows.drop(columns=missing_column)]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(
            design_matrix, species_rows[missing_column].to_numpy()
        )
        expected.append(
            (
                measurement_id,
                species,
                missing_column,
                coefficients @ [1, *observed] if rank == 4 else None,
            )
        )
    assert expected
    assert_rows_equal(models.impute_missing_measures(spark, data_dir), expected)


def test_saved_classifier_is_as_accurate_as_nearest_centroid_baseline(
    spark, data_dir, training, new_samples
):
    result = to_pandas(
        models.train_species_classifier(spark, data_dir).orderBy("sample_id")
    )
    assert list(result["sample_id"]) == list(new_samples["sample_id"])
    assert result["probability"].between(1 / 3, 1).all()
    centroids = training.groupby("species")[MEASURES].mean()
    baseline_predictions = centroids.index[
        distances(new_samples[MEASURES], centroids).argmin(axis=1)
    ]
    true_labels = new_samples["species"]
    accuracy = (result["predicted_species"] == true_labels)[true_labels.notna()].mean()
    assert (
        accuracy
        >= (baseline_predictions == true_labels)[true_labels.notna()].mean() - 0.02
    )


def test_mislabelled_rows_are_flagged_exactly_once(spark, tmp_path):
    rng = np.random.default_rng(2)
    true_labels = np.arange(900) % 3
    readings = pd.DataFrame(
        rng.normal(3 + 2 * true_labels[:, None], 0.2, (900, 4)), columns=MEASURES
    )
    readings = readings.assign(measurement_id=np.arange(900), target=true_labels)
    readings.loc[[0, 2], "target"] = 1
    pd.concat([readings, readings[:5]]).to_parquet(
        tmp_path / "iris_measurements.parquet"
    )
    assert_rows_equal(
        models.suspect_labels(spark, str(tmp_path)).drop("probability"),
        [(0, "versicolor", "setosa"), (2, "versicolor", "virginica")],
    )


def test_classifier_trained_on_single_row_predicts_with_probability_one(spark):
    df = create_literal_df(spark, [(1.0, 2.0, "only")], POINT_SCHEMA)
    model = GaussianClassifier.train(df, ["x", "y"], "label")
    outlier_df = create_literal_df(spark, [(900.0, 0.0)], "x double, y double")
    assert collect_rows(model.predict(outlier_df, "guess")) == [
        (900.0, 0.0, "only", 1.0)
    ]


def test_nearest_neighbour_species_matches_brute_force(
    spark, data_dir, training, new_samples
):
    result = to_pandas(
        models.nearest_neighbour_species(spark, data_dir).orderBy("sample_id")
    )
    unlabelled = new_samples[new_samples["species"].isna()]
    neighbours = result.filter(like="neighbour_")
    assert list(result["sample_id"]) == list(unlabelled["sample_id"])
    assert set(map(tuple, neighbours.values)) <= set(
        map(tuple, training[list(FLOWERS.key)].values)
    )
    differences = unlabelled[MEASURES].to_numpy() - neighbours.iloc[:, :4].to_numpy()
    np.testing.assert_allclose(result["distance"], np.linalg.norm(differences, axis=1))
    min_distances = distances(unlabelled[MEASURES], training[MEASURES]).min(axis=1)
    np.testing.assert_allclose(result["distance"], min_distances)


@pytest.mark.parametrize("task_rows", [150, 500_000])
def test_nearest_neighbours_are_exact_with_ties_dense_clusters_and_distant_queries(
    spark, task_rows
):
    rng = np.random.default_rng(1)
    point_cloud = rng.normal(size=(2000, 3)).round(1)
    dense_cluster = rng.normal(5, 1e-4, size=(1000, 3))
    collinear_points = np.column_stack([np.zeros((500, 2)), rng.random(500)])
    candidates = np.unique(
        np.vstack([point_cloud, dense_cluster, collinear_points]) + 0.0, axis=0
    )
    queries = np.vstack(
        [point_cloud[:50], rng.normal(0, 9, size=(300, 3)), np.full((400, 3), 4.9)]
    )
    coordinate_schema = "x double, y double, z double"
    neighbours_df = nearest_neighbours(
        create_literal_df(
            spark,
            ((i, *q) for i, q in enumerate(queries)),
            f"id int, {coordinate_schema}",
        ),
        create_literal_df(spark, candidates, coordinate_schema),
        ["x", "y", "z"],
        "id",
        task_rows,
    )
    expected = distances(queries, candidates).min(axis=1)
    np.testing.assert_allclose(
        to_pandas(neighbours_df.orderBy("id"))["distance"], expected, rtol=1e-12
    )


def test_tile_size_and_query_replication_stay_bounded_as_candidates_grow_tenfold(spark):
    def make_points_df(row_count, salt):
        coordinate_exprs = (
            f"xxhash64(id, '{axis}', {salt}) / 1e19D AS {axis}" for axis in "xyz"
        )
        return spark.range(row_count).selectExpr(*coordinate_exprs)

    replication_factors = []
    for candidate_count in (40_000, 400_000):
        queries = make_points_df(2000, salt=1)
        candidates = make_points_df(candidate_count, salt=0)
        tiling, routed_queries = route_queries(
            queries, candidates, list("xyz"), 1500, levels_at_once=3
        )
        tile_ids = tiling.reach(
            to_pandas(candidates).to_numpy(), np.zeros(candidate_count)
        )[1]
        assert tiling.depth > 3 and np.bincount(tile_ids).max() < 2 * 1500
        replication_factors.append(routed_queries.count() / 2000)
    assert replication_factors[1] < 1.2 * replication_factors[0] < 2.2


def test_feature_importance_covers_engineered_features(spark, data_dir):
    result = to_pandas(models.feature_importance(spark, data_dir))
    assert set(result["feature"]) == set(models.FEATURE_SETS["engineered"])
    assert result["impurity_importance"].is_monotonic_decreasing
    assert result["impurity_importance"].sum() == pytest.approx(1)
    assert (result["held_out_accuracy"] > 0.9).all()


@pytest.mark.parametrize(
    "job",
    [
        models.cluster_flowers,
        models.fit_gaussian_mixture,
        models.principal_components,
        models.petal_width_regression,
        models.impute_missing_measures,
        models.train_species_classifier,
        models.nearest_neighbour_species,
        models.tune_species_classifier,
        models.feature_importance,
    ],
)
def test_empty_training_data_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
