"""Fit the segmentation and anomaly models once, then apply them to later ledger snapshots."""

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.errors import MissingInputError
from ledgerlens.functions.arrays import vector_to_columns
from ledgerlens.models.isolation_forest import IsolationForest, fit_forest
from ledgerlens.models.kmeans import assign_clusters, point_set, refine
from ledgerlens.models.stored_centres import InitialCentroids
from ledgerlens.models.weights import load_weights, weights_to_table
from ledgerlens.operators.features import FEATURES
from ledgerlens.operators.scaling import Scaling, fit_scaling
from ledgerlens.plans.networks import stored_autoencoder, train_autoencoder
from ledgerlens.scratch import materialize
from ledgerlens.session import run_concurrently
from ledgerlens.settings import Settings
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.scores import SCORE_COLUMNS

SCALING = "scaling"
CENTRES = "centres"
FOREST = "forest"
FITTED_LABELS = "fitted_labels"
SAVED_MODELS = (SCALING, CENTRES, FOREST, "weights_ae", FITTED_LABELS)
CUSTOMER_SCORES = "customer_scores"


def fit_models(
    features: DataFrame,
    initial_centroids: InitialCentroids,
    model_dir: OutputFolder,
    settings: Settings = Settings(),
) -> None:
    """Fit and save the scaler, k-means centroids and labels, isolation forest and autoencoder."""
    spark = model_dir.spark
    scaler, feature_values = fit_scaling(features, FEATURES)
    points = materialize(scaler.apply(feature_values))
    train_autoencoder(points.frame, model_dir, settings)

    def fit_and_save_kmeans() -> None:
        with point_set(points.frame) as cached_points:
            (result,) = refine(cached_points, [initial_centroids.centres])
        tensors = {
            "centres": result.centres,
            "labels": np.array([initial_centroids.labels], float),
        }
        assignments = assign_clusters(
            points.frame, result.centres, initial_centroids.labels
        )
        model_dir.write_table(CENTRES, weights_to_table(spark, tensors).coalesce(1))
        model_dir.write_table(FITTED_LABELS, assignments.select("customerid", "label"))

    def fit_and_save_forest() -> None:
        forest = fit_forest(points, settings.forest, settings.seed)
        model_dir.write_table(FOREST, forest.to_table(spark).coalesce(1))

    run_concurrently(spark, [fit_and_save_kmeans, fit_and_save_forest])
    model_dir.write_table(SCALING, scaler.to_table(spark).coalesce(1))


def score_with_models(
    features: DataFrame, model_dir: OutputFolder, outputs: OutputFolder
) -> DataFrame:
    """Write and return every customer's z-scores, segment and anomaly scores, without refitting.

    ``previous_label`` is the customer's segment at training time, or null for a new customer.
    """
    if missing := [name for name in SAVED_MODELS if not model_dir.has(name)]:
        raise MissingInputError(
            f"{model_dir.location} lacks the saved models {missing}"
        )
    scaler = Scaling.load(model_dir.read_table(SCALING))
    tensors = load_weights(model_dir.read_table(CENTRES), ["centres", "labels"])
    labels = tensors["labels"].ravel().astype(int).tolist()
    assignments = assign_clusters(
        scaler.apply(features), tensors["centres"], labels
    ).drop("centre")
    z_scores = vector_to_columns("point", len(scaler.moments), "z", start=1)
    forest = IsolationForest.load(model_dir.read_table(FOREST))
    forest_scored = forest.transform(assignments.select("*", *z_scores))
    previous_labels = model_dir.read_table(FITTED_LABELS).withColumnRenamed(
        "label", "previous_label"
    )
    scored = (
        stored_autoencoder(model_dir)
        .transform(forest_scored)
        .join(previous_labels, "customerid", "left")
    )
    columns = [
        scored.colRegex(r"`z\d+`"),
        "label",
        "distance",
        "previous_label",
        *SCORE_COLUMNS,
    ]
    return outputs.write_table(CUSTOMER_SCORES, scored.select("customerid", *columns))
