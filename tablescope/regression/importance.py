"""Feature importance ranking with gradient-boosted trees."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.numeric import finite
from tablescope.operators.columns import require_numeric
from tablescope.runtime.batches import CachedRows
from tablescope.runtime.sizing import create_small_dataframe
from tablescope.runtime.storage import shared_folder

MAX_TREES = 1_000

# Impute missing features with a very low sentinel so that trees can split those rows off.
_MISSING_SENTINEL = -1e300
_GBT_PARAMS = {
    "maxDepth": 5,
    "maxBins": 128,
    "minInstancesPerNode": 5,
    "stepSize": 0.15,
    "validationTol": 0.001,
}


def rank_features(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    is_training: Column,
    display_names: Mapping[str, str] | None = None,
    top_n: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the `top_n` features of a gradient-boosted model with `position` and `importance`, breaking ties by name.

    The model is fitted on all `n_rows` training rows with a finite target, including rows with missing features.
    The held-out rows are used for early stopping. A feature's importance is its share of the model's total
    reduction in squared error; importances are uniform if there is no reduction. `display_names` optionally maps
    any of the `n_features` columns to the name used in the output.
    """
    require_numeric(df, [*features, target])
    if not features:
        raise ValueError("There are no features to rank")
    inputs = array_to_vector(
        F.array(
            *(F.coalesce(finite(name), F.lit(_MISSING_SENTINEL)) for name in features)
        )
    )
    dataset = df.select(
        inputs.alias("features"),
        finite(target).alias("label"),
        (~is_training).alias("held_out"),
    )
    with CachedRows(dataset.filter("label IS NOT NULL")) as cached:
        train_df = cached.rows.filter("NOT held_out")
        n_rows, mean, stddev = train_df.agg(
            F.count("*"), F.avg("label"), F.stddev_pop("label")
        ).first()
        gains = np.zeros(len(features))
        if stddev:
            gains = _feature_gains(
                cached.rows.withColumn("label", (F.col("label") - mean) / stddev), seed
            )
    importances = (
        gains / gains.sum()
        if gains.any()
        else np.full(len(features), 1 / len(features))
    )
    names = [(display_names or {}).get(name, name) for name in features]
    ranked = sorted(
        zip(names, importances.tolist(), strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )[:top_n]
    rows = [
        (position, *pair, len(features), n_rows)
        for position, pair in enumerate(ranked, start=1)
    ]
    schema = (
        "position int, feature string, importance double, n_features int, n_rows bigint"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def _feature_gains(df: DataFrame, seed: int) -> np.ndarray:
    """Return each feature's reduction in squared error on the training set. Labels must be standardised."""
    train_df = df.filter("NOT held_out")
    if df.filter("held_out").isEmpty():
        df = train_df.union(train_df.withColumn("held_out", F.lit(True)))
    # MLlib only truncates lineage during a long fit if a checkpoint directory is set.
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    model = GBTRegressor(
        maxIter=MAX_TREES, validationIndicatorCol="held_out", seed=seed, **_GBT_PARAMS
    ).fit(df)
    if model.getNumTrees == MAX_TREES:
        raise RuntimeError(f"The error was still falling after {MAX_TREES:,} trees")
    # MLlib's built-in importances ignore shrinkage on later trees, so weight each tree by its loss reduction.
    loss_reductions = -np.diff([1.0, *model.evaluateEachIteration(train_df, "squared")])
    return np.maximum(loss_reductions, 0) @ np.array(
        [tree.featureImportances.toArray() for tree in model.trees]
    )
