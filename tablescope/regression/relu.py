"""Single-neuron ReLU regression, `max(0, w @ x + b)`, trained with full-batch updates."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import column
from tablescope.functions.protected import relu
from tablescope.regression.scoring import training_rows
from tablescope.runtime.batches import CachedRows, to_numpy_columns
from tablescope.sources.versions import VersionStore

# Maximum number of values computed per pass, which bounds the size of each task's result.
_VALUES_PER_PASS = 1 << 21
_MAX_WAYPOINTS = 1_024
_MAX_ANGLE = 0.01


@dataclass(frozen=True)
class ReluModel:
    """A fitted ReLU regression model with per-feature weights and a bias."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        learning_rate: float = 0.01,
        iterations: int = 1_000,
        tolerance: float = 0.001,
    ) -> "ReluModel":
        """Fit the model from zero weights with `iterations` updates of `learning_rate * mean(error * feature)`.

        Training avoids scanning the data on every iteration. The moment matrix used in an update depends only on
        which rows activate the neuron, which in turn depends only on the direction of the weight vector. Each pass
        therefore computes the active rows' moments at many waypoints along the predicted weight trajectory, and
        the iterations are replayed on these small matrices. This repeats until every step has used a direction
        within a small angle of its own. The approximation error is roughly that angle squared times the target's
        RMS, so the angle is chosen to keep the error below `tolerance`, which is in the target's units. A tolerance
        of 0 disables the approximation.
        """
        if learning_rate <= 0 or iterations < 0 or tolerance < 0:
            raise ValueError(
                "The learning rate must be positive and the iterations and tolerance not negative"
            )
        dim = len(features) + 1
        with CachedRows(training_rows(df, features, target)) as cached:
            gram = cached.total(_moments, (dim + 1, dim + 1))
            n_rows = max(gram[0, 0], 1)
            target_rms = np.sqrt(gram[dim, dim] / n_rows) or 1
            max_angle = min(np.sqrt(tolerance / target_rms), _MAX_ANGLE)
            state = _GradientDescentState(
                gram[:dim, :dim] / n_rows,
                gram[dim, :dim] / n_rows,
                learning_rate,
                max_angle,
            )
            while state.steps < iterations:
                waypoints = state.advance(iterations)
                if len(waypoints):
                    active_grams = cached.total(
                        partial(_active_moments, waypoints), (len(waypoints), dim, dim)
                    )
                    state.learn(waypoints, active_grams / n_rows)
        bias, *weights = state.weights.tolist()
        return cls(dict(zip(features, weights, strict=True)), bias)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ReluModel":
        """Load the latest model version from `folder`."""
        return cls(**VersionStore(spark, folder).require())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in `folder`."""
        VersionStore(spark, folder).publish(vars(self))

    def prediction(self) -> Column:
        """Return a column expression for the model's non-negative prediction."""
        return relu(
            sum(
                (column(name) * weight for name, weight in self.weights.items()),
                F.lit(self.bias),
            )
        )


class _GradientDescentState:
    """Optimiser state: the weights after `steps` committed updates, and moments along the predicted trajectory."""

    def __init__(
        self,
        moments: np.ndarray,
        xy_mean: np.ndarray,
        learning_rate: float,
        tolerance: float,
    ):
        self.weights = np.zeros(len(xy_mean))
        self.steps = 0
        self._moments = moments
        self._pull = xy_mean
        self._rate = learning_rate
        self._tolerance = tolerance
        # Angles are measured between pre-activation vectors over all rows, so they are invariant to feature scale.
        eigenvalues, eigenvectors = np.linalg.eigh(moments)
        self._whiten = eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
        self._bearings = np.empty((0, len(xy_mean)))
        self._active = np.empty((0, *moments.shape))

    def learn(self, waypoints: np.ndarray, active_moments: np.ndarray) -> None:
        self._bearings, self._active = (
            np.array([self._bearing(waypoint) for waypoint in waypoints]),
            active_moments,
        )

    def advance(self, iterations: int) -> np.ndarray:
        """Commit the steps covered by the cached moments and return the predicted weights to evaluate next."""
        max_waypoints = int(
            np.clip(_VALUES_PER_PASS // self._moments.size, 1, _MAX_WAYPOINTS)
        )
        weights = self.weights
        waypoints = []
        last_direction = None
        for step in range(self.steps, iterations):
            direction = self._bearing(weights)
            active_moments, angle = self._nearest(direction)
            # After the first step outside the tolerance the trajectory is an estimate, so space waypoints more densely.
            drift = (
                2 * np.linalg.norm(direction - last_direction) if waypoints else angle
            )
            if drift > self._tolerance:
                waypoints.append(weights)
                last_direction = direction
            weights = weights + self._rate * (self._pull - active_moments @ weights)
            diverged = not np.abs(weights).max() < 1e100
            if diverged and not waypoints:
                raise ValueError(
                    "Training diverged; lower the learning rate or scale the features"
                )
            if not waypoints:
                self.weights, self.steps = weights, step + 1
            if diverged or len(waypoints) == max_waypoints:
                break
        return np.array(waypoints)

    def _bearing(self, weights: np.ndarray) -> np.ndarray:
        whitened = weights @ self._whiten
        return whitened / (np.linalg.norm(whitened) or 1)

    def _nearest(self, direction: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the cached moments of the waypoint nearest to `direction`, and the angle to that waypoint."""
        if not direction.any():
            return self._moments, 0.0
        if not len(self._bearings):
            return self._moments, np.inf
        angles = np.linalg.norm(self._bearings - direction, axis=1)
        return self._active[angles.argmin()], angles.min()


def _with_bias_row(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch to a matrix with a bias row of ones, one row per feature and a final target row."""
    return np.stack([np.ones(batch.num_rows), *to_numpy_columns(batch)])


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    values = _with_bias_row(batch)
    return values @ values.T


def _active_moments(waypoints: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    inputs = _with_bias_row(batch)[:-1]
    return np.array(
        [(inputs * (weights @ inputs > 0)) @ inputs.T for weights in waypoints]
    )
