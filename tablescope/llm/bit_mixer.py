"""Online logistic mixing of bit predictions, refined by an adaptive probability map (Mahoney 2005).

All log odds refer to the observed bit. Mixing and refinement are both symmetric in sign, so the probabilities of a bit
and its complement always sum to 1.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablescope.llm.bit_predictors import (
    END,
    HISTORY_BYTES,
    LOGIT_STEPS,
    NUM_GATES,
    unpack_log_odds,
)
from tablescope.llm.context_tables import Predictions
from tablescope.llm.packs import pack, unpack
from tablescope.runtime.batches import CachedRows

EXAMPLE_SCHEMA = "gate bigint, odds binary, weights binary"
# The probability map is piecewise linear through 0, with knots at these log odds, and is constant beyond the last.
KNOTS = (1, 3, 7, 16)
FIRST_STRETCH, LONGEST_STRETCH = 8, 256
MAX_STEP, MAX_GAIN = 0.1, 3
# Every bit updates the same few gains, so they use a lower learning rate than the weights.
MAP_RATE = 1 / 64

_BYTES_AT_ONCE = 1 << 14
_EXAMPLES_AT_ONCE = 1 << 13
_FACTORS_PER_LOG = 32
_CAPS = np.array(KNOTS, np.float32)[:, None, None]
# Strength of the L2 penalty that pulls each parameter towards its default, as an equivalent number of observed bits.
_PRIOR_STRENGTH = 50
_SETTLED, _MAX_PASSES = 0.01, 200


def iter_chunk_schedule() -> Iterator[tuple[int, int, float]]:
    """Yield the start and size of each text chunk, and the learning rate multiplier for the update that follows it."""
    start = 0
    while True:
        size = min(max(start, FIRST_STRETCH), LONGEST_STRETCH)
        yield start, size, max((1 + start / LONGEST_STRETCH) ** -0.5, 0.25)
        start += size


@dataclass(frozen=True)
class Mixer:
    """Initial parameters for every text: `weights` by predictor, gate and bit position, and probability map `gains`.

    The map clips the mixed log odds at each of the `KNOTS` and sums the results, weighted by the gains. This lets it
    correct overconfidence in one range and underconfidence in another.
    """

    weights: np.ndarray
    gains: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, n_predictors: int) -> "Mixer":
        """Fit the weights, then the gains, to minimise the code length of materialized `EXAMPLE_SCHEMA` rows.

        Both are small logistic regressions, solved by Newton's method from sums over all examples.
        If there are no examples, all predictors get equal weight.
        """
        uniform_weights = np.full((NUM_GATES * 8, n_predictors), 1 / n_predictors)
        with CachedRows(examples, keep=False) as rows:
            weights = (
                _minimise_loss(rows, _weight_sums, uniform_weights)
                .T.reshape(n_predictors, NUM_GATES, 8)
                .astype(np.float32)
            )
            gains = _minimise_loss(
                rows, partial(_gain_sums, weights), np.eye(len(KNOTS))[-1:]
            )
        return cls(weights, gains.ravel().clip(-MAX_GAIN, MAX_GAIN).astype(np.float32))

    def code_lengths(
        self, texts: Predictions, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code length in bits and the length in bytes of each encoded text.

        Each text has its own weights and gains, updated by a gradient step after every chunk of `iter_chunk_schedule`.
        Texts are processed in batches, longest first.
        """
        ends = np.flatnonzero(texts.data == END) + 1
        lengths = np.diff(ends, prepend=-HISTORY_BYTES) - HISTORY_BYTES
        order = np.argsort(-lengths, stable=True)
        starts = (ends - lengths)[order]
        stops = ends[order]
        weights = self.weights[:, None].repeat(len(ends), axis=1)
        gains = np.tile(self.gains, (len(ends), 1))
        bits = 8.0 * lengths[order]
        for start, size, decay in iter_chunk_schedule():
            if not (n_active := np.count_nonzero(lengths > start)):
                return bits[np.argsort(order)], lengths
            n_batches = max(n_active * size // _BYTES_AT_ONCE, 1)
            for batch in (
                slice(i * n_active // n_batches, (i + 1) * n_active // n_batches)
                for i in range(n_batches)
            ):
                inputs, gates = _get_chunk_inputs(
                    texts, starts[batch] + start, stops[batch], size
                )
                bits[batch] += (
                    _score_chunk_and_update(
                        inputs,
                        gates,
                        weights[:, batch],
                        gains[batch],
                        learning_rate * decay,
                    )
                    - 8 * size
                )


def examples_of(_: pa.Table, cases: Predictions) -> pa.Table:
    """Convert a block of predicted cases to one `EXAMPLE_SCHEMA` row per gate, summing weights of identical inputs."""
    inputs = {f"odds_{predictor}": odds for predictor, odds in enumerate(cases.odds)}
    grouped = pa.table({**inputs, "gate": cases.gates, "n": cases.weights}).group_by(
        [*inputs, "gate"], use_threads=False
    )
    totals = grouped.aggregate([("n", "sum")])
    gate_tables = [
        totals.filter(totals["gate"].to_numpy() == gate) for gate in range(NUM_GATES)
    ]
    odds = [
        pack(np.concatenate([table[name] for name in inputs]).view(np.uint8))
        for table in gate_tables
    ]
    weights = [
        pack(table["n_sum"].to_numpy().astype(np.float32)) for table in gate_tables
    ]
    return pa.table({"gate": range(NUM_GATES), "odds": odds, "weights": weights})


def _get_chunk_inputs(
    texts: Predictions, starts: np.ndarray, stops: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantized log odds and the gates for `size` bytes from each start offset.

    Positions at or past a text's stop offset get log odds of 0, which contribute no gradient and cost one bit each.
    """
    odds = np.empty((len(texts.odds), len(starts), size), np.uint64)
    for predictor, predictor_odds in enumerate(texts.odds):
        odds[predictor] = _gather_windows(predictor_odds, starts, size)
    for text_idx in np.flatnonzero(starts + size > stops).tolist():
        odds[:, text_idx, stops[text_idx] - starts[text_idx] :] = 0
    return unpack_log_odds(odds), _gather_windows(texts.gates, starts, size)


def _gather_windows(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Gather `size` values from each start offset, using block copies if possible and padding with the last value."""
    windows = np.ndarray(
        max(len(values) - size + 1, 0),
        f"V{size * values.itemsize}",
        values,
        strides=values.strides,
    )
    try:
        return windows[starts].view(values.dtype).reshape(-1, size)
    except IndexError:
        return values.take(starts[:, None] + np.arange(size), mode="clip")


def _score_chunk_and_update(
    inputs: np.ndarray,
    gates: np.ndarray,
    weights: np.ndarray,
    gains: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Return the code length in bits of one chunk per text, and update each text's weights and gains in place."""
    n_predictors, n_texts = weights.shape[:2]
    rows = np.arange(n_texts)[:, None] * NUM_GATES + gates
    gate_weights = (
        (weights / LOGIT_STEPS)
        .reshape(n_predictors, -1, 8)
        .take(rows, axis=1, mode="clip")
    )
    logits = np.einsum(
        "pn,pn->n",
        gate_weights.reshape(n_predictors, -1),
        inputs.reshape(n_predictors, -1),
    )
    # Free or overwrite arrays as early as possible to keep the working set in the CPU cache.
    del gate_weights
    clipped = _clip_to_knots(logits := logits.reshape(n_texts, -1))
    inverse_odds = np.exp(
        np.matmul(-gains[:, None], clipped, out=logits[:, None])[:, 0], out=logits
    )
    inverse_probs = inverse_odds + 1
    errors = np.divide(inverse_odds, inverse_probs, out=inverse_odds)
    bits = _log2_sums(inverse_probs)
    gains += (learning_rate * MAP_RATE * (clipped @ errors[..., None])[..., 0]).clip(
        -MAX_STEP, MAX_STEP
    )
    gains.clip(-MAX_GAIN, MAX_GAIN, out=gains)
    del clipped, inverse_probs

    inputs *= errors.reshape(inputs.shape[1:])
    gate_mask = (
        (gates == np.arange(NUM_GATES, dtype=np.uint8)[:, None, None])
        .astype(np.float32)
        .swapaxes(0, 1)
    )
    weights += (learning_rate / LOGIT_STEPS * (gate_mask @ inputs)).clip(
        -MAX_STEP, MAX_STEP
    )
    return bits


def _log2_sums(factors: np.ndarray) -> np.ndarray:
    """Return the row-wise sum of the base-2 logarithms of `factors`, which must all be at least 1.

    Logarithms are expensive, so factors are multiplied in groups first. Rows where a product overflows fall back to
    one logarithm per factor.
    """
    with np.errstate(over="ignore"):
        products = factors.reshape(len(factors), _FACTORS_PER_LOG, -1).prod(axis=1)
    sums = np.log2(products, dtype=np.float64).sum(axis=1)
    if (overflows := np.isinf(sums)).any():
        sums[overflows] = np.log2(factors[overflows], dtype=np.float64).sum(axis=1)
    return sums


def _clip_to_knots(logits: np.ndarray) -> np.ndarray:
    """Clip rows of log odds to [-knot, knot] for each knot, stacking the results along a new middle axis."""
    return logits.clip(-_CAPS, _CAPS).swapaxes(0, 1)


def _minimise_loss(
    rows: CachedRows, sums: Callable[..., np.ndarray], prior: np.ndarray
) -> np.ndarray:
    """Fit one regression per row of `prior` by Newton's method, halving any step that does not reduce its loss."""
    n_models, n_params = prior.shape
    best, best_loss, trial = prior.copy(), np.full(n_models, np.inf), prior
    for _ in range(_MAX_PASSES):
        totals = rows.total(
            lambda batch, params=trial: _aggregate_sums(sums, params, batch),
            (n_models, 1 + n_params + n_params * n_params),
        )
        loss = totals[:, 0] + _PRIOR_STRENGTH / 2 * np.square(trial - prior).sum(axis=1)
        neg_gradient = totals[:, 1 : 1 + n_params] - _PRIOR_STRENGTH * (trial - prior)
        hessian = totals[:, 1 + n_params :].reshape(
            -1, n_params, n_params
        ) + _PRIOR_STRENGTH * np.eye(n_params)
        is_better = loss < best_loss
        steps = np.where(
            is_better[:, None],
            np.linalg.solve(hessian, neg_gradient[..., None])[..., 0],
            (trial - best) / 2,
        )
        best[is_better], best_loss[is_better] = trial[is_better], loss[is_better]
        trial = best + steps
        if np.abs(steps).max() < _SETTLED:
            return trial
    raise RuntimeError(f"The mixer had not settled after {_MAX_PASSES} passes")


def _aggregate_sums(
    sums: Callable[..., np.ndarray], trial: np.ndarray, examples: pa.RecordBatch
) -> np.ndarray:
    """Evaluate `sums` for each gate and bit position, and total the results per model (row of `trial`)."""
    n_models, n_params = trial.shape
    totals = np.zeros((NUM_GATES, 8, 1 + n_params + n_params * n_params))
    trial = trial.astype(np.float32)
    for gate, odds, counts in zip(
        examples["gate"].to_pylist(), examples["odds"], examples["weights"], strict=True
    ):
        counts = unpack(counts, np.float32)
        quantized_logits = (
            unpack(odds, np.int8).reshape(-1, len(counts) or 1, 8).transpose(2, 0, 1)
        )
        for batch in (
            slice(start, start + _EXAMPLES_AT_ONCE)
            for start in range(0, len(counts), _EXAMPLES_AT_ONCE)
        ):
            inputs = quantized_logits[..., batch].astype(np.float32, "C")
            inputs /= LOGIT_STEPS
            totals[gate] += sums(trial, gate, inputs, counts[batch])
    return totals.reshape(n_models, -1, totals.shape[-1]).sum(axis=1)


def _weight_sums(
    trial: np.ndarray, gate: int, inputs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return _logistic_sums(trial[8 * gate : 8 * gate + 8], inputs, counts)


def _gain_sums(
    weights: np.ndarray,
    trial: np.ndarray,
    gate: int,
    inputs: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    return _logistic_sums(
        trial, _clip_to_knots((weights[:, gate].T[:, None] @ inputs)[:, 0]), counts
    )


def _logistic_sums(
    trial: np.ndarray, inputs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each bit's loss, negative gradient and flattened Hessian for `inputs` of shape (bit, feature, example)."""
    inverse_odds = -trial[:, None] @ inputs
    np.exp(
        inverse_odds.clip(-np.inf, MAX_GAIN * sum(KNOTS), out=inverse_odds),
        out=inverse_odds,
    )
    inverse_probs = inverse_odds + 1
    inputs_t = inputs.swapaxes(1, 2)
    errors = np.multiply(
        np.divide(inverse_odds, inverse_probs, out=inverse_odds),
        counts,
        out=inverse_odds,
    )
    sums = (
        np.log(inverse_probs) @ counts,
        (errors @ inputs_t)[:, 0],
        (inputs * (errors / inverse_probs) @ inputs_t).reshape(8, -1),
    )
    return np.concatenate(sums, axis=1)
