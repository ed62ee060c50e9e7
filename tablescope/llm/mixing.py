"""Sample a corpus to match target token shares across several dimensions at once, such as source, language and topic.

Token counts are aggregated into cells, one per combination of levels. Iterative proportional fitting, or raking
(Deming and Stephan 1940), then finds one factor per level. A document's sampling probability is the product of its
factors, capped at 1.
"""

import warnings
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.functions.numeric import seeded_uniform
from tablescope.llm.texts import lengths_to_offsets
from tablescope.runtime.batches import CachedRows, to_numpy_columns
from tablescope.runtime.sizing import collect_bounded, create_small_dataframe
from tablescope.runtime.storage import materialize

MAX_LEVELS = 1_000_000
MAX_COLLECTED_CELLS = 200_000

_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class TemperedTarget:
    """Temperature sampling target, with shares proportional to each level's token count raised to `exponent`.

    An exponent of 1 preserves the original distribution, and 0 makes it uniform. `within` names an earlier dimension
    whose per-level budgets are then allocated separately. This keeps the two targets consistent even if one dimension
    is functionally dependent on the other, such as when the topic determines the language.
    """

    exponent: float
    within: str | None = None


Target = Mapping[str | None, float] | TemperedTarget


@dataclass
class Margin:
    """One mixture dimension: each level's hash, name, available/target/expected token counts and sampling factor."""

    dimension: str
    keys: np.ndarray
    levels: list[str | None]
    available: np.ndarray
    wanted: np.ndarray
    expected: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling factors for every level of every dimension."""

    margins: list[Margin]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        keep_share: float = 0.5,
        tokens_column: str = "n_tokens",
        tolerance: float = 1e-6,
        max_sweeps: int = 500,
        max_collected_cells: int = MAX_COLLECTED_CELLS,
    ) -> "Mixture":
        """Fit factors that sample `keep_share` of all tokens to match `targets`, keyed by dimension column.

        Levels are compared as strings, null is a valid level, and levels omitted from a target get no tokens. Sampling
        is without replacement: a level with too few tokens is kept in full and the shortfall is redistributed. Null,
        negative and non-finite token counts are treated as zero, and duplicate rows are counted separately.
        Conflicting targets emit a warning, and `gap` reports the residual error. Raking runs on the driver for up to
        `max_collected_cells` cells, and on the executors otherwise.
        """
        if not 0 < keep_share <= 1 or not targets:
            raise ValueError(
                "A mixture needs a target, and a share above 0 and at most 1"
            )
        parents = [
            target.within if isinstance(target, TemperedTarget) else None
            for target in targets.values()
        ]
        if any(
            name not in [None, *targets][: axis + 1]
            for axis, name in enumerate(parents)
        ):
            raise ValueError(
                "A target can only be tempered within an earlier dimension"
            )
        require_columns(docs, [tokens_column, *targets])
        tokens = column(tokens_column).cast("double")
        levels = [
            column(name).cast("string").alias(f"level_{axis}")
            for axis, name in enumerate(targets)
        ]
        valid_tokens = F.when((tokens > 0) & (tokens < float("inf")), tokens).otherwise(
            0.0
        )
        cells = materialize(
            docs.groupBy(levels).agg(F.sum(valid_tokens).alias("tokens")), "cells"
        )
        margins = [
            _build_margin(cells, f"level_{axis}", name)
            for axis, name in enumerate(targets)
        ]
        shares = [_shares(margin, targets[margin.dimension]) for margin in margins]
        eligible_tokens = [
            margin.available[share > 0].sum()
            for margin, share in zip(margins, shares, strict=True)
        ]
        budget = min(keep_share * margins[0].available.sum(), *eligible_tokens)
        for axis, (margin, target) in enumerate(
            zip(margins, targets.values(), strict=True)
        ):
            if parents[axis] is None:
                margin.wanted = _allocate_budget(budget, shares[axis], margin.available)
            else:
                parent_axis = list(targets).index(target.within)
                margin.wanted = _allocate_within(
                    cells, margins, parent_axis, axis, target.exponent
                )

        mixture = cls(margins)
        hashed_cells = cells.select(
            *(F.xxhash64(name) for name in cells.columns[:-1]), "tokens"
        )
        if hashed_cells.count() <= max_collected_cells:
            collected_cells = hashed_cells.toArrow()
            mixture._rake(
                lambda: _expected_tokens(margins, collected_cells),
                tolerance,
                max_sweeps,
            )
        else:
            shape = (sum(len(margin.keys) for margin in margins),)
            with CachedRows(hashed_cells) as cached:
                mixture._rake(
                    lambda: cached.total(partial(_expected_tokens, margins), shape),
                    tolerance,
                    max_sweeps,
                )
        return mixture

    @property
    def gap(self) -> float:
        """The maximum absolute difference between a level's expected and target tokens, as a share of the sample."""
        max_error = max(
            np.abs(margin.expected - margin.wanted).max(initial=0)
            for margin in self.margins
        )
        return max_error / max(self.margins[0].wanted.sum(), 1)

    def transform(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        seed: int = 0,
        with_shares: bool = False,
    ) -> DataFrame:
        """Add or replace each row's sampling `probability` and `selected` flag.

        The random draw depends only on the seed and id, so reruns are deterministic and rows with the same id,
        including null, get the same draw. Levels not seen during fitting have probability 0. Only the per-level lookup
        tables are broadcast. `with_shares` adds `<dimension>_wanted` and `<dimension>_expected`: the target share of
        the sample for the row's level, and its expected share under the fitted probabilities.
        """
        require_columns(
            docs, [id_column, *(margin.dimension for margin in self.margins)]
        )
        df, factors, share_columns = docs.select(F.struct("*").alias("row")), [], {}
        for axis, margin in enumerate(self.margins):
            target, expected = (
                tokens / (tokens.sum() or 1)
                for tokens in (margin.wanted, margin.expected)
            )
            level_rows = zip(
                *(
                    values.tolist()
                    for values in (margin.keys, margin.factors, target, expected)
                ),
                strict=True,
            )
            schema = f"key_{axis} bigint, factor_{axis} double, wanted_{axis} double, expected_{axis} double"
            lookup_df = create_small_dataframe(docs.sparkSession, level_rows, schema)
            if with_shares:
                share_columns |= {
                    f"{margin.dimension}_{kind}": F.col(f"{kind}_{axis}")
                    for kind in ("wanted", "expected")
                }
            join_key = F.xxhash64(F.col("row")[margin.dimension].cast("string"))
            df = df.join(
                F.broadcast(lookup_df), join_key == F.col(f"key_{axis}"), "left"
            )
            factors.append(F.coalesce(f"factor_{axis}", F.lit(0.0)))
        probability = F.least(reduce(mul, factors), F.lit(1.0))
        sampling_columns = {
            "probability": probability,
            "selected": seeded_uniform(seed, F.col("row")[id_column]) < probability,
        }
        replaced_names = {name.lower() for name in sampling_columns | share_columns}
        other_columns = {
            name: F.col("row")[name]
            for name in docs.columns
            if name.lower() not in replaced_names
        }
        return df.select(
            [
                value.alias(name)
                for name, value in (
                    other_columns | sampling_columns | share_columns
                ).items()
            ]
        )

    def _rake(
        self,
        compute_expected: Callable[[], np.ndarray],
        tolerance: float,
        max_sweeps: int,
    ) -> None:
        """Rescale each dimension's factors in turn until all margins converge, or warn after `max_sweeps`."""
        split_offsets = lengths_to_offsets(
            [len(margin.keys) for margin in self.margins]
        )[1:-1]
        for step in range(max_sweeps * len(self.margins) + 1):
            if step:
                _rescale(self.margins[(step - 1) % len(self.margins)])
            for margin, expected in zip(
                self.margins, np.split(compute_expected(), split_offsets), strict=True
            ):
                margin.expected = expected
            if self.gap <= tolerance:
                return
        warnings.warn(
            f"The targets cannot all be met: one is missed by {self.gap:.3%} of the sample",
            stacklevel=3,
        )


def _build_margin(cells: DataFrame, level_column: str, dimension: str) -> Margin:
    totals = cells.groupBy(F.xxhash64(level_column), level_column).agg(F.sum("tokens"))
    rows = sorted(collect_bounded(totals, MAX_LEVELS, f"levels of {dimension}"))
    keys = np.array([row[0] for row in rows], np.int64)
    available = np.array([row[2] for row in rows], float)
    return Margin(
        dimension,
        keys,
        [row[1] for row in rows],
        available,
        available,
        available,
        np.ones(len(rows)),
    )


def _shares(margin: Margin, target: Target) -> np.ndarray:
    if isinstance(target, TemperedTarget):
        return np.where(margin.available > 0, margin.available**target.exponent, 0.0)
    if not all(0 <= share < np.inf for share in target.values()):
        raise ValueError(
            f"The shares of {margin.dimension} must be finite and not negative"
        )
    return np.array([target.get(level, 0.0) for level in margin.levels], float)


def _allocate_budget(
    budget: float, shares: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate a token budget in proportion to `shares`, capping each level at its available tokens."""
    is_capped = np.zeros(len(shares), bool)
    while uncapped_share := shares[~is_capped].sum():
        allocation = np.where(
            is_capped,
            available,
            shares * (budget - available[is_capped].sum()) / uncapped_share,
        )
        if np.all(allocation <= available):
            return allocation
        is_capped |= allocation > available
    return np.where(is_capped, available, 0.0)


def _allocate_within(
    cells: DataFrame,
    margins: list[Margin],
    parent_axis: int,
    axis: int,
    exponent: float,
) -> np.ndarray:
    """Allocate each parent level's budget among the levels of `axis`, and return the total for each of those levels."""
    totals = cells.groupBy(
        F.xxhash64(f"level_{parent_axis}"), F.xxhash64(f"level_{axis}")
    ).agg(F.sum("tokens").alias("n"))
    pairs = sorted(
        collect_bounded(
            totals.filter("n > 0"), MAX_LEVELS, f"levels of {margins[axis].dimension}"
        )
    )
    allocation = np.zeros(len(margins[axis].keys))
    for parent_key, group in groupby(pairs, itemgetter(0)):
        _, keys, available = map(np.array, zip(*group, strict=True))
        budget = margins[parent_axis].wanted[
            margins[parent_axis].keys.searchsorted(parent_key)
        ]
        allocation[margins[axis].keys.searchsorted(keys)] += _allocate_budget(
            budget, available**exponent, available
        )
    return allocation


def _expected_tokens(
    margins: list[Margin], cells: pa.RecordBatch | pa.Table
) -> np.ndarray:
    """Compute the expected sampled tokens per level for a batch of cells, concatenated across dimensions."""
    *keys, tokens = to_numpy_columns(cells)
    level_indices = [
        (margin, np.searchsorted(margin.keys, key))
        for margin, key in zip(margins, keys, strict=True)
    ]
    expected = tokens * np.minimum(
        reduce(mul, (margin.factors[indices] for margin, indices in level_indices)), 1
    )
    return np.concatenate(
        [
            np.bincount(indices, expected, len(margin.keys))
            for margin, indices in level_indices
        ]
    )


def _rescale(margin: Margin) -> None:
    """Apply one raking update. Levels whose target requires all available tokens get the maximum factor directly."""
    ratios = np.divide(
        margin.wanted,
        margin.expected,
        out=np.ones(len(margin.keys)),
        where=margin.expected > 0,
    )
    is_capped = (margin.wanted >= margin.available) & (margin.wanted > 0)
    factors = np.where(is_capped, np.inf, margin.factors * ratios).clip(
        1 / _MAX_FACTOR, _MAX_FACTOR
    )
    margin.factors = np.where(margin.wanted > 0, factors, 0.0)
