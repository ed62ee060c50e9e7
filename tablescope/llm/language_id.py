"""Language identification using a byte-level CNN over fixed-length text windows."""

import math
from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, collection_literal, require_columns
from tablescope.functions.numeric import seeded_uniform
from tablescope.llm.byte_cnn import PADDING, ByteCnn
from tablescope.llm.texts import (
    map_slices,
    lengths_to_offsets,
    positions_in_runs,
    utf8_bytes,
)
from tablescope.operators.ordering import head_per_group
from tablescope.runtime.sizing import collect_bounded, repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
WINDOW_BYTES = 64

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_TRAINING_ROW = 8
_WINDOWS_PER_STEP = 128
_BYTES_PER_SHARD = 1 << 20
# A low learning rate keeps the model replicas close enough to average their weights without losing accuracy.
_LATE_LEARNING_RATE = 0.003


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: list[str]
    network: ByteCnn

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_training_rows: int = 8_000,
        widths: Sequence[int] = (2, 3, 5),
        filters_per_width: int = 16,
        n_steps: int = 400,
        seed: int = 0,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> "LanguageModel":
        """Train on at most `max_training_rows` distinct rows, sampled by hash with an equal quota per language.

        The first `n_steps` use a few windows per row, the only text collected to the driver. Executor tasks then
        fine-tune on the full sampled texts, and their weights are averaged. Rows with a null label or no letters are
        ignored; if no rows remain, the model has no languages.
        """
        require_columns(labelled, [text_column, label_column])
        df = labelled.select(
            column(label_column).cast("string").alias("label"),
            column(text_column).alias("text"),
        )
        df = df.filter(
            F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        label_counts = dict(
            collect_bounded(
                df.groupBy("label").count(),
                min(MAX_LANGUAGES, max_training_rows),
                "languages",
            )
        )
        rng = np.random.default_rng(seed)
        model = cls(
            sorted(label_counts),
            ByteCnn(len(label_counts), widths, filters_per_width, rng),
        )
        if label_counts:
            hashed_df = df.withColumn("draw", seeded_uniform(seed, "text"))
            sample = _sample_windows(
                hashed_df, label_counts, max_training_rows // len(label_counts)
            )
            model.network.train(
                _iter_training_batches(*model._examples(sample), rng), n_steps
            )
            model._learn_from_all(_build_sharded_windows(hashed_df, sample), seed)
        return model

    def transform(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace `lang_pred` and `score`: the most likely language and its mean probability over the text.

        Windows overlap so that every filter covers every position, regardless of text length. Ties are broken by
        language name. Null texts and texts without letters get `und` with score 0, as do all texts if the model has
        no languages. Rows are scored independently, so scoring needs no shuffle.
        """
        require_columns(docs, [text_column])

        @F.arrow_udf("language string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return map_slices(self._identify, texts)

        # Mark the UDF nondeterministic so the optimizer does not duplicate the call in a downstream filter.
        prediction = identify.asNondeterministic()(column(text_column))
        other_columns = [
            column(name)
            for name in docs.columns
            if name.lower() not in ("lang_pred", "score")
        ]
        return repartition_small_input(docs).select(
            *other_columns, F.inline(F.array(prediction)).alias("lang_pred", "score")
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows classified as one of `languages` (default: any known language) with at least `min_score`."""
        require_columns(docs, [text_column])
        allowed_languages = pa.array(
            self.languages if languages is None else languages, pa.string()
        )

        @F.arrow_udf("boolean")
        def is_accepted(texts: pa.Array) -> pa.Array:
            language, score = map_slices(self._identify, texts).flatten()
            return pc.and_(
                pc.is_in(language, allowed_languages),
                pc.greater_equal(score, min_score),
            )

        return repartition_small_input(docs).filter(
            is_accepted.asNondeterministic()(column(text_column))
        )

    def _examples(self, examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Encode each `window` as byte tokens and each `label` as a class index, sorted for a deterministic order."""
        examples = examples.sort_by([("label", "ascending"), ("window", "ascending")])
        data, offsets = utf8_bytes(examples["window"].combine_chunks())
        labels = pc.index_in(examples["label"], pa.array(self.languages)).to_numpy()
        return _extract_windows(data, offsets[:-1], np.diff(offsets)), labels

    def _learn_from_all(self, sharded_windows: DataFrame, seed: int) -> None:
        """Fine-tune a network replica on all windows of each `shard`, then average the weights."""

        def train_shard(shard: pa.Table) -> pa.Table:
            (windows, labels), network = self._examples(shard), deepcopy(self.network)
            rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
            batch_indices = np.array_split(
                rng.permutation(len(labels)), math.ceil(len(labels) / _WINDOWS_PER_STEP)
            )
            batches = (
                _augment_with_truncated(windows[indices], labels[indices], rng)
                for indices in batch_indices
            )
            network.train(batches, len(batch_indices), _LATE_LEARNING_RATE)
            weights = np.concatenate(network.weights, axis=None, dtype=np.float64)
            return pa.table({"place": np.arange(len(weights)), "weight": weights})

        shard_weights = sharded_windows.groupBy("shard").applyInArrow(
            train_shard, "place bigint, weight double"
        )
        mean_weights = (
            shard_weights.groupBy("place")
            .avg("weight")
            .toArrow()
            .sort_by("place")
            .column(1)
            .to_numpy()
        )
        for weight in self.network.weights:
            weight.flat, mean_weights = (
                mean_weights[: weight.size],
                mean_weights[weight.size :],
            )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            probs = self._shares(texts.filter(has_letter))
            class_ids[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            ).clip(0, 1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["language", "score"]
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Average class probabilities over each text's windows, weighted by the bytes each window contributes."""
        data, offsets = utf8_bytes(texts)
        lengths = np.diff(offsets)
        stride = WINDOW_BYTES - self.network.reach + 1
        n_windows = -(-lengths // stride)
        rows, positions = positions_in_runs(n_windows)
        remaining = lengths[rows] - positions * stride
        window_probs = self.network.probabilities(
            _extract_windows(data, offsets[rows] + positions * stride, remaining)
        )
        totals = np.add.reduceat(
            window_probs * np.minimum(remaining, stride)[:, None],
            lengths_to_offsets(n_windows)[:-1],
        )
        return totals / lengths[:, None]


def _sample_windows(
    df: DataFrame, label_counts: dict[str, int], rows_per_language: int
) -> pa.Table:
    """Sample labelled byte windows from the rows with the lowest `draw` values in each language."""
    rates = collection_literal(
        {label: (2 * rows_per_language + 20) / n for label, n in label_counts.items()},
        "map<string, double>",
    )
    candidates = df.filter(F.col("draw") < rates[F.col("label")])
    n_positions = F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    starts = [
        (seeded_uniform(seed, "draw") * n_positions).cast("int") + 1
        for seed in range(_WINDOWS_PER_TRAINING_ROW)
    ]
    windows = F.array(
        *(
            F.substring(F.col("text").cast("binary"), start, WINDOW_BYTES)
            for start in starts
        )
    )
    examples = candidates.select(
        "label",
        "draw",
        F.octet_length("text").alias("n_bytes"),
        windows.alias("windows"),
    )
    sampled = head_per_group(examples.distinct(), rows_per_language, "label", "draw")
    return sampled.select(
        "label", "draw", "n_bytes", F.explode("windows").alias("window")
    ).toArrow()


def _build_sharded_windows(df: DataFrame, sample: pa.Table) -> DataFrame:
    """Split the full sampled texts into windows and hash-partition them into shards of bounded size."""
    max_draws = sample.group_by("label").aggregate([("draw", "max")]).to_pylist()
    cutoff = collection_literal(
        {row["label"]: row["draw_max"] for row in max_draws}, "map<string, double>"
    )[F.col("label")]
    sampled = (
        df.filter(F.col("draw") <= cutoff)
        .select("label", "draw", F.col("text").cast("binary"))
        .distinct()
    )
    n_shards = math.ceil(
        pc.sum(sample["n_bytes"]).as_py() / _WINDOWS_PER_TRAINING_ROW / _BYTES_PER_SHARD
    )
    starts = sampled.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(WINDOW_BYTES)))
    )
    shard = (
        F.pmod(F.xxhash64("draw", "start"), F.lit(n_shards)).cast("int").alias("shard")
    )
    windows = starts.select(
        shard,
        "label",
        F.substring("text", F.col("start"), WINDOW_BYTES).alias("window"),
    )
    return windows.repartitionById(n_shards, "shard")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of byte tokens per start offset, padded after `lengths` bytes."""
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[
        starts
    ].astype(np.int16)
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING
    return windows


def _iter_training_batches(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely, truncating about a third of the windows to simulate short texts."""
    while len(windows):
        indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        yield _truncate_randomly(windows[indices], 3 * WINDOW_BYTES, rng), labels[
            indices
        ]


def _augment_with_truncated(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Augment a batch with a randomly truncated copy of every fourth window."""
    return np.vstack(
        [windows, _truncate_randomly(windows[::4], WINDOW_BYTES, rng)]
    ), np.append(labels, labels[::4])


def _truncate_randomly(
    windows: np.ndarray, max_length: int, rng: np.random.Generator
) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_BYTES) < rng.integers(2, max_length, size=(len(windows), 1)),
        windows,
        PADDING,
    )
