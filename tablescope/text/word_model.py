"""A sentiment model trained on rated reviews, for use when no pretrained model is available."""

import json
import re
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.functions.numeric import seeded_uniform
from tablescope.runtime.sizing import repartition_small_input
from tablescope.text.sentiment import SENTIMENTS, Model, model_input

# A term is a word with an optional preceding negation.
_TERM_PATTERN = r"(?:(?:not|never|no|hardly) )?\w+"
_ALL_DOCS_TERM = ""
_SMOOTHING = 0.5
_MIN_DOC_FREQUENCY = 3
# Chi-squared critical value at p = 0.01 with four degrees of freedom.
_SIGNIFICANCE_THRESHOLD = 13.28


@dataclass(frozen=True)
class WordModel:
    """Naive Bayes classifier that stores per-score document frequencies for terms selected by a chi-squared test."""

    texts_per_score: list[int]
    term_counts: dict[str, list[int]]

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str, rating_col: str, max_rows: int = 1_000_000
    ) -> "WordModel":
        """Fit the model on rows rated 1 to 5, downsampling by hash to about `max_rows` if there are more.

        Sampling bounds the model size, so every informative term in the sample is kept. Only integer counts are
        stored, and refitting produces an identical model.
        """
        require_columns(df, [text_col, rating_col])
        train_df = df.filter(column(rating_col).isin(*SENTIMENTS)).select(
            column(rating_col).alias("score"), model_input(text_col)
        )
        train_df = train_df.toDF("score", "text")
        train_df = train_df.filter(
            seeded_uniform(0, "score", "text") * train_df.count() <= max_rows
        )
        tokens = F.regexp_extract_all(F.lower("text"), F.lit(f"(?U){_TERM_PATTERN}"), 0)
        terms = F.explode(
            F.array_append(F.array_distinct(tokens), _ALL_DOCS_TERM)
        ).alias("term")
        counts_per_score = F.array(
            *(F.count_if(F.col("score") == score) for score in SENTIMENTS)
        ).alias("counts")
        counts = (
            repartition_small_input(train_df).select("score", terms).groupBy("term")
        )
        counts = counts.agg(counts_per_score, F.count("*").alias("n_texts"))

        is_total = F.col("term") == _ALL_DOCS_TERM
        class_priors = F.array(
            *(F.avg((F.col("score") == score).cast("int")) for score in SENTIMENTS)
        )
        chi_squared = F.expr("""aggregate(
                zip_with(counts, shares, (seen, share) -> try_divide(pow(seen - n_texts * share, 2), n_texts * share)),
                0D, (total, part) -> total + coalesce(part, 0))""")
        selected_df = (
            counts.withColumn("shares", train_df.agg(class_priors).scalar())
            .withColumn("evidence", chi_squared)
            .filter(
                is_total
                | (
                    (F.col("n_texts") >= _MIN_DOC_FREQUENCY)
                    & (F.col("evidence") >= _SIGNIFICANCE_THRESHOLD)
                )
            )
        )
        term_table = selected_df.select("term", "counts").toArrow().sort_by("term")
        term_counts = {row["term"]: row["counts"] for row in term_table.to_pylist()}
        return cls(term_counts.pop(_ALL_DOCS_TERM, [0] * len(SENTIMENTS)), term_counts)

    @classmethod
    def from_json(cls, model_json: str) -> "WordModel":
        """Deserialize a model from the output of `to_json`."""
        return cls(**json.loads(model_json))

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    def load(self) -> Model:
        """Build the scoring function. Pass this method wherever a model loader is expected."""
        vocabulary = {term: term_id for term_id, term in enumerate(self.term_counts)}
        smoothed_counts = (
            np.array(list(self.term_counts.values())).reshape(
                len(vocabulary), len(SENTIMENTS)
            )
            + _SMOOTHING
        )
        log_likelihoods = np.log(smoothed_counts / smoothed_counts.sum(axis=0))
        log_prior = np.log(np.array(self.texts_per_score) + _SMOOTHING)
        tokenize = re.compile(_TERM_PATTERN).findall

        def predict(texts: list[str]) -> np.ndarray:
            encoded_texts = [
                sorted(
                    {
                        vocabulary[term]
                        for term in tokenize(text.lower())
                        if term in vocabulary
                    }
                )
                for text in texts
            ]
            row_indices = np.repeat(
                np.arange(len(texts)), [len(term_ids) for term_ids in encoded_texts]
            )
            logits = np.tile(log_prior, (len(texts), 1))
            np.add.at(
                logits,
                row_indices,
                log_likelihoods[
                    [term_id for term_ids in encoded_texts for term_id in term_ids]
                ],
            )
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return exp_logits / exp_logits.sum(axis=1, keepdims=True)

        return predict
