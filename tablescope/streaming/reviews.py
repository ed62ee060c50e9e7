"""Sentiment scores and word counts, updated incrementally from a review stream deduplicated by review ID."""

import json
import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.runtime.storage import exists, read_text, write_text
from tablescope.sources.keyed_tables import StreamingUpsertTable
from tablescope.sources.tables import SCHEMAS
from tablescope.streaming.feeds import FileStreamSource
from tablescope.text.sentiment import ModelLoader, model_input, score_sentiment
from tablescope.text.word_model import WordModel
from tablescope.text.words import is_meaningful, occurrences, words_of

SCORED_SCHEMA = "review_id bigint, product string, score int, sentiment string"
WORD_SCHEMA = "stars int, word string, frequency bigint, n_reviews bigint"


class ReviewSentimentStream:
    """Appends each review's sentiment score to the output table exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def start(
        self, source: FileStreamSource, model: WordModel | str | None = None
    ) -> list[StreamingQuery]:
        """Start the scoring query. The first run saves `model`, and restarts always use the saved model.

        To use a custom model, pass the name of its loader as `MODULE:FUNCTION`.
        """
        reviews = source.read(self._spark, SCHEMAS["reviews"]).select(
            "review_id", "product", model_input("review").alias("review")
        )
        scored_df = score_sentiment(
            reviews.dropDuplicates(["review_id"]), "review", self._stored_loader(model)
        )
        writer = (
            scored_df.drop("review")
            .writeStream.format("parquet")
            .option("path", f"{self._folder}/scored")
        )
        return [source.start(self._spark, writer, f"{self._folder}/progress")]

    def scored(self) -> DataFrame:
        """Return the reviews scored so far."""
        return self._spark.read.schema(SCORED_SCHEMA).parquet(f"{self._folder}/scored")

    def _stored_loader(self, model: WordModel | str | None) -> ModelLoader:
        path = f"{self._folder}/model.json"
        if not exists(self._spark, path):
            if model is None:
                raise ValueError("The first start of this stream needs a model")
            write_text(
                self._spark,
                path,
                json.dumps(model) if isinstance(model, str) else model.to_json(),
            )
        model_json = read_text(self._spark, path)
        return (
            pkgutil.resolve_name(json.loads(model_json))
            if model_json.startswith('"')
            else WordModel.from_json(model_json).load
        )


class ReviewWordsStream:
    """Counts meaningful words in reviews, grouped by star rating."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._counts = StreamingUpsertTable(
            spark, f"{folder}/counts", WORD_SCHEMA, ["stars", "word"]
        )

    def start(self, source: FileStreamSource) -> list[StreamingQuery]:
        """Start the word count query. Each micro-batch upserts only the counts that changed."""
        reviews = (
            source.read(self._spark, SCHEMAS["reviews"])
            .select("review_id", "stars", "review")
            .dropna()
        )
        words = F.filter(words_of("review"), lambda word: is_meaningful(word))
        counts = occurrences(
            reviews.dropDuplicates(["review_id"]), words, "word", ["stars"]
        )
        writer = counts.withColumnRenamed(
            "n_texts", "n_reviews"
        ).writeStream.outputMode("update")
        return [
            source.start(
                self._spark,
                writer.foreachBatch(self._counts.update),
                f"{self._folder}/progress",
            )
        ]

    def counts(self) -> DataFrame:
        """Return each word's frequency and the number of reviews containing it, per star rating."""
        return self._counts.read()
