"""Generate cloze (fill-in-the-blank) flashcards from document sentences."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.text import strip
from tablescope.operators.user_functions import cell_function

# Placeholder for masked phrases, delimiter between answer phrases, and minimum sizes for a valid card.
BLANK = "___"
ANSWER_SEPARATOR = ",   "
MIN_QUESTION_SPACES = 3
MIN_ANSWER_LENGTH = 2

# Noun phrase heuristic that needs no NLP model: an article or a number followed by a word.
ARTICLE_PHRASE = r"(?<![\p{L}\p{Nd}])(?:(?i:the|an|a)|[0-9]++) \p{L}++"

# Maps a text column to a struct of its n `phrases` and the n + 1 `gaps` around them.
PhraseFinder = Callable[[Column], Column]


def regex_phrase_finder(pattern: str = ARTICLE_PHRASE) -> PhraseFinder:
    """Create a phrase finder that matches a Java regular expression."""
    return lambda text: F.struct(
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("phrases"),
        F.split(text, pattern).alias("gaps"),
    )


def python_phrase_finder(
    find_spans: Callable[[str], Sequence[tuple[int, int]]],
) -> PhraseFinder:
    """Create a phrase finder from a Python callable, such as an NLP model.

    `find_spans` must return sorted, non-overlapping (start, end) spans.
    """

    def split_on_spans(text: str) -> dict[str, list[str]]:
        offsets = [
            0,
            *(offset for span in find_spans(text) for offset in span),
            len(text),
        ]
        parts = [
            text[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        return {"phrases": parts[1::2], "gaps": parts[::2]}

    return lambda text: cell_function(
        split_on_spans, text, "struct<phrases array<string>, gaps array<string>>"
    )


def build_cloze_cards(
    pieces: DataFrame, mask_rate: float = 0.1, find_phrases: PhraseFinder | None = None
) -> DataFrame:
    """Build a `question` and `answer` for each piece from `split_documents`, keeping only valid cards.

    `mask_rate` is the fraction of each piece's phrases to mask, rounded up. Odd-numbered pieces mask the first
    phrases and even-numbered pieces the last. Questions are deduplicated per document, keeping the last answer.
    """
    if not 0 < mask_rate <= 1:
        raise ValueError(
            f"The mask rate must be above 0 and at most 1, not {mask_rate}"
        )
    matches = (find_phrases or regex_phrase_finder())(F.col("text"))
    n_masked = F.ceil(F.size("phrases") * F.lit(Decimal(str(mask_rate)))).cast("int")
    masked_df = (
        pieces.select("doc_id", "piece_no", F.inline(F.array(matches)))
        .filter(F.size("phrases") > 0)
        .withColumn("n_masked", n_masked)
        .withColumn(
            "first", F.expr("if(bit_get(piece_no, 0) = 1, 0, size(phrases) - n_masked)")
        )
    )
    question_parts = F.expr(
        f"""transform(gaps, (gap, i) ->
            gap || if(i >= first AND i < first + n_masked, '{BLANK}', coalesce(get(phrases, i), '')))"""
    )
    card = F.struct(
        strip(F.replace(F.array_join(question_parts, ""), F.lit("\n"))).alias(
            "question"
        ),
        F.array_join(
            F.expr("slice(phrases, first + 1, n_masked)"), ANSWER_SEPARATOR
        ).alias("answer"),
    )
    is_valid = (
        (F.regexp_count("question", F.lit(" ")) >= MIN_QUESTION_SPACES)
        & (F.length("answer") >= MIN_ANSWER_LENGTH)
        & ~F.col("answer").rlike(r"\A\p{Nd}")
    )
    cards = masked_df.select("doc_id", "piece_no", F.inline(F.array(card))).filter(
        is_valid
    )
    return cards.groupBy("doc_id", "question").agg(
        F.max_by("answer", "piece_no").alias("answer")
    )
