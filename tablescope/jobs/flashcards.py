"""Generate a flashcard deck for each document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import require_columns
from tablescope.runtime.sizing import repartition_small_input
from tablescope.runtime.storage import materialize
from tablescope.sources.outputs import write_table
from tablescope.text.cards import PhraseFinder, build_cloze_cards
from tablescope.text.documents import PageRange, split_documents
from tablescope.text.phrases import mine_phrases, tag_phrases


def make_decks(
    pages: DataFrame,
    output: str,
    deck_name: str = "Deck",
    page_range: PageRange | None = None,
    separator: str = ".",
    mask_rate: float = 0.1,
    find_phrases: PhraseFinder | None = None,
) -> DataFrame:
    """Write and return each document's cloze cards, with `deck` set to `<deck_name> <doc_id>`.

    All decks go to one table, sorted by document within each file. The output is not partitioned by deck because
    there may be billions of them.
    """
    selected_pages = page_range.select(pages) if page_range else pages
    return _write_decks(
        build_cloze_cards(
            split_documents(selected_pages, separator), mask_rate, find_phrases
        ),
        deck_name,
        output,
    )


def make_phrase_decks(
    documents: DataFrame,
    output: str,
    deck_name: str = "Deck",
    separator: str = ".",
    mask_rate: float = 0.1,
) -> DataFrame:
    """Like `make_decks`, but take whole `documents` (`doc_id`, `text`) and mask key phrases mined from the corpus."""
    require_columns(documents, ["doc_id", "text"])
    if not separator:
        raise ValueError("The separator must not be empty")
    phrases = materialize(mine_phrases(documents, "text").select("phrase"), "phrases")
    escaped_separator = "".join(f"\\x{{{ord(character):x}}}" for character in separator)
    segments = repartition_small_input(documents.select("doc_id", "text")).select(
        "doc_id", F.posexplode(F.split("text", escaped_separator))
    )
    tagged_df = tag_phrases(
        segments.selectExpr("doc_id", "pos + 1 AS piece_no", "col AS text"), phrases
    )
    return _write_decks(
        build_cloze_cards(tagged_df, mask_rate, lambda _: F.col("found")),
        deck_name,
        output,
    )


def _write_decks(cards: DataFrame, deck_name: str, output: str) -> DataFrame:
    decks = cards.withColumn("deck", F.concat_ws(" ", F.lit(deck_name), "doc_id"))
    return write_table(decks.sortWithinPartitions("doc_id"), output)
