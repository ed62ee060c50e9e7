"""Corpus subcommands. Each maps CLI arguments to a single operator call; `--save` writes the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import alignment, chat, syncmers
from tablescope.llm.context_mixing import ContextMixingModel
from tablescope.llm.jaccard import JaccardJoin
from tablescope.llm.language_id import LanguageModel
from tablescope.llm.mixing import Mixture, Target, TemperedTarget
from tablescope.llm.neighbours import GraphIndex
from tablescope.llm.packing import PackingRules, pack_documents, build_padded_sequences
from tablescope.llm.repair import (
    repair_conversations,
    get_repaired_messages,
    summarize_repairs,
)
from tablescope.llm.revisits import resolve_revisits
from tablescope.llm.square_packing import pack_by_sum_of_squares
from tablescope.llm.url_filter import extract_url_aliases, apply_url_rules
from tablescope.llm.warc import parse_records, read_warc
from tablescope.sources.files import read_file


def identify_languages(spark: SparkSession, docs: str, labelled: str) -> DataFrame:
    """Add each document's language, using a model trained on a file with the columns text and lang."""
    return LanguageModel.fit(read_file(spark, labelled)).transform(
        read_file(spark, docs)
    )


def drop_near_copies(
    spark: SparkSession, docs: str, *, threshold: float = 0.75, words: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping one from each group of exact and near duplicates."""
    return JaccardJoin(read_file(spark, docs), threshold, words).representatives()


def repeated_passages(
    spark: SparkSession, docs: str, *, min_bytes: int = 150
) -> DataFrame:
    """Find passages duplicated from earlier documents."""
    return syncmers.repeated_passages(read_file(spark, docs), min_bytes=min_bytes)


def filter_urls(
    spark: SparkSession, pages: str, rules: str, *, redirects: str | None = None
) -> DataFrame:
    """Allow or block pages by matching their URLs and aliases against a rules file (verdict, host, path).

    An optional redirects file, with the columns url and target, extends the aliases declared by the pages.
    """
    pages_df = read_file(spark, pages)
    aliases_df = extract_url_aliases(pages_df)
    if redirects:
        aliases_df = aliases_df.union(
            read_file(spark, redirects).select(aliases_df.columns)
        )
    return apply_url_rules(pages_df, read_file(spark, rules), aliases_df)


def restore_revisits(spark: SparkSession, archives: str) -> DataFrame:
    """Restore the headers and content of not-modified revisit records in WARC files."""
    return resolve_revisits(parse_records(read_warc(spark, archives)))


def score_texts(spark: SparkSession, docs: str, training: str) -> DataFrame:
    """Add each text's log probability and bits per byte under a model fitted to the training texts."""
    return ContextMixingModel.fit(read_file(spark, training)).transform(
        read_file(spark, docs)
    )


def mix(
    spark: SparkSession,
    docs: str,
    *,
    targets: Sequence[str],
    tokens: str = "n_tokens",
    keep_share: float = 0.5,
) -> DataFrame:
    """Sample documents to match target token shares.

    Each target is COLUMN:LEVEL=SHARE, or COLUMN=EXPONENT for shares proportional to a power of each level's size.
    """
    parsed_targets: dict[str, Target] = {}
    for target in targets:
        name, _, value = target.rpartition("=")
        dimension, has_level, level = name.partition(":")
        shares = parsed_targets.get(dimension, {})
        if (
            not dimension
            or isinstance(shares, TemperedTarget)
            or (shares and not has_level)
        ):
            raise ValueError(
                f"The target {target!r} is malformed or contradicts an earlier one"
            )
        parsed_targets[dimension] = (
            {**shares, level: float(value)}
            if has_level
            else TemperedTarget(float(value))
        )
    docs_df = read_file(spark, docs)
    return (
        Mixture.fit(docs_df, parsed_targets, keep_share, tokens)
        .transform(docs_df)
        .filter("selected")
        .drop("selected")
    )


def pack(
    spark: SparkSession,
    docs: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them, in order, into padded sequences."""
    segments_df = pack_documents(
        read_file(spark, docs), PackingRules(capacity, end_id), tokenizer
    )
    return build_padded_sequences(segments_df, capacity, end_id)


def pack_best_fit(
    spark: SparkSession,
    docs: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents and bin-pack them into padded sequences, splitting only those that exceed the capacity."""
    segments_df = pack_by_sum_of_squares(
        read_file(spark, docs), capacity, end_id, tokenizer_path=tokenizer
    )
    return build_padded_sequences(segments_df, capacity, end_id)


def align_tokens(
    spark: SparkSession,
    docs: str,
    *,
    tokenizer: str | None = None,
    piece_model: str | None = None,
    pairs: bool = False,
) -> DataFrame:
    """Align byte-level BPE and SentencePiece tokens by byte span, or count the aligned token pairs."""
    aligned_df = alignment.align_tokens(read_file(spark, docs), tokenizer, piece_model)
    return alignment.link_counts(aligned_df) if pairs else aligned_df


def repair_chats(
    spark: SparkSession, messages: str, *, summary: bool = False
) -> DataFrame:
    """Apply minimum-cost edits so conversation turns alternate, or only summarize the violations and edits."""
    repairs_df = repair_conversations(read_file(spark, messages))
    return (
        summarize_repairs(repairs_df) if summary else get_repaired_messages(repairs_df)
    )


def format_chats(
    spark: SparkSession, messages: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Apply the chat template to messages with the columns conv_id, turn, role, and either parts or text."""
    messages_df = read_file(spark, messages)
    if "parts" not in messages_df.columns:
        messages_df = messages_df.withColumn(
            "parts", F.array(chat.content_part("text", text="text"))
        )
    return chat.format_chats(messages_df, tokenizer_path=tokenizer)


def find_neighbours(
    spark: SparkSession, vectors: str, queries: str, *, k: int = 10, beam: int = 96
) -> DataFrame:
    """Find the nearest neighbours of each query; both files have the columns vec_id and embedding."""
    return GraphIndex.build(read_file(spark, vectors)).search(
        read_file(spark, queries), k, beam
    )


COMMANDS = (
    identify_languages,
    drop_near_copies,
    repeated_passages,
    filter_urls,
    restore_revisits,
    score_texts,
    mix,
    pack,
    pack_best_fit,
    align_tokens,
    repair_chats,
    format_chats,
    find_neighbours,
)
