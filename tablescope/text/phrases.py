"""Key phrase (collocation) mining: find words that co-occur far more often than by chance (Dunning 1993)."""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tablescope.functions.names import (
    column,
    collection_literal,
    pushdown_barrier,
    require_columns,
)
from tablescope.operators.skew import lookup_join
from tablescope.runtime.batches import to_vectors
from tablescope.runtime.sizing import repartition_small_input, task_count
from tablescope.runtime.storage import materialize
from tablescope.text.sequences import (
    iter_text_batches,
    pack_ngrams,
    extract_ngrams,
    shard_count,
    normalize_words,
    sum_ngram_counts,
    unpack_ngrams,
)

# Pronouns and question words, which make a phrase useless as a term.
PRONOUNS = frozenset("he her him his how i it she them they this who you".split())
# Critical value of the log-likelihood ratio at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
PHRASE_LENGTHS = (2, 3)

_WORD_OR_GAP = r"\p{L}++|\P{L}++"
_COUNT_COLUMNS = ("count", "head_total", "last_total", "total")
_PACK_SCHEMA = "shard bigint, pack string"
_SHARDS_PER_TASK, _MOST_TASKS = 8, 4_096


def mine_phrases(
    df: DataFrame,
    text_col: str,
    min_frequency: int = 5,
    min_score: float = SIGNIFICANCE_THRESHOLD,
    stop_words: Collection[str] = PRONOUNS,
) -> DataFrame:
    """Return significant bigrams and trigrams as a lowercase `phrase` with its `n_words`, `frequency` and `score`.

    The score is the log-likelihood ratio for the last word depending on its prefix, among all n-grams of the same
    length. A phrase must be more frequent than expected and contain no `stop_words`. Every occurrence is counted,
    including those in duplicate texts. Null texts are ignored.
    """
    require_columns(df, [text_col])
    texts = repartition_small_input(df.select(column(text_col).alias("text")))
    count_partition = partial(_count_ngrams, shard_count(df))
    packs = texts.dropna().select(normalize_words("text").alias("words"))
    packs = packs.mapInArrow(
        count_partition, f"{_PACK_SCHEMA}, tallies binary, n_words int"
    )
    counts = _repartition_and_group(packs, df, "shard", "n_words").applyInArrow(
        lambda shard: _filter_frequent_ngrams(shard, min_frequency),
        "n_words int, phrase string, tallies array<bigint>",
    )
    counts = materialize(counts, "counts")
    totals_by_length = (
        counts.filter("phrase IS NULL")
        .groupBy("n_words")
        .agg(F.expr("sum(tallies[0])"))
        .collect()
    )

    prefix_counts = counts.filter("n_words < 3").selectExpr(
        "phrase AS head", "tallies[1] AS head_total"
    )
    suffix_counts = counts.filter("n_words = 1").selectExpr(
        "phrase AS last", "tallies AS endings"
    )
    frequent_df = counts.filter("n_words > 1 AND phrase IS NOT NULL").selectExpr(
        "phrase",
        "n_words",
        "tallies[0] AS count",
        "substring_index(phrase, ' ', n_words - 1) AS head",
        "substring_index(phrase, ' ', -1) AS last",
    )
    candidates = frequent_df.filter(
        ~F.arrays_overlap(
            F.split("phrase", " "),
            collection_literal(sorted(stop_words), "array<string>"),
        )
    )
    contingency_df = lookup_join(
        lookup_join(candidates, materialize(suffix_counts, "totals"), "last"),
        prefix_counts,
        "head",
    )
    contingency_df = contingency_df.withColumn("last_total", F.expr("endings[n_words]"))
    total = collection_literal(dict(totals_by_length), "map<string, bigint>")[
        F.col("n_words").cast("string")
    ]
    associated_df = (
        contingency_df.withColumn("total", total)
        .withColumn("excess", pushdown_barrier(_observed_minus_expected()))
        .filter("excess > 0")
    )
    phrases = associated_df.select(
        "phrase",
        "n_words",
        F.col("count").alias("frequency"),
        _log_likelihood_ratio().alias("score"),
    )
    return phrases.filter(F.col("score") >= min_score)


def tag_phrases(pieces: DataFrame, phrases: DataFrame) -> DataFrame:
    """Split `pieces` (`doc_id`, `piece_no`, `text`) around the given `phrases`, dropping pieces with no match.

    The `found` struct holds the matched `phrases` as originally written and the `gaps` around them. Matching is
    leftmost-longest and non-overlapping. The phrase table can be any size: each block of pieces looks up its distinct
    n-grams in the sharded table and is then split using only the phrases that matched.
    """
    keys = ["doc_id", "piece_no"]
    n_shards = shard_count(pieces)
    blocks = (
        pieces.select(*keys, "text")
        .dropna()
        .withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(n_shards)))
    )
    # Tokenize after the shuffle and sort, because the tokens are several times larger than the raw text.
    blocks = blocks.repartition(_task_count(pieces), "block").sortWithinPartitions(
        "block"
    )
    blocks = blocks.withColumn("words", normalize_words("text"))

    by_block = blocks.drop("text").groupBy("block")
    candidates = by_block.applyInArrow(
        lambda block: _pack_candidate_phrases(block, n_shards),
        f"{_PACK_SCHEMA}, block bigint",
    )
    lookup_df = phrases.select("phrase").dropna()
    lookup_df = lookup_df.mapInArrow(
        lambda batches: (pack_ngrams(batch["phrase"], n_shards) for batch in batches),
        _PACK_SCHEMA,
    )
    matches = _repartition_and_group(candidates, pieces, "shard").cogroup(
        _repartition_and_group(lookup_df, pieces, "shard")
    )
    matches = matches.applyInArrow(_filter_known_phrases, "block bigint, pack string")

    tokens = F.regexp_extract_all("text", F.lit(_WORD_OR_GAP), 0)
    tokenized_df = blocks.withColumns(
        {"parts": tokens, "gap_first": F.col("text").rlike(r"\A\P{L}")}
    ).drop("text")
    segments = tokenized_df.groupBy("block").cogroup(
        _repartition_and_group(matches, pieces, "block")
    )
    segments = segments.applyInArrow(
        _split_block_on_phrases,
        f"{pieces.select(keys).schema.toNullable().toDDL()}, cuts array<string>",
    )
    result_expr = "struct(filter(cuts, (_, n) -> n % 2 = 1) AS phrases, filter(cuts, (_, n) -> n % 2 = 0) AS gaps) AS found"
    return segments.selectExpr(*keys, result_expr)


def _task_count(texts: DataFrame) -> int:
    return max(
        task_count(texts), min(shard_count(texts) // _SHARDS_PER_TASK, _MOST_TASKS)
    )


def _repartition_and_group(df: DataFrame, texts: DataFrame, *keys: str) -> GroupedData:
    return df.repartition(_task_count(texts), *keys).groupBy(*keys)


def _count_ngrams(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed n-grams with their partial counts.

    The counts are each n-gram's frequency and, for unigrams and bigrams, how often another word follows it.
    Unigrams also record how often they end a bigram and a trigram.
    """
    for chunk in (chunk for batch in batches for chunk in iter_text_batches(batch)):
        unigrams, bigrams, trigrams = extract_ngrams(
            chunk["words"], max(PHRASE_LENGTHS)
        )
        uni_pos, bi_pos, tri_pos = (
            np.flatnonzero(ngrams.at >= 0) for ngrams in (unigrams, bigrams, trigrams)
        )
        for ngrams, positions in (
            (unigrams, [uni_pos, bi_pos, bi_pos + 1, tri_pos + 2]),
            (bigrams, [bi_pos, tri_pos]),
            (trigrams, [tri_pos]),
        ):
            counts = np.column_stack(
                [
                    np.bincount(ngrams.at[pos], minlength=len(ngrams.texts))
                    for pos in positions
                ]
            )
            packs = pack_ngrams(ngrams.texts, n_shards, counts)
            yield packs.append_column(
                "n_words", pa.array(np.full(len(packs), ngrams.n_words, np.int32))
            )


def _filter_frequent_ngrams(packs: pa.Table, min_frequency: int) -> pa.Table:
    """Return a shard's frequent n-grams with their counts, plus a null-phrase row with the totals before filtering."""
    texts, counts = sum_ngram_counts(packs)
    frequent_indices = np.flatnonzero(counts[:, 0] >= min_frequency)
    phrases = pa.concat_arrays(
        [texts.take(frequent_indices).cast(pa.string()), pa.nulls(1, pa.string())]
    )
    sums = to_vectors(np.vstack([counts[frequent_indices], counts.sum(axis=0)]))
    return pa.table(
        {
            "n_words": pa.repeat(packs["n_words"][0], len(sums)),
            "phrase": phrases,
            "tallies": sums,
        }
    )


def _pack_candidate_phrases(block: pa.Table, n_shards: int) -> pa.Table:
    """Pack a block's bigrams and trigrams by shard for the phrase lookup."""
    packs = []
    for chunk in iter_text_batches(block):
        _, *candidates = extract_ngrams(chunk["words"], max(PHRASE_LENGTHS))
        packs.append(
            pack_ngrams(
                pa.concat_arrays([ngrams.texts for ngrams in candidates]), n_shards
            )
        )
    packs = pa.Table.from_batches(packs)
    return packs.append_column("block", pa.repeat(block["block"][0], len(packs)))


def _filter_known_phrases(asked: pa.Table, listed: pa.Table) -> pa.Table:
    """Semi-join a shard's packed candidates (`asked`) with its known phrases (`listed`), dropping empty packs."""
    candidates = unpack_ngrams(asked)
    texts = candidates.flatten()
    match_indices = np.flatnonzero(pc.is_in(texts, unpack_ngrams(listed).flatten()))
    offsets = np.searchsorted(match_indices, candidates.offsets)
    packs = pc.binary_join(
        pa.ListArray.from_arrays(offsets, texts.take(match_indices).cast(pa.string())),
        "\n",
    )
    return pa.table({"block": asked["block"], "pack": packs}).filter(
        pa.array(np.diff(offsets) > 0)
    )


def _split_block_on_phrases(block: pa.Table, known: pa.Table) -> pa.Table:
    phrases = unpack_ngrams(known).flatten().cast(pa.string())
    return pa.Table.from_batches(
        [_split_pieces_on_phrases(chunk, phrases) for chunk in iter_text_batches(block)]
    )


def _split_pieces_on_phrases(
    pieces: pa.RecordBatch, phrases: pa.Array
) -> pa.RecordBatch:
    """Split each piece into alternating gaps and phrases (`cuts`), dropping pieces with no match."""
    unigrams, *candidates = extract_ngrams(pieces["words"], max(PHRASE_LENGTHS))
    match_lengths = np.zeros(len(unigrams.at), np.int64)
    for ngrams in candidates:
        match_lengths[np.append(pc.is_in(ngrams.texts, phrases), False)[ngrams.at]] = (
            ngrams.n_words
        )
    match_lengths = match_lengths[unigrams.at >= 0]
    word_starts = np.fromiter(_greedy_match_starts(match_lengths), np.int64)

    # Word and gap tokens alternate within a piece, so index parity identifies the words.
    token_counts = pc.list_value_length(pieces["parts"]).to_numpy()
    piece_offsets = np.append(0, token_counts.cumsum())
    first_word_offsets = piece_offsets[:-1] + pieces["gap_first"].to_numpy(
        zero_copy_only=False
    )
    token_starts = np.flatnonzero(
        (np.arange(piece_offsets[-1]) ^ first_word_offsets.repeat(token_counts)) & 1
        == 0
    )[word_starts]
    segment_offsets = np.sort(
        np.concatenate(
            [
                piece_offsets,
                token_starts,
                token_starts + 2 * match_lengths[word_starts] - 1,
            ]
        )
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(segment_offsets, pieces["parts"].flatten()), ""
    )
    n_prior_matches = np.searchsorted(token_starts, piece_offsets)
    segments = pa.ListArray.from_arrays(
        2 * n_prior_matches + np.arange(len(piece_offsets)), texts
    )
    return (
        pieces.select(["doc_id", "piece_no"])
        .append_column("cuts", segments)
        .filter(np.diff(n_prior_matches) > 0)
    )


def _observed_minus_expected() -> Column:
    """Return an n-gram's observed minus expected count. Exact decimal products guarantee the correct sign."""
    count, prefix_total, suffix_total, total = (
        F.col(name).cast("decimal(18)") for name in _COUNT_COLUMNS
    )
    return (count * total - prefix_total * suffix_total).cast("double") / F.col("total")


def _log_likelihood_ratio() -> Column:
    """Compute the log-likelihood ratio of an n-gram's 2x2 contingency table.

    All four cells deviate from their expected counts by the same magnitude. Reusing that value avoids
    precision loss in the very large fourth cell.
    """
    count, prefix_total, suffix_total, total, excess = map(
        F.col, (*_COUNT_COLUMNS, "excess")
    )
    cells = [
        (count, excess),
        (prefix_total - count, -excess),
        (suffix_total - count, -excess),
        (total - prefix_total - suffix_total + count, excess),
    ]
    return 2 * sum(
        F.when(observed > 0, -observed * F.log1p(-residual / observed)).otherwise(0.0)
        for observed, residual in cells
    )


def _greedy_match_starts(match_lengths: np.ndarray) -> Iterator[int]:
    """Yield the start indices of non-overlapping matches, left to right, given the longest match at each word."""
    starts = np.flatnonzero(match_lengths)
    previous_end = 0
    for start, length in zip(
        starts.tolist(), match_lengths[starts].tolist(), strict=True
    ):
        if start >= previous_end:
            previous_end = start + length
            yield start
