"""Vectorized alignment of token boundaries between a byte-level BPE (A) and a SentencePiece model (B).

Both libraries report the character span of each token, which gives approximate boundaries. Tokens that share a
character, such as parts of a multibyte character or byte-fallback pieces, are separated by their decoded byte lengths.
"""

import json
import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablescope.llm.rank_merges import token_to_bytes
from tablescope.llm.texts import (
    to_binary_array,
    is_in,
    lengths_to_offsets,
    text_slices,
    utf8_bytes,
)
from tablescope.llm.tokens import (
    UNICODE_SPACE_LEAD_BYTES,
    once_per_worker,
    resolve_vocabulary_path,
)

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
# Each tokenizer's ids, followed by each alignment group's token count per tokenizer and its width in bytes.
ALIGNMENT_FIELDS = ("ids_a", "ids_b", "sizes_a", "sizes_b", "widths")

_SPACE_MARK = "▁"
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = b".,;:!?"
_WORD_STARTS = bytes(
    value for value in range(33, 256) if value not in UNICODE_SPACE_LEAD_BYTES
)
# A piece matching this pattern would span a word boundary.
_CROSS_WORD_PATTERN = re.compile(rb"[^ ] |.\n|[A-Za-z][.,;:!?]", re.DOTALL)
# A preceding letter never changes a word's tokens, so this is appended to words ending in a non-letter when batching.
_FILLER = b"\na"
_STRING_BYTES = 1 << 12
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32


class SpanAligner:
    """Aligns A's tokens for the space-prefixed text with B's tokens for the text (B adds the leading space itself).

    Special tokens are neither added nor recognised. If neither tokenizer can merge across words, each distinct word
    is aligned once and cached; otherwise texts are tokenized whole. Both tokenizer files are broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        piece_model_path: str | None = None,
    ):
        definition = json.loads(
            resolve_vocabulary_path(tokenizer_path).read_text(encoding="utf-8")
        )
        if (definition.get("decoder") or {}).get("type") != "ByteLevel":
            raise ValueError("The first tokenizer must have a byte-level vocabulary")
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        is_standard = (
            pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
            and not definition.get("normalizer")
        )
        payload = {
            "definition": json.dumps(
                definition | dict.fromkeys(("post_processor", "truncation", "padding"))
            ),
            "model": resolve_vocabulary_path(
                piece_model_path, DEFAULT_PIECE_MODEL
            ).read_bytes(),
            "splits_words": is_standard
            and all(token["special"] for token in definition["added_tokens"]),
        }
        self._shared = spark.sparkContext.broadcast(payload)

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Return the `ALIGNMENT_FIELDS` of each text, packed as little-endian 32-bit integers.

        The fields are empty if the text is null or empty, or if it does not round-trip through both tokenizers.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = utf8_bytes(prefixed)
        if not len(data):
            return [pa.repeat(b"", len(texts))] * len(ALIGNMENT_FIELDS)
        boundaries = self._word_cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        aligned = self._remembered(words.dictionary)
        codes, word_offsets = words.indices.to_numpy(), np.searchsorted(
            boundaries, offsets
        )
        is_unaligned = pc.binary_length(aligned["widths"]).to_numpy() == 0
        if is_unaligned.any():
            is_complete = (
                np.diff(lengths_to_offsets(is_unaligned[codes])[word_offsets]) == 0
            )
            codes, word_offsets = codes[
                np.repeat(is_complete, np.diff(word_offsets))
            ], lengths_to_offsets(np.diff(word_offsets) * is_complete)
        per_text = (
            pa.LargeListArray.from_arrays(word_offsets, aligned[name].take(codes))
            for name in ALIGNMENT_FIELDS
        )
        return [
            pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
            for parts in per_text
        ]

    @once_per_worker
    def _a(self) -> Tokenizer:
        # Disable parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._shared.value["definition"])
        tokenizer.encode_special_tokens = True
        return tokenizer

    @once_per_worker
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._shared.value["model"])

    @once_per_worker
    def _bytes_a(self) -> pa.Array:
        added = {
            token_id: token.content.encode()
            for token_id, token in self._a.get_added_tokens_decoder().items()
        }
        ids = range(max(self._a.get_vocab().values()) + 1)
        return pa.array(
            [
                added.get(token_id)
                or token_to_bytes(self._a.id_to_token(token_id) or "")
                for token_id in ids
            ]
        )

    @once_per_worker
    def _bytes_b(self) -> pa.Array:
        def decode_piece(piece_id: int) -> bytes:
            piece = self._b.id_to_piece(piece_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(piece_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        return pa.array(list(map(decode_piece, range(self._b.get_piece_size()))))

    @once_per_worker
    def _words_stand_alone(self) -> bool:
        probe = " a  a\na "
        preserves_whitespace = (
            b"".join(self._bytes_b.take(self._b.encode(probe)).to_pylist())
            == f" {probe}".encode()
        )
        has_cross_word_pieces = any(
            map(_CROSS_WORD_PATTERN.search, self._bytes_b.to_pylist())
        )
        return (
            self._shared.value["splits_words"]
            and preserves_whitespace
            and not has_cross_word_pieces
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and, if words tokenize independently, of word boundaries.

        Words are split before a newline or single space that starts a word, and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            is_space = data == ord(" ")
            is_boundary[1:-2] = (
                is_space[1:-1] & ~is_space[:-2] | (data[1:-1] == ord("\n"))
            ) & is_in(data[2:], _WORD_STARTS)
            is_boundary[1:-1] |= is_in(data[:-1], _LETTERS) & is_in(
                data[1:], _PUNCTUATION
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _remembered(self, words: pa.Array) -> pa.RecordBatch:
        """Return the `ALIGNMENT_FIELDS` of distinct words, keeping short words in an LRU cache across calls."""
        cache = self._shared.value.get("known") or _empty_alignments(words[:0])
        positions = pc.index_in(cache["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        uncached = words.take(misses)
        slices = text_slices(uncached, _STRING_BYTES if self._words_stand_alone else 1)
        aligned = pa.concat_batches(
            [
                cache.filter(positions.is_valid()),
                *(self._aligned(uncached[part]) for part in slices),
            ]
        )
        cacheable = aligned.filter(
            pc.less_equal(pc.binary_length(aligned["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        self._shared.value["known"] = pa.concat_batches(
            [cacheable, cache.filter(positions.is_null())]
        )[:_MAX_CACHED_WORDS]
        return aligned.take(np.argsort(np.concatenate([hits, misses])))

    def _aligned(self, words: pa.Array) -> pa.RecordBatch:
        """Align words with one call per tokenizer. If the round trip fails, bisect to isolate the failing words."""
        parts = [b" a" if self._words_stand_alone else b""]
        for word in words.to_numpy(zero_copy_only=False):
            parts += [
                word,
                (
                    _FILLER
                    if self._words_stand_alone and word[-1] not in _LETTERS
                    else b""
                ),
            ]
        text = b"".join(parts)
        (ids_a, spans_a), (ids_b, spans_b) = self._spans_a(text), self._spans_b(text)
        ends_a = _token_end_offsets(text, spans_a, self._bytes_a.take(ids_a))
        ends_b = _token_end_offsets(text, spans_b, self._bytes_b.take(ids_b))
        if ends_a is None or ends_b is None:
            if len(words) == 1:
                return _empty_alignments(words)
            return pa.concat_batches(
                [
                    self._aligned(words[: len(words) // 2]),
                    self._aligned(words[len(words) // 2 :]),
                ]
            )

        group_offsets = np.append(0, np.intersect1d(ends_a, ends_b, assume_unique=True))
        offsets_a, offsets_b = (
            np.searchsorted(ends, group_offsets, side="right")
            for ends in (ends_a, ends_b)
        )
        group_indices = np.searchsorted(
            group_offsets, lengths_to_offsets(list(map(len, parts)))
        )
        ragged_arrays = [
            (ids_a, offsets_a[group_indices]),
            (ids_b, offsets_b[group_indices]),
        ]
        ragged_arrays += [
            (np.diff(offsets), group_indices)
            for offsets in (offsets_a, offsets_b, group_offsets)
        ]
        word_indices = np.arange(1, len(parts), 2)
        fields = [
            to_binary_array(values.astype("<u4"), offsets).take(word_indices)
            for values, offsets in ragged_arrays
        ]
        return pa.record_batch([words, *fields], ["word", *ALIGNMENT_FIELDS])

    def _spans_a(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return A's token ids and the byte range of the characters each token overlaps."""
        encoding = self._a.encode(text.decode(), add_special_tokens=False)
        char_starts = np.flatnonzero(
            np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
        )
        char_spans = np.fromiter(
            chain.from_iterable(encoding.offsets), np.int64
        ).reshape(-1, 2)
        return np.array(encoding.ids, np.int64), char_starts[char_spans]

    def _spans_b(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return B's token ids and byte ranges. Only a character's last byte-fallback piece has a non-empty range."""
        pieces = self._b.encode(text[1:].decode(), return_type="proto").pieces
        fields = np.fromiter(
            chain.from_iterable((piece.id, piece.begin, piece.end) for piece in pieces),
            np.int64,
        )
        return fields[::3], fields.reshape(-1, 3)[:, 1:] + 1


def _token_end_offsets(
    text: bytes, spans: np.ndarray, tokens: pa.Array
) -> np.ndarray | None:
    """Return the exact end offset of each token, or None if the tokens do not decode to the text.

    A span is trusted if it is non-empty and the next one starts at its end. Other end offsets are derived by
    subtracting decoded byte lengths from the end of the next trusted span.
    """
    data, decoded_offsets = utf8_bytes(tokens)
    if data.tobytes() != text:
        return None
    starts, ends = spans.T
    is_trusted = np.append((ends[:-1] > starts[:-1]) & (ends[:-1] == starts[1:]), True)
    next_trusted = np.flatnonzero(is_trusted)[np.cumsum(is_trusted) - is_trusted]
    return ends[next_trusted] - (
        decoded_offsets[next_trusted + 1] - decoded_offsets[1:]
    )


def _empty_alignments(words: pa.Array) -> pa.RecordBatch:
    empty_column = pa.repeat(pa.scalar(b"", pa.large_binary()), len(words))
    return pa.record_batch(
        [words, *[empty_column] * len(ALIGNMENT_FIELDS)], ["word", *ALIGNMENT_FIELDS]
    )
