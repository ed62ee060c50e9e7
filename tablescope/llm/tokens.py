"""Token ids from a `tokenizers` vocabulary file, for whole columns of text."""

import json
import os
import string
from collections.abc import Callable, Sequence
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from tablescope.llm.rank_merges import to_tiktoken_encoding
from tablescope.llm.texts import is_in, lengths_to_offsets, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# First bytes of the UTF-8 forms of white space beyond ASCII.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 256
_WORD_DELIMITERS = b" \n"
_PUNCTUATION = b".,;:!?"
# UTF-8 bytes below this spell Latin, Greek and Cyrillic, which libraries of any recent Unicode version split alike.
_FIRST_UNSETTLED_BYTE = 0xD4


def resolve_vocabulary_path(
    path: str | None, default_name: str = DEFAULT_VOCABULARY
) -> Path:
    """The file at `path`, or else the one of the default name in `$TOKENIZER_DIR`."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def once_per_worker(method: Callable) -> property:
    """A property whose value is kept in its owner's broadcast dictionary `_shared`."""

    @wraps(method)
    def remembered(owner):
        state = owner._shared.value
        if method.__name__ not in state:
            state[method.__name__] = method(owner)
        return state[method.__name__]

    return property(remembered)


class Encoder:
    """Gives exactly the tokenizer's ids, with no special tokens added, several times faster.

    A byte-level BPE never merges across the start of a word, so each distinct word is encoded once and remembered.
    Any other kind of tokenizer is given whole texts. The file at `path`, by default a vocabulary in `$TOKENIZER_DIR`,
    is broadcast, so executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        # A worker keeps a broadcast value from one task to the next, and with it all that was added to it.
        self._shared = spark.sparkContext.broadcast(
            {"definition": resolve_vocabulary_path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets at which each starts and the last one ends."""
        data, offsets = utf8_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._word_starts is not None:
            is_cut[:-2] = is_in(data[:-1], _WORD_DELIMITERS) & is_in(
                data[1:], self._word_starts
            )
            is_cut[1:-1] |= is_in(data[:-1], string.ascii_letters.encode()) & is_in(
                data[1:], _PUNCTUATION
            )
        # What follows a text's last byte belongs to the next text.
        is_cut[offsets - 1] = False
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Whether a sentence ends between each id and the next: at a line break, or at closing punctuation."""
        breaks, closes, opens = self._spellings
        return breaks[ids[:-1]] | closes[ids[:-1]] & opens[ids[1:]]

    @once_per_worker
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._shared.value["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @once_per_worker
    def _by_ranks(self) -> Encoding | None:
        if self._word_starts is None:
            return None
        return to_tiktoken_encoding(
            self._tokenizer, json.loads(self._shared.value["definition"])["model"]
        )

    @once_per_worker
    def _ordinary_bytes(self) -> bytes:
        """A text of only these bytes holds no added token, and may be encoded by ranks."""
        added = {
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        return bytes(
            value for value in range(_FIRST_UNSETTLED_BYTE) if value not in added
        )

    @once_per_worker
    def _word_starts(self) -> bytes | None:
        """The bytes that surely start a word after a space, or None if texts may not be cut into words."""
        settings = json.loads(self._shared.value["definition"])
        splitter = settings.get("pre_tokenizer") or {}
        added = settings.get("added_tokens") or []
        plain = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex")
            and not splitter["add_prefix_space"]
        )
        separators = set(_WORD_DELIMITERS + _PUNCTUATION)
        reaching = any(
            t["lstrip"] or t["rstrip"] or separators & set(t["content"].encode())
            for t in added
        )
        if settings.get("normalizer") or reaching or not plain:
            return None
        unsure = (
            bytes(range(33))
            + UNICODE_SPACE_LEAD_BYTES
            + bytes(token["content"].encode()[0] for token in added)
        )
        return bytes(value for value in range(256) if value not in unsure)

    @once_per_worker
    def _spellings(self) -> list[np.ndarray]:
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        spelled = pa.array(self._tokenizer.decode_batch([[number] for number in ids]))
        patterns = (r"[\n。！？]", r"""[.!?…]["')\]]*$""", r"^ ")
        return [
            pc.match_substring_regex(spelled, pattern).to_numpy(zero_copy_only=False)
            for pattern in patterns
        ]

    @once_per_worker
    def _token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for; a byte-level vocabulary spells each byte as one character."""
        added = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        vocabulary = self._tokenizer.get_vocab()
        sizes = [
            len(spelling.encode() if spelling in added else spelling)
            for spelling in vocabulary
        ]
        return np.bincount(list(vocabulary.values()), sizes).astype(int)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """The ids of distinct words. The words used most recently are remembered in a compact table."""
        known = self._shared.value.get("known") or pa.record_batch(
            {"word": words[:0], "ids": _to_list_array([], [0])}
        )
        places = pc.index_in(known["word"], words)
        old = places.drop_null().to_numpy()
        new = np.flatnonzero(np.bincount(old, minlength=len(words)) == 0)
        fresh = pa.record_batch(
            {"word": words.take(new), "ids": self._encode_new(words.take(new))}
        )
        used = pa.concat_batches([known.filter(places.is_valid()), fresh])
        short = used.filter(
            pc.less_equal(pc.binary_length(used["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        self._shared.value["known"] = pa.concat_batches(
            [short, known.filter(places.is_null())]
        )[:_MAX_CACHED_WORDS]
        return used["ids"].take(np.argsort(np.concatenate([old, new])))

    def _encode_new(self, words: pa.Array) -> pa.LargeListArray:
        """Words that start at a sure boundary are strung together, to save calls, and parted again by their bytes.

        Ordinary words are strung apart from the others, so that one odd word does not slow a whole string.
        """
        data, offsets = utf8_bytes(words)
        can_string = np.zeros(len(words), bool)
        is_ordinary = (
            np.diff(lengths_to_offsets(~is_in(data, self._ordinary_bytes))[offsets])
            == 0
        )
        if self._word_starts is not None:
            first, second = (
                data.take(offsets[:-1] + place, mode="clip") for place in (0, 1)
            )
            can_string = (
                (np.diff(offsets) > 1)
                & is_in(first, _WORD_DELIMITERS)
                & is_in(second, self._word_starts)
            )
        order = np.lexsort([is_ordinary, can_string])
        n_alone = np.count_nonzero(~can_string)
        alone = [self._ids_of(word) for word in words.take(order[:n_alone]).to_pylist()]

        data, offsets = utf8_bytes(words.take(order[n_alone:]))
        strings = np.split(data, offsets[:-1:_WORDS_PER_CALL])
        strung = np.concatenate([self._ids_of(part.tobytes()) for part in strings])
        edges = lengths_to_offsets(self._token_bytes[strung]).searchsorted(offsets)
        both = pa.concat_arrays(
            [
                _to_list_array(alone, lengths_to_offsets(list(map(len, alone)))),
                _to_list_array([strung], edges),
            ]
        )
        return both.take(np.argsort(order))

    def _ids_of(self, text: bytes) -> np.ndarray:
        if self._by_ranks and not text.translate(None, self._ordinary_bytes):
            return self._by_ranks.encode_to_numpy(text.decode(), disallowed_special=())
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )


def _to_list_array(ids: list[np.ndarray], offsets: Sequence[int]) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.uint32), *ids])
    )
