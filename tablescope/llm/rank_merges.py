"""Run byte-level BPE with `tiktoken`, which is several times faster, when it produces identical token ids.

`tokenizers` merges only the pairs listed in its file, whereas `tiktoken` merges any pair that concatenates to a token.
Any pair on which they differ would also remain unmerged when that token is encoded on its own. The two therefore agree
on all words if ids follow merge order and every token encodes to itself.
"""

import tiktoken
from tokenizers import Tokenizer

# Regex used by the byte-level pre-tokenizer to split text.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A byte-level vocabulary maps visible bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = dict(
    enumerate(
        (value for value in range(256) if value == 32 or not chr(value).isprintable()),
        256,
    )
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def to_tiktoken_encoding(tokenizer: Tokenizer, model: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level `tokenizer` to a `tiktoken` encoding, excluding added tokens.

    `model` is the model section of the tokenizer file. Return None if equivalence cannot be guaranteed.
    """
    if "merges" not in model or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        return None
    vocab = model["vocab"]
    alphabet = [token for token in vocab if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ranks = [vocab[token] for token in merged_tokens]
    tokenize = tokenizer.model.tokenize
    if (
        len(alphabet) != 256
        or ranks != sorted(set(ranks))
        or any(len(tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None
    mergeable_ranks = {
        token_to_bytes(token): vocab[token] for token in alphabet + merged_tokens
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )
