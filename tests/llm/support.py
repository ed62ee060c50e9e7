"""Synthetic texts and pure-Python reference implementations of logic shared by several operators."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Élan  vital\n\n\nof\ta \xa0word 🙂 naïve \u3000 全角。 end. ",
    "nul\x00inside and \x1c separators \x85 too",
    "it's  <|endoftext|> \n\n<|endoftext|>.",
    "12345 67890 !?",
    "x" * 5000,
    "again and " * 20_000,
]


def split_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words, lower-casing ASCII letters only."""
    return (text or "").encode().lower().split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
