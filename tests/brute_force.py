"""Brute-force reference implementations used to verify the distributed algorithms."""

import html
import math
import sys
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import regex


def edit_distances(text: str, candidates: list[str]) -> np.ndarray:
    """Return the Levenshtein distance from `text` to each candidate."""
    width = max(map(len, candidates))
    code_points = (
        np.array(candidates, dtype=f"U{width}")
        .view(np.uint32)
        .reshape(len(candidates), width)
    )
    offsets = np.arange(width + 1)
    row = np.tile(offsets, (len(candidates), 1))
    for i, char in enumerate(text, start=1):
        substitute_or_delete = np.minimum(
            row[:, :-1] + (code_points != ord(char)), row[:, 1:] + 1
        )
        row = np.column_stack([np.full(len(candidates), i), substitute_or_delete])
        row = np.minimum.accumulate(row - offsets, axis=1) + offsets
    return row[np.arange(len(candidates)), list(map(len, candidates))]


def similarities(name: str, candidates: list[str]) -> np.ndarray:
    """Score a normalised name against each candidate, taking the higher of plain and token-sort similarity."""
    scores = []
    for transform in (str, lambda text: " ".join(sorted(text.split()))):
        text, candidate_texts = transform(name), [
            transform(candidate) for candidate in candidates
        ]
        max_lengths = np.maximum(len(text), list(map(len, candidate_texts)))
        scores.append(
            (200 * (max_lengths - edit_distances(text, candidate_texts)) + max_lengths)
            // (2 * max_lengths)
        )
    return np.maximum(*scores)


def best_matches(
    sources: list, targets: list[tuple], threshold: int
) -> dict[str, tuple]:
    """Compare all pairs and return each source name's row count, best match, similarity and target row."""
    last_rows = {
        name.lower().strip(): row
        for row, name in sorted(targets)
        if name and name.strip()
    }
    matches = {}
    for name, count in Counter(
        name.lower().strip() for name in sources if name and name.strip()
    ).items():
        # Names of very different lengths cannot score highly, so prune them to keep the arrays small.
        candidates = [
            other
            for other in last_rows
            if threshold < 60 or len(name) / 9 <= len(other) <= 3 * len(name)
        ]
        scores = similarities(name, candidates) if candidates else np.array([-1])
        best = candidates[scores.argmax()] if scores.max() >= threshold else None
        matches[name] = (
            (count, best, int(scores.max()), last_rows[best])
            if best
            else (count, None, None, None)
        )
    return matches


def partial_similarity(a: str, b: str) -> int:
    """Return the higher of the weighted token-set and substring similarities of two normalised names."""

    def best_score(text: str, candidates: list[str]) -> Fraction:
        pairs = zip(edit_distances(text, candidates).tolist(), candidates)
        return max(
            1 - Fraction(distance, max(len(text), len(candidate)))
            for distance, candidate in pairs
        )

    shared = set(a.split()) & set(b.split())
    sorted_a, sorted_b = (
        " ".join(sorted(shared) + sorted(set(name.split()) - shared)) for name in (a, b)
    )
    scores = [
        95 * best_score(" ".join(sorted(shared)), [sorted_a, sorted_b]),
        95 * best_score(sorted_a, [sorted_b]),
    ]
    shorter, longer = sorted((a, b), key=len)
    if len(longer) >= 1.5 * len(shorter):
        substrings = [
            longer[start : start + len(shorter)]
            for start in range(len(longer) - len(shorter) + 1)
        ]
        scores.append(
            (60 if len(longer) > 8 * len(shorter) else 90)
            * best_score(shorter, substrings)
        )
    return math.floor(max(scores) + Fraction(1, 2))


def best_partial_matches(
    sources, targets: list[tuple], threshold: int
) -> dict[str, tuple]:
    """Return each source name's best match, score and target row, using full and partial similarity on all pairs."""
    last_rows = {
        name.lower().strip(): row
        for row, name in sorted(targets)
        if name and name.strip()
    }
    candidates, matches = list(last_rows), {}
    for name in {name.lower().strip() for name in sources if name and name.strip()}:
        scores = np.maximum(
            similarities(name, candidates),
            [partial_similarity(name, other) for other in candidates],
        )
        best = candidates[scores.argmax()]
        matches[name] = (
            (best, int(scores.max()), last_rows[best])
            if scores.max() >= threshold
            else (None, None, None)
        )
    return matches


def dbscan(
    ids: list[int], points: np.ndarray, radius: float, min_samples: int
) -> list[tuple]:
    """Return each id with its DBSCAN cluster label and role (core, border or noise)."""
    neighbours = [
        np.flatnonzero(((points - point) ** 2).sum(axis=1) <= radius**2)
        for point in points
    ]
    is_core = [len(indices) >= min_samples for indices in neighbours]
    labels = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        frontier = [start]
        while frontier:
            point = frontier.pop()
            if is_core[point] and point not in labels:
                labels[point] = ids[start]
                frontier.extend(neighbours[point])
    rows = []
    for point, key in enumerate(ids):
        clusters = [
            labels[neighbour] for neighbour in neighbours[point] if is_core[neighbour]
        ]
        rows.append(
            (
                key,
                min(clusters, default=-1),
                "core" if is_core[point] else "border" if clusters else "noise",
            )
        )
    return rows


def hdbscan(
    distances_from,
    n: int,
    min_size: int,
    min_samples: int | None = None,
    epsilon: float = 0,
) -> np.ndarray:
    """Compute exact HDBSCAN labels by cutting the mutual-reachability single-linkage tree top-down."""
    rank = (min_samples or min_size) - 1
    core_dist = np.array(
        [np.partition(distances_from(point), rank)[rank] for point in range(n)]
    )
    min_dist = np.full(n, np.inf)
    parent = np.zeros(n, int)
    unvisited = np.ones(n, bool)
    edges = []
    current = 0
    for _ in range(n - 1):
        unvisited[current] = False
        reachability = np.maximum(
            distances_from(current), np.maximum(core_dist, core_dist[current])
        )
        parent[reachability < min_dist], min_dist = current, np.minimum(
            min_dist, reachability
        )
        current = np.where(unvisited, min_dist, np.inf).argmin()
        edges.append((min_dist[current], parent[current], current))

    roots = np.arange(n)
    merges = {}
    sizes = dict.fromkeys(range(n), 1)
    for node, (distance, a, b) in enumerate(sorted(edges), start=n):
        merges[node], sizes[node] = (
            roots[a],
            roots[b],
            1 / max(distance, 1e-12),
        ), sizes[roots[a]] + sizes[roots[b]]
        roots[(roots == roots[a]) | (roots == roots[b])] = node

    birth_lambdas, parents = {}, {}
    sys.setrecursionlimit(max(sys.getrecursionlimit(), n))

    def select_clusters(start: int, birth: float | None) -> tuple[float, list[int]]:
        node, stability, subtrees, birth_lambdas[start] = start, 0.0, [], birth
        while node is not None:
            *children, density = merges[node]
            large = [child for child in children if sizes[child] >= min_size]
            stability += (sizes[node] - (sizes[large[0]] if len(large) == 1 else 0)) * (
                density - (birth or 0)
            )
            subtrees = (
                [select_clusters(child, density) for child in large]
                if len(large) == 2
                else []
            )
            parents.update(dict.fromkeys(large, start))
            node = large[0] if len(large) == 1 else None
        child_stability = sum(mass for mass, _ in subtrees)
        return (
            (child_stability, [c for _, selected in subtrees for c in selected])
            if birth is None or child_stability > stability
            else (stability, [start])
        )

    labels = np.full(n, -1)
    for cluster in select_clusters(2 * n - 2, None)[1]:
        while (
            1 / birth_lambdas[cluster] < epsilon
            and birth_lambdas[parents[cluster]] is not None
        ):
            cluster = parents[cluster]
        frontier = [cluster]
        while frontier:
            node = frontier.pop()
            if node < n:
                labels[node] = cluster
            else:
                frontier.extend(merges[node][:2])
    return labels


def adjusted_rand(labels_a, labels_b) -> float:
    """Return the adjusted Rand index of two labellings; 1 is perfect agreement and 0 is chance."""

    def count_pairs(labels) -> int:
        return sum(math.comb(count, 2) for count in Counter(labels).values())

    expected = (
        count_pairs(labels_a) * count_pairs(labels_b) / math.comb(len(labels_a), 2)
    )
    return (count_pairs(zip(labels_a, labels_b, strict=True)) - expected) / (
        (count_pairs(labels_a) + count_pairs(labels_b)) / 2 - expected
    )


def neighbour_preservation_scores(
    features: np.ndarray, embedding: np.ndarray
) -> tuple[float, float]:
    """Return the mean recall of the 15 nearest cosine neighbours in the embedding and in a 2D PCA baseline."""

    def find_neighbours(points: np.ndarray) -> list[set]:
        distances = (np.square(points - point).sum(axis=1) for point in points)
        return [
            set([n for n in dist.argsort(stable=True)[:16] if n != row][:15])
            for row, dist in enumerate(distances)
        ]

    normalised = features / np.linalg.norm(features, axis=1, keepdims=True)
    svd = np.linalg.svd(normalised - normalised.mean(axis=0), full_matrices=False)
    expected = find_neighbours(normalised)
    projections = embedding, svd.U[:, :2] * svd.S[:2]
    return tuple(
        np.mean(
            [len(a & b) / len(a) for a, b in zip(expected, find_neighbours(coords))]
        )
        for coords in projections
    )


def naive_bayes_loss(training: list[tuple], held_out: list[tuple]) -> float:
    """Return the log loss of Laplace-smoothed multinomial Naive Bayes on (words, stars) rows, ignoring unseen words."""
    counts = defaultdict(lambda: np.ones(5))
    for words, stars in training:
        for word in words:
            counts[word][stars - 1] += 1
    totals = sum(counts.values())
    log_prior = np.log(np.bincount([stars - 1 for _, stars in training]))
    losses = []
    for words, stars in held_out:
        logits = log_prior + sum(
            np.log(counts[word] / totals) for word in words if word in counts
        )
        losses.append(np.logaddexp.reduce(logits) - logits[stars - 1])
    return np.mean(losses)


def newey_west(
    design: np.ndarray, target: np.ndarray, lags: int = 5
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return OLS coefficients, Newey-West standard errors from the sandwich estimator, and residuals."""
    xtx_inv = np.linalg.inv(design.T @ design)
    coefficients = xtx_inv @ design.T @ target
    residuals = target - design @ coefficients
    days = np.arange(len(target))
    kernel = np.maximum(1 - np.abs(np.subtract.outer(days, days)) / (lags + 1), 0)
    scores = design * residuals[:, None]
    return (
        coefficients,
        np.sqrt(np.diag(xtx_inv @ scores.T @ kernel @ scores @ xtx_inv)),
        residuals,
    )


def train_neuron(
    features: np.ndarray,
    target: np.ndarray,
    learning_rate: float = 0.01,
    iterations: int = 1000,
) -> np.ndarray:
    """Train a single ReLU neuron with full-batch updates and return its bias and weights."""
    inputs = np.column_stack([np.ones(len(target)), features])
    weights = np.zeros(inputs.shape[1])
    for _ in range(iterations):
        weights += (
            learning_rate
            * (target - np.maximum(inputs @ weights, 0))
            @ inputs
            / len(target)
        )
    return weights


def flashcards(document: str) -> dict[str, str]:
    """Build cloze flashcards from a whole document, as a mapping from question to answer."""
    cards = {}
    for number, sentence in enumerate(document.split("."), start=1):
        phrases = list(
            regex.finditer(r"(?<![\p{L}\d])((?i:the|an?)|[0-9]+) \p{L}+", sentence)
        )
        n_masked = len(phrases) - 9 * len(phrases) // 10
        masked = (
            phrases[:n_masked] if number % 2 else phrases[len(phrases) - n_masked :]
        )
        for phrase in reversed(masked):
            sentence = sentence[: phrase.start()] + "___" + sentence[phrase.end() :]
        question = sentence.replace("\n", "").strip()
        answer = ",   ".join(phrase[0] for phrase in masked)
        if masked and question.count(" ") >= 3 and not answer[0].isdigit():
            cards[question] = answer
    return cards


def phrase_cards(document: str, phrases: set[str]) -> dict[str, str]:
    """Mask key phrases in a document and return a mapping from question to answer."""
    cards = {}
    for number, sentence in enumerate(document.split("."), 1):
        words, spans = [word.span() for word in regex.finditer(r"\p{L}+", sentence)], []
        for i, (start, _) in enumerate(words):
            ends = [
                end
                for _, end in words[i + 1 : i + 3]
                if sentence[start:end].lower() in phrases
            ]
            if ends and (not spans or start > spans[-1][1]):
                spans.append((start, max(ends)))
        n_masked = len(spans) - 9 * len(spans) // 10
        question = sentence
        masked = spans[:n_masked] if number % 2 else spans[-n_masked:]
        for start, end in reversed(masked):
            question = f"{question[:start]}___{question[end:]}"
        if spans and (question := question.replace("\n", "").strip()).count(" ") >= 3:
            cards[question] = ",   ".join(sentence[start:end] for start, end in masked)
    return cards


def page_elements(markup: str) -> list[dict]:
    """Parse HTML into elements, each with its ancestors in `around` and all descendant text in `text`."""
    elements, stack = [], []
    for token in regex.split(
        r"(<[^>]*>)",
        regex.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>", "", markup),
    ):
        tag = regex.match(r"<(/?)(\w+)(.*)>", token)
        if not token.startswith("<"):
            for element in stack:
                element["text"] += html.unescape(token)
        elif (
            tag
            and tag[1]
            and any(element["tag"] == tag[2].lower() for element in stack)
        ):
            while stack.pop()["tag"] != tag[2].lower():
                continue
        elif tag and not tag[1] and tag[2].lower() not in ("br", "hr", "img", "meta"):
            attributes = regex.findall(
                r"""([\w-]+)=(?|"([^"]*)"|'([^']*)'|(\S+))""", tag[3]
            )
            elements.append(
                {name.lower(): value for name, value in attributes}
                | {"tag": tag[2].lower(), "text": ""}
            )
            elements[-1]["around"] = list(stack)
            stack.append(elements[-1])
    return elements


def page_reviews(url: str, markup: str) -> list[tuple[str, int]]:
    """Extract (review text, rule index) pairs from a page using the first matching rule."""
    elements = page_elements(markup)

    def extract_texts(tag: str | None, attribute: str, pattern: str) -> set[str]:
        matches = [
            e
            for e in elements
            if tag in (None, e["tag"]) and regex.search(pattern, e.get(attribute, ""))
        ]
        return {element["text"].strip() for element in matches}

    by_rule = [
        (
            extract_texts("div", "data-test-target", "^review-body$") - {""}
            if "dinevarro.example" in url.lower()
            else ()
        )
    ]
    for word in ("comment", "review", "feedback", "testimonial"):
        by_rule += [
            extract_texts("p", "class", word),
            extract_texts("div", "class", word),
            extract_texts(None, "id", word),
        ]
    by_rule.append(
        extract_texts("span", "class", r"(^|\s)(review|comment)-(content|text)($|\s)")
    )
    return next(
        (
            [(text, rule) for text in texts if text]
            for rule, texts in enumerate(by_rule)
            if texts
        ),
        [],
    )
