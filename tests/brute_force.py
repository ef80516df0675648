"""Brute-force reference implementations for validating the optimized algorithms."""

import random
import re


def lcs_length(left: str, right: str) -> int:
    """Compute the length of the longest common subsequence with dynamic programming."""
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def token_set_score(left: str, right: str) -> int:
    """Compute the token-set similarity score directly from its definition."""
    a, b = (
        {word.lower() for word in re.findall(r"\w+", re.sub("[\x80-\xff]", "", name))}
        for name in (left, right)
    )
    if not a or not b:
        return 0
    shared = sorted(a & b)
    i = " ".join(shared)
    x = " ".join(shared + sorted(a - b))
    y = " ".join(shared + sorted(b - a))
    return round(
        max(200 * lcs_length(s, t) / len(s + t) for s, t in ((i, x), (i, y), (x, y)))
    )


def generate_similar_names(seed: int, count: int) -> list[str]:
    """Generate short, distinct names with typos so that many pairs score near any threshold."""
    rng = random.Random(seed)
    words = [
        "tumor",
        "sarcoma",
        "carcinoma",
        "acute",
        "lung",
        "β",
        "2",
        "aaaa",
        "Leukemia",
    ]

    def add_typos(word: str) -> str:
        return "".join(
            rng.choices([c, "", c + "a", "o"], [16, 1, 1, 1])[0] for c in word
        )

    names = {"", "!!!", "é"}
    while len(names) < count:
        sampled_words = rng.choices(words, k=rng.randint(1, 3))
        names.add(rng.choice([" ", ", "]).join(map(add_typos, sampled_words)))
    return sorted(names)


def find_components(
    nodes: set[str], edges: list[tuple[str, str]]
) -> set[frozenset[str]]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
