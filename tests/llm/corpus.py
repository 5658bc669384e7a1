"""Small test corpora and pure-Python reference implementations of the operators.

All texts are synthetic, generated from random syllables.
"""

import random
from collections import Counter
from itertools import combinations

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES[:8]]]
FREQUENCIES = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "place",
    "key",
    "node",
    "count",
    "document",
    "length",
    "first",
    "a.b",
]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, FREQUENCIES, k=num_words))


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, or from texts with their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def edge_case_rows() -> list[tuple]:
    rng = random.Random(99)
    duplicate_text = prose(rng, 30)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, prose(rng, 30)),
        (5, prose(rng, 30)),
        (None, prose(rng, 30)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "雪 \U0001f600 é \x00"),
        (6, prose(rng, 120_000)),
    ]


def word_bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def character_set(line: str) -> Counter:
    return Counter({line.lower()[i : i + 7] for i in range(max(1, len(line) - 6))})


def jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap / (left.total() + right.total() - overlap)


def find_cluster_representatives(bags: list[Counter]) -> list[int]:
    """Return the lowest index in each bag's connected component, linking at Jaccard >= 0.8."""
    labels = list(range(len(bags)))
    for a, b in combinations(range(len(bags)), 2):
        if labels[a] != labels[b] and jaccard(bags[a], bags[b]) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
