"""Documents that are made up for the tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['w', 'W', 'é', '語'])}{rng.randrange(vocabulary)}"
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randrange(2)
    return " ".join(words)


def build_edge_case_corpus():
    """Build a corpus of edge cases.

    Includes exact and near duplicates, shared passages, periodic text, a long document, nulls and a duplicate row.
    """
    original = generate_text(1, 120)
    passage = generate_text(2, 45)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "One",
        "a\x00b c d\x1ce\x85f",
        "two words",
        "two  words\n",
    ]
    texts += [original] * 12 + [original.replace(" ", "\n "), original.upper()]
    texts += [apply_random_edits(original, seed, seed % 9) for seed in range(25)]
    texts += [
        f"{generate_text(seed, seed % 40)} {passage} {generate_text(-seed, 30)}"
        for seed in range(100, 130)
    ]
    texts += [
        "a" * 450,
        "ab " * 90,
        "語" * 77,
        " ".join([generate_text(3, 7)] * 9),
        "x" * 100,
        "x" * 99,
        "y" * 101,
    ]
    texts += [f"{generate_text(4, 15_000)} {passage} {generate_text(4, 60)}"]
    ids = random.Random(0).sample(range(-500, 500), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts))
    return [
        *rows,
        (None, original),
        (900, generate_text(5, 50)),
        (900, generate_text(5, 50)),
    ]


def normalize_rows(rows):
    """Normalize rows as the operators do: drop null IDs, replace null text with an empty string and sort by ID."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
