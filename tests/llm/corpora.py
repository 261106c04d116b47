"""Small synthetic corpora, including edge cases that every operator must handle."""

import random

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé 𝔴𝔬𝔯𝔡𝔰\u00a0with\u2003odd\x85spaces\x00and a null",
    "x" * 70_000,
    "echo " * 6_000,
)


def random_text(seed, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate random pseudo-words that loosely resemble natural language."""
    syllables = "ta re in on the an er st ou ly ha ed or en at es ing de la ci".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % 20] + (
            make_word(word_id // 20) if word_id >= 20 else ""
        )

    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def mutate_text(text: str, seed, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, texts, sources=None):
    rows = zip(range(len(texts)), texts, sources or ["web"] * len(texts))
    return create_df(spark, DOCUMENTS_SCHEMA, list(rows)).repartition(3)
