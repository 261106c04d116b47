"""Check spelling groups against hand-computed and brute-force results, using synthetic misspellings."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citylake.llm.spelling import group_variants, extract_words
from tests.helpers import create_df, values
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS


def make_occurrences_df(spark, counts: dict):
    words = create_df(spark, "word string, n int", list(counts.items()))
    return words.withColumn("root", F.explode(F.sequence(F.lit(1), "n")))


def test_variants_link_to_words_five_times_as_frequent_and_resolve_to_root(spark):
    counts = {
        "colours": 625,
        "colour": 125,
        "collur": 25,
        "callur": 5,
        "coluor": 5,
        "color": 999,
    }
    counts |= {
        "banner": 25,
        "bannér": 25,
        "bannar": 5,
        "bannir": 6,
        "bannur": 4,
        None: 9,
    }
    assert values(group_variants(make_occurrences_df(spark, counts))) == [
        ("bannar", "banner", "banner", 5, 3, 25),
        ("banner", None, "banner", 25, 3, None),
        ("bannir", None, "bannir", 6, 3, None),
        ("bannér", None, "bannér", 25, 3, None),
        ("callur", "collur", "colours", 5, 1, 25),
        ("collur", "colour", "colours", 25, 2, 125),
        ("colour", "colours", "colours", 125, 2, 625),
        ("colours", None, "colours", 625, 1, None),
        ("coluor", None, "coluor", 5, 0, None),
    ]


@pytest.mark.parametrize("block_words", [5_000, 2])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, block_words
):
    rng = random.Random(1)
    words = ["".join(rng.choices("aab ÿ𝔴", k=rng.randint(1, 7))) for _ in range(6_000)]
    counts = {word: rng.choice([1, 1, 2, 5, 25]) for word in words}
    result_df = group_variants(
        make_occurrences_df(spark, counts), 1, 1, block_words=block_words
    )
    assert values(result_df) == brute_force.spelling_groups(counts)


def test_tokenizes_full_text_into_runs_of_latin_letters(spark):
    rows = [(1, "ÉcoLE×2 l'Été œuf"), *[(None, text) for text in EDGE_CASE_TEXTS]] * 5
    rows += [(2, "x" * 69_999)] * 25
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(["word", "n", "a.b"], F.lit(0))
    )
    word_counts = Counter(values(extract_words(docs).filter("doc_id = 1"), "word"))
    assert word_counts == dict.fromkeys(["École×", "l", "Été", "uf"], 5)
    groups = values(group_variants(extract_words(docs), min_length=8))
    assert [(len(word), len(root), n) for word, _, root, n, *_ in groups] == [
        (69_999, 69_999, 25),
        (70_000, 69_999, 5),
    ]


def test_lowercases_only_ascii_letters(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [(1, "INDIGO Indigo INDIGÖ ÀÞ straßE")])
    assert values(extract_words(docs), "word") == [
        "indigo",
        "indigo",
        "indigÖ",
        "straße",
        "ÀÞ",
    ]


def test_empty_input_returns_no_words(spark):
    assert (
        values(group_variants(extract_words(create_df(spark, DOCUMENTS_SCHEMA, []))))
        == []
    )
