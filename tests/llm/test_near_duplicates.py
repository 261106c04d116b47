import pytest

from citylake.llm.near_duplicates import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import create_df, values
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    random_text,
)


def check_groups(spark, texts, config: LshForestConfig) -> list[int]:
    actual = values(find_near_duplicates(make_documents_df(spark, texts), config))
    expected = brute_force.near_duplicate_groups(texts, config.shingle_words)
    assert actual == [
        (n, size, group, n == group) for n, (size, group) in enumerate(expected)
    ]
    return [group for _, group in expected]


def test_threshold_transitive_and_edge_cases_match_brute_force(spark):
    chain_words = random_text(1, 400).split()
    base_words = random_text(2, 104).split()
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    at_threshold = [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
    ]
    texts = [
        *at_threshold,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *"Éé",
        "echo " * 5,
    ]
    assert check_groups(spark, texts, LshForestConfig())[:33] == [0, 0, 2, *[3] * 30]


@pytest.mark.parametrize(
    "forest", [LshForestConfig(), LshForestConfig(slice_size=40, block_shingles=9_000)]
)
def test_finds_all_near_duplicates_in_dense_clusters(spark, forest):
    original = random_text(3, 200)
    omitted_original = random_text(4, 200)
    shared_passage = random_text(5, 100)
    texts = [
        *[mutate_text(original, seed, 1 + seed % 6) for seed in range(150)],
        original,
        *[mutate_text(omitted_original, seed, 3) for seed in range(80)],
        *[
            f"{shared_passage} {random_text(seed, 8 + seed % 30)}"
            for seed in range(100, 250)
        ],
    ]
    assert len(set(check_groups(spark, texts, forest))) > 100


def test_keeps_exactly_one_row_per_group(spark):
    first = random_text(6, 200)
    second = random_text(7, 200)
    third = random_text(8, 200)
    expected = [
        (None, third, "a"),
        (2, first, "a"),
        (2, second, "a"),
        (4, None, "a"),
        (5, "", "a"),
    ]
    duplicates = [
        expected[0],
        expected[1],
        (None, first, "a"),
        (3, mutate_text(second, 1, 1), "a"),
    ]
    deduped_df = drop_near_duplicates(
        create_df(spark, DOCUMENTS_SCHEMA, duplicates + expected)
    )
    assert values(deduped_df) == values(create_df(spark, DOCUMENTS_SCHEMA, expected))
