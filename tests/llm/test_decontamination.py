import numpy as np
import pytest

from citylake.llm.decontamination import (
    decontaminate,
    summarize_leaked_items,
    build_suffix_array,
    with_matches,
)
from tests.helpers import create_df, values
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("largest", [1, 3, 2**30])
def test_suffix_array_is_sorted_to_requested_depth(largest):
    tokens = np.random.default_rng(1).choice([0, 1, largest], 500)
    padded = [*tokens, *[0] * 30]
    suffix_array = build_suffix_array(tokens, 30)
    assert sorted(suffix_array) == list(range(500))
    assert [padded[i : i + 30] for i in suffix_array] == sorted(
        padded[i : i + 30] for i in suffix_array
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 2_000])
def test_overlaps_match_brute_force_for_any_block_size(spark, block_bytes):
    items = [
        (item_id, random_text(f"item {item_id}", 30, vocabulary=4))
        for item_id in range(8, 20)
    ]
    items += [
        (1, "ECHO, " * 12),
        (2, "ONE!"),
        (2, "a null"),
        (3, None),
        (4, "?!"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(seed, 40, vocabulary=5) for seed in range(60)],
        "a",
        "null",
    ]
    matched_df = with_matches(
        make_documents_df(spark, texts),
        create_df(spark, ITEMS_SCHEMA, items),
        5,
        block_bytes,
    )
    actual = values(matched_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert [row[1:] for row in actual] == brute_force.benchmark_overlaps(
        texts, items, 5
    )


def test_reports_longest_matches_and_drops_contaminated_documents(spark):
    item_words = random_text("item", 40).split()
    texts = [
        " ".join(["before", *item_words[3:28], "between", *item_words[30:]]).upper(),
        " ".join(item_words[:9]),
        " ".join(item_words[9:19]),
    ]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(7, ", ".join(item_words))])
    matched_df = with_matches(docs_df, benchmark_df)
    assert values(matched_df.selectExpr("doc_id", "inline(matches)")) == [
        (0, 1, 25, "7", 3),
        (0, 27, 10, "7", 30),
        (2, 0, 10, "7", 9),
    ]
    assert values(summarize_leaked_items(matched_df)) == [("7", 2, 25, 0, 1, 3)]
    assert values(decontaminate(docs_df, benchmark_df)) == [(1, texts[1], "web")]


def test_empty_benchmark_removes_nothing(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert values(decontaminate(docs_df, create_df(spark, ITEMS_SCHEMA, []))) == values(
        docs_df
    )


@pytest.mark.parametrize("window", [1, 3, 10])
def test_finds_all_items_with_shared_prefix(spark, window):
    prefix = random_text("instruction", 14).split()
    items = [(size, " ".join(prefix[:size])) for size in range(1, 15)]
    items += [
        (100 + n, " ".join([*prefix, random_text(n, 12, vocabulary=6)]))
        for n in range(30)
    ]
    texts = [text for _, text in items[::3]] + [
        random_text(n, 50, vocabulary=6) for n in range(40, 60)
    ]
    matched_df = with_matches(
        make_documents_df(spark, texts), create_df(spark, ITEMS_SCHEMA, items), window
    )
    actual = values(matched_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert [row[1:] for row in actual] == brute_force.benchmark_overlaps(
        texts, items, window
    )
