import random

import pyarrow as pa
import pytest

from citylake.llm import substrings
from citylake.llm.substrings import remove_copied_passages
from tests.helpers import create_df, collect_records
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, mutate_text, random_text


def check_removal(spark, rows, min_words: int = 13, seed_words: int = 6) -> list[dict]:
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    docs = create_df(
        spark, "doc_id long, text string, number int", indexed_rows
    ).repartition(3)
    records = collect_records(remove_copied_passages(docs, min_words, seed_words))
    records.sort(key=lambda row: row["number"])
    expected = brute_force.remove_duplicate_passages(rows, min_words)
    assert [
        (row["n_words"], row["spans"], row["kept_text"]) for row in records
    ] == expected
    assert all(
        row["n_removed"] == sum(s["end"] - s["start"] for s in row["spans"])
        for row in records
    )
    return records


def test_passages_at_min_length_and_edge_cases_match_brute_force(spark):
    words = random_text(1, 40_000).split()
    shared_passage = random_text(2, 30)
    texts = [
        " ".join(words),
        f"a {' '.join(words[2_040:2_053])} b {' '.join(words[5_000:5_012])} c",
        "\n\t ".join(words[1_000:9_000]),
        f"x{' '.join(words[100:113])} and {' '.join(words[200:213])}x",
        f"{shared_passage} and once more {shared_passage}",
        *[
            f"{random_text(seed, 20)} {shared_passage} {random_text(-seed, 5)} {shared_passage}"
            for seed in range(10, 50)
        ],
        *[mutate_text(random_text(3, 300), seed, 6) for seed in range(20)],
        *EDGE_CASE_TEXTS * 2,
        f"start {'echo ' * 40}end",
    ]
    duplicate_id_rows = [
        (900, random_text(4, 20)),
        (900, random_text(4, 20)),
        (None, random_text(4, 30)),
        (None, random_text(4, 40)),
    ]
    records = check_removal(
        spark, [*enumerate(texts), *duplicate_id_rows, (-5, random_text(3, 300))]
    )
    assert records[1]["matches"] == [{"start": 1, "end": 14, "source_id": 0}]


@pytest.mark.parametrize("min_words, seed_words", [(9, 2), (1, 6)])
def test_anchor_only_match_in_earlier_text_does_not_mask_duplicate_window(
    spark, min_words, seed_words
):
    rng = random.Random(4)
    word_lists = [
        rng.choices(["a", "aa", "é"], k=rng.randint(0, 60)) for _ in range(150)
    ]
    ids = rng.sample(range(-500, 500), len(word_lists))
    check_removal(
        spark, list(zip(ids, map(" ".join, word_lists))), min_words, seed_words
    )


def test_periodic_text_is_searched_for_only_one_period():
    batch = pa.record_batch({"bytes": [b"- " * 500_000, b"a b c " * 100_000]})
    *_, passages = substrings._extract_passages(13, batch)
    assert [len(passage.split()) for passage in passages.to_pylist()] == [13, 15]
