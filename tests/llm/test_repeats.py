import random
from collections import defaultdict

import pyarrow as pa
import pytest

from citylake.llm import repeats
from citylake.llm.repeats import lcp_intervals, remove_repeats, find_repeat_groups
from tests.helpers import create_df, collect_records, values
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    random_text,
)


def check_removal(spark, texts, min_bytes, **options):
    result_df = remove_repeats(make_documents_df(spark, texts), min_bytes, **options)
    actual = values(result_df, "doc_id", "spans", "kept", "n_bytes", "n_removed")
    assert [row[1:3] for row in actual] == brute_force.without_repeats(texts, min_bytes)
    assert all(
        n_bytes - n_removed == len(kept_bytes)
        for *_, kept_bytes, n_bytes, n_removed in actual
    )


def test_lcp_intervals_are_yielded_bottom_up():
    strings = [b"ab", b"abc", b"abd", b"ax", b"b"]
    actual = list(lcp_intervals(zip(strings, [2, 1, 3, 1, 1])))
    assert actual == [(3, 2, 3), (2, 0, 3), (1, 0, 4), (0, 0, 5)]


def test_repeats_at_min_length_and_across_chunks_match_brute_force(spark):
    long_text = random_text(1, 12_000)
    short_text = random_text(2, 500)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"<{long_text[16_250:16_450]}> <{long_text[32_600:32_799]}>",
        f"{short_text[:300]} and again {short_text[:300]}",
        short_text[1_000:1_100],
        short_text[1_100:1_200],
        short_text[1_000:1_200],
        *[f"{accent}{short_text[2_000:2_198]}{accent}" for accent in "éè©"],
        *[mutate_text(random_text(3, 300), seed, 3) for seed in range(10)],
    ]
    check_removal(spark, texts, 200)


@pytest.mark.parametrize("min_bytes, bucket_pieces", [(1, 2_000), (14, 2_000), (14, 3)])
def test_dense_repeats_match_brute_force_regardless_of_bucket_size(
    spark, min_bytes, bucket_pieces
):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 90))) for _ in range(60)]
    check_removal(spark, [*texts, "Z"], min_bytes, bucket_pieces=bucket_pieces)


def test_short_period_runs_match_brute_force(spark):
    line = random_text(7, 12)
    texts = [
        "-" * 150_000,
        "ab" * 20_000,
        f"<{'=' * 200}>",
        f"<{'+' * 201}>",
        f"[{'ba' * 100}]",
    ]
    texts += [
        f"{random_text(8, 99)}{line * 400}{random_text(9, 99)}",
        f"{'xyz' * 67}x",
        f"{'uvw' * 67}uv",
    ]
    check_removal(spark, texts, 200)


@pytest.mark.parametrize("period", [b"-", b"ab", b"| --- "])
def test_periodic_run_is_indexed_by_first_period_and_one_range(period):
    chunks = pa.record_batch({"key": [0], "at": [0], "bytes": [period * 2_500]})
    (anchors,) = repeats._sample_anchors(200, True, [chunks])
    assert len(anchors) <= 3 and anchors.to_pylist()[-1]["end"] == 2_500 * len(period)


def test_duplicate_rows_count_as_repeats_and_rows_sharing_an_id_stay_separate(spark):
    rows = [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (1, random_text(2, 60)),
        (None, random_text(3, 60)),
    ]
    result_df = remove_repeats(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert values(result_df, "doc_id", "kept_text") == [
        rows[3],
        (1, ""),
        (1, ""),
        rows[2],
    ]


def collect_repeat_groups(occurrences) -> list[tuple]:
    groups = defaultdict(list)
    for row in collect_records(occurrences):
        groups[row["group_id"], row["length"]].append((row["doc_id"], row["start"]))
    return sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    )


def groups_of(spark, texts, *options) -> list[tuple]:
    return collect_repeat_groups(
        find_repeat_groups(make_documents_df(spark, texts), *options)
    )


def test_groups_are_maximal_and_include_all_occurrences(spark):
    passage = random_text(5, 400)
    prefix = random_text(6, 10)
    texts = [
        f"A{passage}B",
        f"CC{passage}D{passage}E",
        f"F{prefix}{passage}G",
        f"{prefix}{passage}",
    ]
    assert groups_of(spark, texts) == [
        (
            len(passage),
            [
                (0, 1),
                (1, 2),
                (1, len(passage) + 3),
                (2, len(prefix) + 1),
                (3, len(prefix)),
            ],
        ),
        (len(prefix + passage), [(2, 1), (3, 0)]),
    ]


def test_dense_repeat_groups_match_brute_force(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 70))) for _ in range(25)]
    texts += [texts[0], "ab" * 20]
    assert groups_of(spark, texts, 9, 8) == brute_force.maximal_repeats(texts, 9)
