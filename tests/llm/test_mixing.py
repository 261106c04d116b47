import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from citylake.llm.mixing import mix_sources, plan_mix
from tests.helpers import create_df, collect_records, values
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df

SOURCE_COUNTS = {"Z": 9_000, "a": 300, "b": 3, "blank": 2, "é": 2_500, None: 4_000}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    texts = [None if s == "blank" else "w " * rng.randint(0, 20) for s in sources]
    return make_documents_df(spark, texts, sources)


def check_targets(plan: list[dict], weights: dict, share: float = 1.0):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = brute_force.mix_targets(sizes, weights, share)
    for row in plan:
        assert row["source_size"] == sizes[row["source"]]
        assert abs(row["target"] - targets[row["source"]]) < 1e-6
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
    assert all(abs(sampled_sizes[source] - targets[source]) <= 10.5 for source in sizes)


def test_sources_reach_capped_targets_and_smaller_mix_is_subset(corpus):
    weights = dict(zip(SOURCE_COUNTS, [1, 2, 3, 1, 2, 3]))
    full_plan = collect_records(plan_mix(corpus))
    partial_plan = collect_records(plan_mix(corpus.repartition(5), share=0.4))
    check_targets(full_plan, weights)
    check_targets(partial_plan, weights, share=0.4)

    copies = {row["doc_id"]: row["copies"] for row in full_plan}
    assert all(row["copies"] <= copies[row["doc_id"]] for row in partial_plan)
    assert values(mix_sources(corpus), "doc_id", "epoch") == sorted(
        (doc_id, epoch + 1)
        for doc_id, count in copies.items()
        for epoch in range(count)
    )


def test_histogram_cutoff_matches_full_sort_by_rank(corpus):
    rank = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 28).alias(
        "rank"
    )
    plan = collect_records(
        plan_mix(corpus)
        .join(corpus.select("doc_id", rank), "doc_id")
        .filter("size > 0")
    )
    for source in SOURCE_COUNTS.keys() - {"blank"}:
        rows = sorted(
            (row for row in plan if row["source"] == source),
            key=lambda row: row["rank"],
        )
        epochs, remainder = divmod(round(rows[0]["target"]), rows[0]["source_size"])
        prefix_sums = [0, *accumulate(row["size"] for row in rows)]
        cutoff = min(
            range(len(prefix_sums)),
            key=lambda count: abs(prefix_sums[count] - remainder),
        )
        assert [row["copies"] for row in rows] == [
            epochs + (i < cutoff) for i in range(len(rows))
        ]


def test_excludes_sources_missing_from_weights_table(spark, corpus):
    weight_rows = [("a", 1.0), ("b", 0.5), ("b", None), ("unknown", 9.0)]
    plan = collect_records(
        plan_mix(corpus, create_df(spark, "source string, weight double", weight_rows))
    )
    check_targets(plan, dict.fromkeys(SOURCE_COUNTS, 0) | {"a": 1, "b": 0.5})
