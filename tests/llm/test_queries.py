"""Check the queries on the provided datasets against brute-force results or held-out labels."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citylake.llm import queries
from citylake.llm.boilerplate import html_to_text
from citylake.llm.training import in_fold
from tests.helpers import values
from tests.llm import brute_force
from tests.llm.test_repeats import collect_repeat_groups


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


def read_rows(tables_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{tables_dir}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(tables) -> dict:
    return dict(read_rows(tables, "documents", "doc_id", "text"))


def digest(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def test_quality_verdicts(spark, tables, texts):
    quality_labels = dict(read_rows(tables, "labels", "doc_id", "quality"))
    actual = values(queries.quality_verdicts(spark, tables))
    assert [row[1:6] for row in actual] == list(
        map(brute_force.measurements, texts.values())
    )
    assert all(row[6] == (row[1] < 50 or 2 * row[5] > row[1]) for row in actual)
    label_matches = [
        row[7] == quality_labels[row[0]]
        for row in actual
        if row[0] in quality_labels and row[1] >= 50
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)


def test_secret_spans(spark, tables, texts):
    actual = values(queries.secret_spans(spark, tables))
    assert [row[0] for row in actual] == list(texts)
    for doc_id, *counts, base_digest, spans, _ in actual:
        expected = [
            ":".join(map(str, span))
            for span in brute_force.find_pattern_secrets(texts[doc_id])
        ]
        kind_counts = Counter(span.partition(":")[0] for span in expected)
        assert counts == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ]
        assert base_digest == digest(",".join(expected)) and set(expected) <= set(
            spans.split(",")
        )


def test_near_duplicate_groups(spark, tables, texts):
    ids = list(texts)
    expected = brute_force.near_duplicate_groups(list(texts.values()), 4)
    assert values(queries.near_duplicate_groups(spark, tables)) == [
        (doc_id, size, ids[first_index], doc_id == ids[first_index])
        for doc_id, (size, first_index) in zip(ids, expected)
    ]


def test_benchmark_overlap(spark, tables, texts):
    items = read_rows(tables, "benchmark", "item_id", "text")
    expected = brute_force.benchmark_overlaps(texts.values(), items, 10)
    assert [row[1:6] for row in values(queries.benchmark_overlap(spark, tables))] == [
        (n_words, n_matched, len(ids), digest(",".join(ids)), n_matched > 0)
        for n_words, n_matched, ids in expected
    ]


def test_repeated_passages(spark, tables, texts):
    expected = brute_force.without_repeats(texts.values(), 200)
    actual = values(queries.repeated_passages(spark, tables))
    assert [
        (n_bytes - n_removed, *rest) for _, n_bytes, n_removed, *rest in actual
    ] == [
        (len(kept_bytes), len(spans), digest(kept_bytes))
        for spans, kept_bytes in expected
    ]


def test_maximal_repeat_groups(spark, tables, texts):
    expected = brute_force.long_maximal_repeats(texts, 200)
    assert (
        collect_repeat_groups(queries.maximal_repeat_groups(spark, tables))
        == expected
        != []
    )


def test_copied_passages(spark, tables, texts):
    expected = brute_force.remove_duplicate_passages(list(texts.items()), 13)
    assert [row[1:] for row in values(queries.copied_passages(spark, tables))] == [
        (
            n_words,
            n_words - len(brute_force.split_words(kept_text)),
            digest(kept_text),
            len(spans),
        )
        for n_words, spans, kept_text in expected
    ]


def test_url_verdicts(spark, tables):
    assert values(queries.url_verdicts(spark, tables)) == [
        (page_id, *brute_force.classify_url(url, queries.URL_RULES))
        for page_id, url in read_rows(tables, "pages", "page_id", "url")
    ]


def test_source_mix(spark, tables, texts):
    plan = queries.source_mix(spark, tables)
    sizes = [
        (doc_id, len(brute_force.split_words(text))) for doc_id, text in texts.items()
    ]
    assert values(plan, "doc_id", "size") == sizes
    source_stats = values(
        plan.groupBy("source", "target").agg(F.sum("taken"), F.max("size"))
    )
    assert sum(row[1] for row in source_stats) == pytest.approx(
        sum(size for _, size in sizes)
    )
    assert all(
        abs(sampled - target) <= max_size / 2 + 1
        for _, target, sampled, max_size in source_stats
    )


def test_documents_without_boilerplate(spark, tables):
    ids, sources, raw_texts = zip(
        *read_rows(tables, "documents", "doc_id", "source", "text")
    )
    expected = brute_force.without_boilerplate(
        raw_texts, sources, max_ratio=0.1, min_pages=5
    )
    result_df = queries.documents_without_boilerplate(spark, tables)
    assert values(result_df, "doc_id", "text") == list(
        zip(ids, expected)
    ) and expected != list(raw_texts)


def test_pages_without_boilerplate(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    pages = queries.read_table(spark, tables_dir, "pages").withColumn(
        "text", html_to_text("html")
    )
    ids, urls, page_texts = zip(*values(pages, "page_id", "url", "text"))
    hosts = [brute_force.classify_url(url, [])[0] for url in urls]
    expected = brute_force.without_boilerplate(
        page_texts, hosts, max_ratio=0.1, min_pages=5
    )
    result_df = queries.pages_without_boilerplate(spark, tables_dir)
    assert values(result_df, "page_id", "host", "text") == list(
        zip(ids, hosts, expected)
    )
    assert all(expected) and expected != list(page_texts)


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_classifiers_are_accurate_without_label_leakage(
    spark, data_root, tmp_path, query, label, fold, folds
):
    tables_dir = str(data_root / "sf0.1")
    true_labels = dict(read_rows(tables_dir, "labels", "doc_id", label))
    scores = values(query(spark, tables_dir))
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % folds == fold) for row in scores
    )
    confusion = Counter(
        (true_labels[row[0]], row[3])
        for row in scores
        if row[1] and row[0] in true_labels
    )
    assert (
        confusion[0, 0] > 9 * confusion[0, 1] and confusion[1, 1] > 9 * confusion[1, 0]
    )

    flipped_label = F.when(in_fold(fold, folds), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels = queries.read_table(spark, tables_dir, "labels").withColumn(
        label, flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{tables_dir}/documents.parquet")
    assert values(query(spark, str(tmp_path))) == scores
