"""Edge cases: empty tables, duplicate rows and column names that collide with the operators' own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from citylake.llm import (
    boilerplate,
    decontamination,
    mixing,
    quality_rules,
    repeats,
    secrets,
    urls,
)
from citylake.llm.near_duplicates import find_near_duplicates
from citylake.llm.quality_model import fit_quality, with_quality
from citylake.llm.substrings import remove_copied_passages
from citylake.llm.toxicity import fit_toxicity, with_toxicity
from tests.helpers import create_df, collect_records
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_text

CONFLICTING_COLUMNS = (
    "key row size rank count node site line lines at bytes scan label score kept matches found"
    " n_words failure_bits host path rule verdict epoch spans part start"
).split() + ["a.b"]
ROWS = [
    *[(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(None, random_text(1, 90), "a"), (20, random_text(2, 90), "")] * 2,
    (21, random_text(3, 150_000), "a"),
]


def make_labels_df(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def make_benchmark_df(spark):
    return create_df(spark, "item_id long, text string", [(None, "one"), (1, None)])


def judge_as_urls(docs):
    rules = create_df(docs.sparkSession, urls.RULE_SCHEMA, [("block", "one", None)])
    return urls.apply_url_rules(
        docs.withColumn("url", F.concat(F.lit("x://"), "text")), rules
    )


ROW_PRESERVING_OPERATORS = {
    "quality_rules": quality_rules.build_ledger,
    "secrets": secrets.find_secrets,
    "redaction": secrets.redact_secrets,
    "near_duplicates": find_near_duplicates,
    "toxicity": lambda docs: with_toxicity(
        docs, fit_toxicity(docs, make_labels_df(docs))
    ),
    "overlap": lambda docs: decontamination.with_matches(
        docs, make_benchmark_df(docs.sparkSession)
    ),
    "repeats": repeats.remove_repeats,
    "urls": judge_as_urls,
    "mixing": mixing.plan_mix,
    "quality_model": lambda docs: with_quality(
        docs, fit_quality(docs, make_labels_df(docs))
    ),
    "boilerplate": lambda docs: boilerplate.remove_boilerplate(docs, "source"),
    "substrings": remove_copied_passages,
}
# Conflicting columns that each operator is documented to set. Any others it returns must be unchanged.
OVERWRITTEN_COLUMNS = {
    "quality_rules": {"n_words", "failure_bits"},
    "near_duplicates": {"kept"},
    "toxicity": {"score"},
    "overlap": {"matches", "n_words"},
    "repeats": {"spans", "kept"},
    "urls": {"host", "path", "rule", "verdict"},
    "mixing": {"size"},
    "quality_model": {"score"},
    "substrings": {"matches", "n_words", "spans"},
}


def make_edge_case_df(spark, rows):
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_operators_return_one_row_per_input_row(spark, name, rows):
    result = ROW_PRESERVING_OPERATORS[name](make_edge_case_df(spark, rows))
    assert len(set(result.columns)) == len(result.columns)
    records = collect_records(result)
    assert sorted(str(row["doc_id"]) for row in records) == sorted(
        str(row[0]) for row in rows
    )
    passthrough_columns = set(CONFLICTING_COLUMNS).intersection(
        result.columns
    ) - OVERWRITTEN_COLUMNS.get(name, set())
    assert all(
        row[column] == "mine" for row in records for column in passthrough_columns
    )


def test_summaries_are_empty_for_empty_input(spark):
    docs = make_edge_case_df(spark, [])
    assert collect_records(repeats.find_repeat_groups(docs)) == []
    assert (
        collect_records(
            decontamination.summarize_leaked_items(
                ROW_PRESERVING_OPERATORS["overlap"](docs)
            )
        )
        == []
    )
    assert (
        collect_records(
            quality_rules.compute_rule_ablations(quality_rules.build_ledger(docs))
        )
        == []
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_unrelated_columns(spark, tmp_path, name, rows):
    make_benchmark_df(spark).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = make_edge_case_df(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    records = collect_records(result)
    assert result.columns == docs.columns and bool(records) == bool(rows)
    assert all(
        row[column] == "mine"
        for row in records
        for column in CONFLICTING_COLUMNS
        if column != "epoch"
    )
