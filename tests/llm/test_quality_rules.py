import pytest

from citylake.llm import quality_rules as rules
from tests.helpers import physical_plan, values
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

CLEAN_TEXT = random_text(1, 80)
FAILING_TEXTS = {
    "too_short": random_text(2, 49),
    "repeated_phrases": f"{random_text(3, 20)} {random_text(4, 39)} {random_text(3, 20)}",
    "many_symbols": CLEAN_TEXT + " #" * 9,
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 4,
    "odd_word_length": CLEAN_TEXT + "z" * 1_000,
    "shouting": CLEAN_TEXT.upper(),
}


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXTS.values(),
        *[random_text(seed, 300, vocabulary=3 + seed) for seed in range(20)],
        *[
            "a b",
            "a b c",
            "a a a a",
            "a b c A b c",
            "ab c d a bc d",
            "x\n\nx\n \n \nx \nx\r\n",
        ],
        random_text(5, 200_000),
    ]
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = values(
        rules.build_ledger(make_documents_df(spark, texts)), "doc_id", *columns
    )
    assert [row[1:] for row in actual] == [
        brute_force.measurements(text) for text in texts
    ]


def test_each_rule_sets_its_own_failure_bit(spark):
    result_df = rules.apply_policy(
        rules.build_ledger(make_documents_df(spark, list(FAILING_TEXTS.values())))
    )
    assert values(result_df, "doc_id", "failure_bits", "failed_rules", "kept") == [
        (bit, 1 << bit, [name], False) for bit, name in enumerate(FAILING_TEXTS)
    ]


def test_document_exactly_at_threshold_passes(spark):
    half_repeated = f"{random_text(3, 20)} {random_text(4, 40)} {random_text(3, 20)}"
    docs = make_documents_df(spark, [random_text(2, 50), half_repeated, None])
    assert values(rules.filter_by_policy(docs), "doc_id") == [0, 1]


def test_policies_and_ablations_require_only_persisted_ledger(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        FAILING_TEXTS["shouting"],
        FAILING_TEXTS["too_short"].upper(),
        FAILING_TEXTS["many_symbols"],
    ]
    rules.build_ledger(make_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "ledger")
    )
    ledger = spark.read.parquet(str(tmp_path / "ledger"))

    assert values(rules.apply_policy(ledger).filter("kept"), "doc_id") == [0]
    base_policy_df = rules.apply_policy(ledger, rules.BASE_POLICY)
    assert values(base_policy_df.filter("kept"), "doc_id") == [0, 1, 3]
    assert values(rules.compute_rule_ablations(ledger).filter("n_failed > 0")) == [
        ("many_symbols", 1, 1, 89, 2),
        ("shouting", 2, 1, 80, 2),
        ("too_short", 1, 0, 0, 1),
    ]


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark, tmp_path):
    make_documents_df(spark, [CLEAN_TEXT]).write.parquet(str(tmp_path / "docs"))
    plan = physical_plan(
        rules.filter_by_policy(spark.read.parquet(str(tmp_path / "docs")))
    )
    assert (
        "Python" not in plan and "Exchange" not in plan and plan.count("xxhash64") == 1
    )


def test_rule_rejects_out_of_range_bit():
    with pytest.raises(ValueError):
        rules.QualityRule(63, "too_high", "false")
