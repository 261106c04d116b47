"""Rule-based quality filtering, with rule failures recorded as a bitmask.

Scanning the texts is expensive, so it happens once. The resulting ledger table stores each
document's metrics and one bit per failed rule. A policy is a mask over those bits, so changing the
policy or running rule ablations reads only the ledger. Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.arrays import let
from citylake.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    text_or_empty,
    with_struct_fields,
)
from citylake.operators.frames import explode_variants


@dataclass(frozen=True)
class QualityRule:
    """A quality check, where ``fails`` is a SQL predicate over the metric columns.

    Never reuse a ``bit``: it is persisted in existing ledgers.
    """

    bit: int
    name: str
    fails: str

    def __post_init__(self):
        if not 0 <= self.bit < 63:
            raise ValueError("A rule's bit must be from 0 to 62.")

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set. A document is kept if it passes all ``rules``."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def violations(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        return self.violations() == 0


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule(5, "shouting", "100 * n_capitals > 40 * word_chars"),
)
BASE_POLICY = QualityPolicy("v1", RULES[:2])
CURRENT_POLICY = QualityPolicy("v2", RULES)


def build_ledger(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return each document's ``doc_id``, metrics and ``failure_bits`` for ``rules``.

    Words are split on ASCII whitespace and lines on line feeds. The metrics are:

    - ``n_words``: words in the text
    - ``word_chars``: code points in those words
    - ``n_symbols``: occurrences of any of ``#*$%&|<>``
    - ``n_capitals``: uppercase letters
    - ``n_lines``: lines that contain a word
    - ``n_dup_lines``: how many of those lines duplicate an earlier one
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text

    All metrics are 0 for a null or empty text. Duplicate rows and null ids are preserved, and other
    input columns are dropped. Texts are never truncated, and empty input gives an empty ledger.
    """
    metrics = with_struct_fields(
        docs.select("doc_id", "text"), _compute_metrics()
    ).drop("text")
    return metrics.withColumn("failure_bits", _failure_bits(rules))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (rule names) columns to a ledger."""
    failed_rule_names = [F.when(_has_failed(rule), rule.name) for rule in policy.rules]
    return ledger.withColumns(
        {
            "kept": policy.accepts(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.array_compact(
                F.array(*failed_rule_names).cast("array<string>")
            ),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute the impact of each rule in ``policy`` from counts per distinct failure bitmask.

    ``n_failed`` counts the documents that fail the rule. ``n_sole`` counts those that fail only
    this rule, and ``sole_words`` is their total word count. ``n_kept_without`` is the number of
    documents that would be kept if the rule were removed.
    """
    bitmask_counts = ledger.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        {"rule": rule.name, "mask": F.lit(rule.mask).cast("long")}
        for rule in policy.rules
    ]
    bits, mask = F.col("bits"), F.col("mask")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        bitmask_counts.select("*", explode_variants(rules))
        .groupBy("rule")
        .agg(
            sum_if("documents", bits.bitwiseAND(mask) != 0).alias("n_failed"),
            sum_if("documents", bits == mask).alias("n_sole"),
            sum_if("words", bits == mask).alias("sole_words"),
            sum_if("documents", bits.bitwiseOR(mask) == mask).alias("n_kept_without"),
        )
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``policy``, keeping all columns, without a shuffle."""
    metrics = with_struct_fields(
        docs.select(F.struct("*").alias("row"), "text"), _compute_metrics()
    )
    ledger = metrics.withColumn("failure_bits", _failure_bits(policy.rules))
    return ledger.filter(policy.accepts()).select("row.*")


def _has_failed(rule: QualityRule) -> Column:
    return F.col("failure_bits").bitwiseAND(rule.mask) != 0


def _failure_bits(rules: Sequence[QualityRule]) -> Column:
    bits = [F.when(F.expr(rule.fails), rule.mask).otherwise(0) for rule in rules]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0).cast("long"))


def _compute_metrics() -> Column:
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.array_remove(F.split(text, WHITESPACE_PATTERN), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by a trigram that occurs more than once.

    Candidates are found cheaply by sorting integers that pack each trigram's hash and position.
    Only those candidates are then sorted by their text, so hash collisions cannot affect the count.
    """

    def pack_hash_and_position(word: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(word, words[pos + 1], words[pos + 2]), 32) + pos

    def unpack_trigram(candidate: Column) -> Column:
        pos = candidate.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("words"), pos.alias("at"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _filter_duplicates_by_key(
        F.transform(first_words, pack_hash_and_position), lambda x: F.shiftright(x, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda x: x["words"]
    )
    covered_positions = F.transform(
        repeated, lambda x: F.sequence(x["at"], x["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements whose ``key`` is not unique. ``key`` must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def matches_neighbour(value: Column, idx: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, idx - 1)), key(F.get(sorted_values, idx + 1))
            )

        return F.filter(sorted_values, matches_neighbour)

    return let(F.sort_array(values), filter_adjacent_duplicates)
