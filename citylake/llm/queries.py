"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm import (
    boilerplate,
    decontamination,
    mixing,
    quality_model,
    quality_rules,
    repeats,
    secrets,
    substrings,
    toxicity,
    urls,
)
from citylake.llm.near_duplicates import LshForestConfig, find_near_duplicates
from citylake.llm.training import in_fold
from citylake.sources.paths import stored

# Rules applied by ``url_verdicts``, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its result under the base and current policies."""
    ledger = stored(
        quality_rules.build_ledger(read_table(spark, data_dir, "documents"))
    )
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality_rules.BASE_POLICY.accepts()).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(secrets.RANDOM_KIND)).cast("long").alias("n_random"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), LshForestConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        toxicity.with_toxicity(docs, model), held_out, threshold=0.3
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_matches(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0))
        .cast("long")
        .alias("longest_match"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of maximal repeats of at least 200 bytes in the documents."""
    return repeats.find_repeat_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rows = [
        F.struct(*map(F.lit, rule)).cast(f"struct<{urls.RULE_SCHEMA}>")
        for rule in URL_RULES
    ]
    rules = spark.tvf.inline(F.array(*rows))
    verdicts = urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with sorted sources weighted 1, 2, 3, 1, and so on."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = quality_model.fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(
        quality_model.with_quality(docs, model), held_out, threshold=0.5
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source site."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs, "source")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove lines that repeat across the same host."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        urls.extract_host("url").alias("host"),
        boilerplate.html_to_text("html").alias("text"),
    )
    return boilerplate.remove_boilerplate(stored(pages), "host")


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word 13-grams that occur in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_copied_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
