"""Five-stage pipeline that builds a training mix from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing
``documents.parquet`` and ``benchmark.parquet``. It processes the full output of the previous stage.
All stages but the last preserve their input columns. See each operator for how it handles nulls,
empty texts and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.boilerplate import remove_boilerplate
from citylake.llm.decontamination import decontaminate
from citylake.llm.mixing import mix_sources
from citylake.llm.near_duplicates import drop_near_duplicates
from citylake.llm.quality_rules import filter_by_policy
from citylake.llm.queries import read_table
from citylake.session import build_session
from citylake.sources.paths import release, compute_and_store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's repeated boilerplate lines and update ``n_chars``. Keeps all rows."""
    nested_df = docs.select(F.struct("*").alias("row"), "source", "text")
    cleaned_df = remove_boilerplate(nested_df, "source", copies_count_once=True)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (0.8 similarity, five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, with one row per document and ``epoch``."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training mix, materializing each result in shared storage.

    A stage's input and intermediate tables are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_df = docs
        docs = compute_and_store(stage, spark, docs, sf_dir)
        release(input_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the mix as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
