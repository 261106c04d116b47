"""Data skew tests: one site or source has half the rows, with auto-broadcast and AQE disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from citylake.llm import boilerplate, mixing, urls
from tests.helpers import create_df, collect_records

NUM_ROWS = 4_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def judged(pages):
    rules_df = create_df(
        pages.sparkSession, urls.RULE_SCHEMA, [("block", "hot.test", "/")]
    )
    return urls.apply_url_rules(pages, rules_df)


OPERATORS = {
    "boilerplate": lambda docs_df: boilerplate.remove_boilerplate(docs_df, "source"),
    "mixing": mixing.plan_mix,
    "urls": judged,
}
# The (column, value) that the join must produce for every hot-key row, in every partition.
EXPECTED_VALUES = {
    "boilerplate": ("n_removed_lines", 1),
    "mixing": ("source_size", 3 * NUM_ROWS // 2),
    "urls": ("verdict", "block"),
}


@pytest.fixture
def plain_joins(spark):
    original_conf = {key: spark.conf.get(key) for key in SHUFFLE_JOIN_CONF}
    for key, value in SHUFFLE_JOIN_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    "name, hot", [*[(name, "hot") for name in OPERATORS], ("mixing", None)]
)
def test_hot_key_rows_are_distributed_across_partitions(spark, plain_joins, name, hot):
    row_id = F.col("id")
    source = F.when(row_id % 2 == 0, F.lit(hot)).otherwise(
        F.concat(F.lit("s"), row_id % 400)
    )
    docs_df = spark.range(NUM_ROWS, numPartitions=8).select(
        row_id.alias("doc_id"),
        source.alias("source"),
        F.concat(F.lit("menu\npage "), row_id).alias("text"),
        F.concat(F.lit("http://"), source, F.lit(".test/")).alias("url"),
    )
    rows = collect_records(
        OPERATORS[name](docs_df).withColumn("task", F.spark_partition_id())
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(NUM_ROWS))

    hot_key_rows = [row for row in rows if row["source"] == hot]
    assert max(Counter(row["task"] for row in hot_key_rows).values()) <= NUM_ROWS // 4
    column, expected = EXPECTED_VALUES[name]
    assert {row[column] for row in hot_key_rows} == {expected}
