"""Tests for the shared skew-aware join and bounded training sampler."""

from collections import Counter

from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.compare import rows
from voxelmill.llm import tables
from voxelmill.llm.training import sample_labelled_documents
from voxelmill.session import scoped_conf_defaults


def test_skew_aware_join_keeps_hot_key_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "HOT_KEYS", 10)
    facts_df = spark.range(6000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    counts_df = (
        facts_df.groupBy("key").agg(count("*").alias("occurrences")).where("key <> 7")
    )
    with scoped_conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = rows(
            tables.skew_aware_join(facts_df, counts_df, "key").withColumn(
                "task", spark_partition_id()
            )
        )
    assert [row[:-1] for row in joined] == rows(facts_df.join(counts_df, "key"))
    assert (
        list(
            Counter(
                partition_id for key, *_, partition_id in joined if key == -1
            ).values()
        )
        == [250] * 8
    )


def test_sample_is_bounded_stratified_and_deduplicated(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'text' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 10) AS label")
    stratum_size = when(col("label") == 1, 10).otherwise(4990)
    sample_df = sample_labelled_documents(
        docs.union(docs), labels.union(labels), 100, stratum_size
    )
    assert rows(sample_df.groupBy("label").count()) == [(0, 90), (1, 10)]
