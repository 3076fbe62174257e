"""Helpers to read corpus tables, materialize intermediate tables to shared storage, and join them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from voxelmill.session import scoped_conf_defaults, materialize

HOT_KEYS = 10_000
BROADCAST_BYTES = 32 << 20

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A job's shuffle files are not needed once its table is written, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared storage and read them back, so that executor loss does not trigger recomputation."""
    with scoped_conf_defaults(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows, label)


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized table if the sum of `row_bytes` is at most `BROADCAST_BYTES`."""
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return broadcast(df) if (total_bytes or 0) <= BROADCAST_BYTES else df


def skew_aware_join(rows: DataFrame, key_stats: DataFrame, key: str) -> DataFrame:
    """Inner join `rows` to `key_stats`, a materialized table with one row per join key and that key's `occurrences`.

    A key is hot if it accounts for more than 1 / `HOT_KEYS` of all occurrences. There are fewer than `HOT_KEYS` such
    keys, so they use a broadcast join and their rows are not shuffled. The remaining rows shuffle without skew.
    """
    (total_occurrences,) = key_stats.agg(F.sum("occurrences")).first()
    hot_keys = key_stats.where(
        col("occurrences") > (total_occurrences or 0) // HOT_KEYS
    )
    non_skewed_rows = rows.join(broadcast(hot_keys.select(key)), key, "left_anti")
    return rows.join(broadcast(hot_keys), key).unionByName(
        non_skewed_rows.join(key_stats, key)
    )
