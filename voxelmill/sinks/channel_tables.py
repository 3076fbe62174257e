"""Co-bucketed channel tables that can be joined repeatedly without a shuffle.

A scan is imaged once but traced many times. Each channel is shuffled once, on write, so any tracing can be matched to
the image with a bucketed join. Bucketing on the full voxel key avoids skew, however large a single volume is.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voxelmill import paths
from voxelmill.functions.labels import distance_to_label
from voxelmill.schema import VOXEL_KEY
from voxelmill.sinks.plain_table import write_bucketed
from voxelmill.task_files import TaskFolder

_SCHEMA = "volume_id bigint, x int, y int, z int, value int"
# Stores the bucket count. It is written last, so it also serves as the commit marker.
_BUCKET_COUNT_FILE = "_BUCKETS"


def write_channel(voxels: DataFrame, path: str, buckets: int) -> None:
    """Deduplicate one channel's voxels and write them as a sorted, bucketed table. Fails if `path` exists.

    Channels that will be joined need the same number of `buckets`. Aim for about 50 million voxels per bucket.
    """
    spark = voxels.sparkSession
    paths.require_not_exists(spark, path)
    typed = voxels.select(
        col("volume_id").cast("long"),
        *(col(name).cast("int") for name in (*"xyz", "value")),
    )
    # The partitioning matches the bucketing, so deduplication and the write need no additional shuffle.
    deduped = (
        typed.repartition(buckets, *VOXEL_KEY)
        .groupBy(*VOXEL_KEY)
        .agg(F.max("value").alias("value"))
        .dropna()
    )
    if TaskFolder.at(spark, path).is_object_store:
        write_bucketed(deduped, path, VOXEL_KEY, buckets)
    else:
        deduped.write.insertInto(_register_bucketed_table(spark, path, buckets))
    paths.write_new(spark, f"{path}/{_BUCKET_COUNT_FILE}", str(buckets).encode())


def bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets in a stored channel."""
    if not paths.exists(spark, f"{path}/{_BUCKET_COUNT_FILE}"):
        raise FileNotFoundError(f"{path} holds no finished channel")
    return int(paths.read_bytes(spark, f"{path}/{_BUCKET_COUNT_FILE}"))


def read_channel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored channel, exposing its bucketing to the planner. Works in any session, without a metastore."""
    table_name = _register_bucketed_table(spark, path, bucket_count(spark, path))
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def join_stored_channels(
    spark: SparkSession, image_path: str, dist_path: str
) -> DataFrame:
    """Join two stored channels like `join_channels`, but without a shuffle."""
    if bucket_count(spark, image_path) != bucket_count(spark, dist_path):
        raise ValueError(
            f"{image_path} and {dist_path} have different numbers of buckets"
        )
    image = read_channel(spark, image_path).withColumnRenamed("value", "brightness")
    dist = read_channel(spark, dist_path).withColumnRenamed("value", "distance")
    return image.join(dist.hint("merge"), list(VOXEL_KEY)).withColumn(
        "label", distance_to_label(col("distance"))
    )


def _register_bucketed_table(spark: SparkSession, path: str, buckets: int) -> str:
    """Register `path` as an external table and return its name. Spark keeps bucketing metadata only in the catalog."""
    location = paths.qualified_path(spark, path)
    bucket_key = ", ".join(VOXEL_KEY)
    table_name = f"voxelmill_channel_{hashlib.sha256(location.encode()).hexdigest()[:24]}_{buckets}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({_SCHEMA}) USING parquet "
        f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets} BUCKETS LOCATION {{location}}",
        location=location,
    )
    return table_name
