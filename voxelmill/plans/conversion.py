"""Jobs that produce volume text files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, when

from voxelmill.functions.values import Mode
from voxelmill.operators.planes import channel_depths
from voxelmill.operators.voxels import in_channel
from voxelmill.plans.intake import PlaneReader, accepted
from voxelmill.plans.layout import Output
from voxelmill.schema import DIST, IMAGE
from voxelmill.session import cached, materialize
from voxelmill.sinks.plain_table import write_table
from voxelmill.sinks.quarantine import get_rejected_volumes
from voxelmill.sinks.volume_text import write_volume_text
from voxelmill.sources.files import OK, read_text_files
from voxelmill.sources.inventory import STACKS
from voxelmill.sources.stacks import stack_planes

TEXT_MANIFEST_SCHEMA = "volume_id bigint, file_name string, byte_count bigint, crc32 bigint, image_depth int, dist_depth int"


def _depth_aggregates(column: str) -> list[Column]:
    return [
        F.max(when(in_channel(channel), col(column))).alias(f"{channel}_depth")
        for channel in (IMAGE, DIST)
    ]


def write_pairs(
    pairs: DataFrame, folder: str, read_planes: PlaneReader = stack_planes
) -> DataFrame:
    """Write a text file for each pair of stacks that passed validation, and return the manifest."""
    depths = (
        pairs.where(col("status") == OK)
        .groupBy("volume_id")
        .agg(*_depth_aggregates("page_count"))
    )
    return write_volume_text(read_planes(pairs), folder).join(depths, "volume_id")


def convert_stacks(
    volumes: DataFrame,
    input_folder: str,
    output_folder: str,
    mode: Mode = Mode.GEOMETRIC,
    *,
    split: bool = False,
) -> DataFrame:
    """Convert each listed volume's two stacks into one text file, and return the stored manifest.

    Every file is validated first. A pair with an invalid file is quarantined without blocking the others. With
    `split`, stacks are decoded page by page, which suits those that are too deep for one task.
    """
    spark = volumes.sparkSession
    output = Output.new(spark, output_folder)
    with accepted(STACKS, volumes, input_folder, mode, split, output) as (
        pairs,
        read_planes,
    ):
        write_table(write_pairs(pairs, output.texts, read_planes), output.manifest)
    return spark.read.schema(TEXT_MANIFEST_SCHEMA).parquet(output.manifest)


def export_planes(planes: DataFrame, output_folder: str) -> DataFrame:
    """Write each volume of a planes table as one text file, and return the stored manifest.

    The format cannot represent a missing plane or channel, so such volumes are quarantined.
    """
    spark = planes.sparkSession
    output = Output.new(spark, output_folder)
    status = (
        when(count("*") < 2, "missing_channel")
        .when(~bool_and("gapless"), "missing_plane")
        .otherwise(OK)
    )
    with cached(planes.where(col("channel").isin(IMAGE, DIST))) as cached_planes:
        depths = (
            channel_depths(cached_planes)
            .groupBy("volume_id")
            .agg(*_depth_aggregates("z_dim"), status.alias("status"))
        )
        validated = materialize(depths, "volume-depths")
        write_table(get_rejected_volumes(validated), output.quarantine)
        valid_volumes = validated.where(col("status") == OK).drop("status")
        written_files = write_volume_text(
            cached_planes.join(valid_volumes, "volume_id", "left_semi"), output.texts
        )
        write_table(written_files.join(valid_volumes, "volume_id"), output.manifest)
    return spark.read.schema(TEXT_MANIFEST_SCHEMA).parquet(output.manifest)


def with_written_text(manifest: DataFrame, output_folder: str) -> DataFrame:
    """Add the `content` of each file in a manifest, read back from the job's output."""
    files = read_text_files(manifest.sparkSession, Output(output_folder).texts)
    return manifest.join(
        files.select(col("path").alias("file_name"), "content"), "file_name"
    )
