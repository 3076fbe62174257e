"""Write planes as volume text, one file per volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, size, substring_index, when

from voxelmill.functions.formats import (
    SECTION_SEPARATOR,
    format_plane_text,
    volume_text_filename,
)
from voxelmill.functions.values import integer_divide
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import DIST
from voxelmill.sinks.text_files import write_text_files

PART_BYTES = 64 << 20

# Approximate serialized size of one voxel's brightness and distance.
_BYTES_PER_VOXEL = 7


def _plane_text_fragment() -> Column:
    is_first_dist_plane = in_channel(DIST) & (col("z") == 0)
    return concat(
        when(is_first_dist_plane, SECTION_SEPARATOR).otherwise(""),
        format_plane_text(col("pixels")),
    )


def write_volume_text(
    planes: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write `<volume_id>_image.txt` for each volume, leaving pixel values unchanged.

    Both channels must be contiguous from z = 0. Each task writes about `part_bytes` of a file, so deep volumes are
    written in parallel. Returns each file's volume_id, file_name, byte_count and crc32.
    """
    fragments = planes.select(
        volume_text_filename(col("volume_id")).alias("file_name"),
        in_channel(DIST).cast("int").alias("section"),
        integer_divide(
            col("z").cast("long") * size("pixels") * _BYTES_PER_VOXEL, part_bytes
        ).alias("part"),
        col("z").alias("position"),
        _plane_text_fragment().alias("text"),
    )
    written_files = write_text_files(fragments, folder)
    return written_files.select(
        substring_index("file_name", "_", 1).cast("bigint").alias("volume_id"), "*"
    )
