"""Text serialization formats for voxels, planes and samples."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, length, lit, substring

SECTION_SEPARATOR = "~~"

# Legacy folder that duplicates the identity-orientation samples. Downstream consumers rely on this misspelling.
IDENTITY_VARIANT_FOLDER = "neighours"


def format_voxel_record(x: Column, y: Column, z: Column, value: Column) -> Column:
    """Format a voxel as `x;y;z;value`."""
    return concat_ws(";", x, y, z, value)


def format_plane_text(pixels: Column) -> Column:
    """Format a plane's pixels as `v,v,v,`, including the trailing comma."""
    return concat(concat_ws(",", pixels.cast("array<string>")), lit(","))


def volume_text_filename(volume_id: Column) -> Column:
    """Return the name of the text file that holds both channels of a volume."""
    return concat(volume_id.cast("string"), lit("_image.txt"))


def format_sample_line(terminator: str = "") -> Column:
    """Format a sample row as `((x,y,z),(brightness,label,List(v1, v2)))`, followed by `terminator`."""
    # A direct cast gives `[v1, v2]` with no intermediate string array, and slicing it as binary avoids decoding.
    neighbours_bytes = col("neighbours").cast("string").cast("binary")
    return concat(
        lit("(("),
        concat_ws(",", "x", "y", "z"),
        lit("),("),
        concat_ws(",", "brightness", "label"),
        lit(",List("),
        substring(neighbours_bytes, 2, length(neighbours_bytes) - 2).cast("string"),
        lit(f"))){terminator}"),
    )
