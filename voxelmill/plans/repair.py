"""Repair malformed volume text, such as truncated files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, when

from voxelmill.functions.values import Mode
from voxelmill.operators.planes import signed_planes
from voxelmill.plans.layout import Output
from voxelmill.sinks.plain_table import write_table
from voxelmill.sinks.quarantine import get_rejected_files
from voxelmill.sinks.volume_text import PART_BYTES, write_volume_text
from voxelmill.sources.files import OK
from voxelmill.sources.inventory import TEXTS
from voxelmill.sources.split_text import SPLIT_BYTES, SplitTexts
from voxelmill.sources.volume_text import BYTE_PATTERN

INTACT = "intact"
REPAIRED = "repaired"
REJECTED = "rejected"
NO_WHOLE_PLANE = "no_whole_plane"


def repair_texts(
    volumes: DataFrame,
    input_folder: str,
    output_folder: str,
    split_bytes: int = SPLIT_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write the complete planes of each listed text file as a well-formed file, and return the stored manifest.

    Drops line breaks, an incomplete last plane and any extra sections, and normalises each value to a signed byte in
    its shortest form. A file is `intact` if at most line breaks were removed, and `repaired` otherwise. It is
    `rejected` and quarantined if a channel has no complete plane or a complete plane contains a non-byte value.

    The input is not modified. Each task reads `split_bytes` of a file at a time and writes about `part_bytes`, so
    files of any size are supported.
    """
    spark = volumes.sparkSession
    output = Output.new(spark, output_folder)
    texts = SplitTexts(
        volumes, input_folder, Mode.COMPAT, split_bytes, token=BYTE_PATTERN
    )
    status = col("status")
    depth_cols = ("image_depth", "dist_depth")
    checked = texts.checked.withColumn(
        "status", when(least(*depth_cols) == 0, NO_WHOLE_PLANE).otherwise(status)
    )
    write_table(
        get_rejected_files(
            checked, TEXTS.duplicates(volumes, TEXTS.read(spark, input_folder))
        ),
        output.quarantine,
    )

    written = write_volume_text(
        signed_planes(texts.planes(checked)), output.texts, part_bytes
    )
    outcome = (
        when(status != OK, REJECTED)
        .when(col("is_canonical"), INTACT)
        .otherwise(REPAIRED)
        .alias("status")
    )
    valid_depths = (when(status == OK, col(name)).alias(name) for name in depth_cols)
    manifest = checked.select("volume_id", outcome, *valid_depths).join(
        written, "volume_id", "left"
    )
    return write_table(manifest, output.manifest)
