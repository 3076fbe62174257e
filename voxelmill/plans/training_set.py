"""Jobs that build a training set from each input format and return the stored samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from voxelmill.functions.frames import Frame
from voxelmill.functions.labels import FOREGROUND
from voxelmill.functions.values import Mode
from voxelmill.operators import compat, samples
from voxelmill.operators.profiles import axis_profiles
from voxelmill.plans.intake import accepted
from voxelmill.plans.layout import Output
from voxelmill.session import cached, scoped_conf_defaults
from voxelmill.sinks import quarantine
from voxelmill.sinks.plain_table import write_table
from voxelmill.sinks.samples import write_legacy_text, write_sample_table
from voxelmill.sinks.text_files import inspect_folders
from voxelmill.sources.files import OK
from voxelmill.sources.inventory import STACKS, TEXTS
from voxelmill.sources.plane_feed import check_planes, current_planes
from voxelmill.sources.records import parse_records, records_to_voxels
from voxelmill.sources.sample_text import (
    check_sample_lines,
    line_samples,
    read_compressed_lines,
    read_sample_lines,
)

# Profiles of voxels on the same line overlap, so Zstandard compresses them far better than Spark's default codec.
_PROFILE_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def _store_table(planes: DataFrame, frame: Frame, output: Output) -> DataFrame:
    augmented = samples.augment_planes(planes, frame)
    return write_sample_table(
        augmented, output.samples, grouped=samples.is_grouped_by_volume(frame)
    )


def _store_legacy_folders(
    checked: DataFrame,
    planes: DataFrame,
    frame: Frame,
    output: Output,
    compressed: bool = False,
) -> DataFrame:
    valid_volumes = checked.where(col("status") == OK)
    return write_legacy_text(
        compat.augment_planes(planes, frame),
        valid_volumes,
        output.samples,
        compressed=compressed,
    )


def _store(
    checked: DataFrame,
    planes: DataFrame,
    frame: Frame,
    mode: Mode,
    output: Output,
    compressed: bool = False,
) -> DataFrame:
    if mode == Mode.GEOMETRIC:
        return _store_table(planes, frame, output)
    folders = _store_legacy_folders(checked, planes, frame, output, compressed)
    if compressed:
        return read_compressed_lines(folders, output.samples)
    return read_sample_lines(planes.sparkSession, output.samples)


def _latest_usable_planes(
    volumes: DataFrame, deliveries: DataFrame, output: Output
) -> DataFrame:
    """Quarantine invalid deliveries and return the latest valid revision of each plane."""
    checked = check_planes(deliveries, volumes)
    write_table(quarantine.get_rejected_planes(checked), output.quarantine)
    return current_planes(checked)


def build_from_text(
    volumes: DataFrame,
    input_folder: str,
    frame: Frame,
    output_folder: str,
    mode: Mode = Mode.GEOMETRIC,
    *,
    split: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Build samples in eight orientations from a folder of volume text.

    Samples are written to a table partitioned by volume_id and variant. Compat mode instead writes the legacy
    layout of nine text folders per accepted volume and returns its lines. Set `split` to read files in byte
    ranges when they are too large for one task. Set `compressed` to gzip the text output, which reduces it to
    about a fifth of the size.
    """
    output = Output.new(volumes.sparkSession, output_folder)
    with accepted(TEXTS, volumes, input_folder, mode, split, output) as (
        checked,
        read_planes,
    ):
        return _store(checked, read_planes(checked), frame, mode, output, compressed)


def publish_legacy_folders(
    volumes: DataFrame,
    input_folder: str,
    frame: Frame,
    output_folder: str,
    *,
    split: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Write the compat-mode output of `build_from_text`, then read it back to store a per-folder manifest."""
    spark = volumes.sparkSession
    output = Output.new(spark, output_folder)
    with accepted(TEXTS, volumes, input_folder, Mode.COMPAT, split, output) as (
        checked,
        read_planes,
    ):
        folders = _store_legacy_folders(
            checked, read_planes(checked), frame, output, compressed
        )
    counts = {
        "line_count": F.count("*"),
        "foreground_count": count_if(col("line").contains(FOREGROUND)),
    }
    lines = (
        read_compressed_lines(folders, output.samples)
        if compressed
        else read_sample_lines(spark, output.samples)
    )
    line_counts = lines.groupBy("folder").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    folder_stats = (
        inspect_folders(folders, output.samples)
        .join(line_counts, "folder", "left")
        .fillna(0, list(counts))
    )
    manifest = folder_stats.select(
        "volume_id", "folder", "data_files", *counts, "complete"
    )
    return write_table(manifest, output.manifest)


def build_from_stacks(
    volumes: DataFrame,
    input_folder: str,
    frame: Frame,
    output_folder: str,
    mode: Mode = Mode.GEOMETRIC,
    *,
    split: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Build samples like `build_from_text`, but directly from a folder of TIFF pairs with no intermediate text."""
    output = Output.new(volumes.sparkSession, output_folder)
    with accepted(STACKS, volumes, input_folder, mode, split, output) as (
        checked,
        read_planes,
    ):
        return _store(checked, read_planes(checked), frame, mode, output, compressed)


def build_from_planes(
    volumes: DataFrame, deliveries: DataFrame, frame: Frame, output_folder: str
) -> DataFrame:
    """Build a table of samples in eight orientations from the latest valid revision of each delivered plane."""
    output = Output.new(volumes.sparkSession, output_folder)
    return _store_table(
        _latest_usable_planes(volumes, deliveries, output), frame, output
    )


def build_axis_profiles(
    volumes: DataFrame, deliveries: DataFrame, lengths: Frame, output_folder: str
) -> DataFrame:
    """Build a table of samples from delivered planes, with one profile vector along each axis."""
    output = Output.new(volumes.sparkSession, output_folder)
    planes = _latest_usable_planes(volumes, deliveries, output)
    with cached(planes), scoped_conf_defaults(planes.sparkSession, _PROFILE_SETTINGS):
        return write_table(axis_profiles(planes, lengths), output.samples)


def build_from_records(
    records: DataFrame, frame: Frame, output_folder: str
) -> DataFrame:
    """Build a table of unaugmented samples from voxel records, with their corrections applied."""
    output = Output.new(records.sparkSession, output_folder)
    parsed = parse_records(records)
    write_table(quarantine.get_rejected_records(parsed), output.quarantine)
    return write_table(
        samples.to_samples(records_to_voxels(parsed), frame), output.samples
    )


def reload_sample_text(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Parse folders of sample lines into a typed table, taking the variant from each folder name."""
    output = Output.new(spark, output_folder)
    checked = check_sample_lines(read_sample_lines(spark, input_folder))
    write_table(quarantine.get_rejected_lines(checked), output.quarantine)
    return write_table(line_samples(checked), output.samples)
