"""Queries that list, validate and decode the inputs in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.functions.values import Mode
from voxelmill.operators.planes import unsigned_planes
from voxelmill.sources import stacks, volume_text
from voxelmill.sources.files import read_stack_files, read_text_files
from voxelmill.sources.records import parse_records
from voxelmill.sources.tables import DataFolder


def _load_stack_files(data: DataFolder) -> DataFrame:
    return read_stack_files(data.spark, data.location("stack_files"))


def _load_checked_stacks(data: DataFolder, mode: Mode) -> DataFrame:
    return stacks.check_stacks(data.volumes(), _load_stack_files(data), mode)


def _load_checked_texts(data: DataFolder, mode: Mode) -> DataFrame:
    files = read_text_files(data.spark, data.location("volume_texts"))
    return volume_text.check_texts(data.volumes(), files, mode)


def list_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that match the stack naming convention, without reading their content."""
    return stacks.list_volumes(_load_stack_files(DataFolder(spark, data_dir))).drop(
        "modified_at"
    )


def pair_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each brightness stack with its distance stack, adding their total size and latest modification time."""
    return stacks.pair_volumes(_load_stack_files(DataFolder(spark, data_dir)))


def validate_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every stack in the catalogue, to find all invalid inputs before a long run."""
    checked = _load_checked_stacks(DataFolder(spark, data_dir), Mode.GEOMETRIC)
    return checked.select("volume_id", "channel", "path", "status", "page_count")


def read_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages of every valid stack with the expected shape as unsigned planes (0..255)."""
    return unsigned_planes(
        stacks.stack_planes(
            _load_checked_stacks(DataFolder(spark, data_dir), Mode.GEOMETRIC)
        )
    )


def read_stacks_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages of every valid stack as signed bytes, truncating oversized pages."""
    return stacks.stack_planes(
        _load_checked_stacks(DataFolder(spark, data_dir), Mode.COMPAT)
    )


def read_stacks_any_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_stacks_compat`, but accept every supported 8-bit encoding and report why each rejected file failed."""
    data = DataFolder(spark, data_dir)
    return stacks.read_any_format(data.volumes(), _load_stack_files(data))


def validate_volume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and per-channel depth of every text file in the catalogue."""
    checked = _load_checked_texts(DataFolder(spark, data_dir), Mode.GEOMETRIC)
    return checked.select("volume_id", "status", "image_depth", "dist_depth")


def read_volume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both channels of every well-formed text file as unsigned planes (0..255)."""
    return unsigned_planes(
        volume_text.texts_to_planes(
            _load_checked_texts(DataFolder(spark, data_dir), Mode.GEOMETRIC)
        )
    )


def read_volume_text_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete planes in the first two sections of each text file, leaving values unchanged."""
    return volume_text.texts_to_planes(
        _load_checked_texts(DataFolder(spark, data_dir), Mode.COMPAT)
    )


def parse_voxel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse voxel records into typed columns, flag malformed records and drop duplicates."""
    parsed = parse_records(DataFolder(spark, data_dir).table("voxel_records"))
    return parsed.select(
        "record_id", "volume_id", "channel", "is_valid", "x", "y", "z", "value"
    ).distinct()
