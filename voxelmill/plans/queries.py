"""Queries that run an end-to-end job on a data folder and return its stored output.

Each call writes to a new folder inside the cluster's shared folder.
"""

import functools
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from voxelmill.functions.boxes import Box
from voxelmill.functions.frames import CUBE, Frame
from voxelmill.functions.values import Mode
from voxelmill.operators.samples import augment
from voxelmill.plans import conversion, ingest, repair, training_set
from voxelmill.plans.compaction import DailyTrainingSet
from voxelmill.plans.layout import Output
from voxelmill.plans.refresh import PlaneStore, SampleStore
from voxelmill.plans.versions import VersionedTrainingSet
from voxelmill.reports.vectors import sample_checksums, sample_totals
from voxelmill.schema import DIST, IMAGE, SHAPE_COLUMNS
from voxelmill.session import fresh_folder, task_count
from voxelmill.sinks.channel_tables import join_stored_channels, write_channel
from voxelmill.sinks.text_files import with_sha256
from voxelmill.sources.tables import DataFolder

# Incremental jobs run twice: first on the data received before this timestamp, then on the rest.
CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)
WEEK_ENDS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (8, 15, 22))


def _convert(spark: SparkSession, data_dir: str, mode: Mode) -> DataFrame:
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "converted")
    manifest = conversion.convert_stacks(
        data.volumes(), data.location("stack_files"), output, mode
    )
    converted = conversion.with_written_text(manifest, output)
    return converted.select(
        "volume_id", "file_name", "image_depth", "dist_depth", "content"
    )


def convert_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a text file for each pair of stacks that is readable and matches the volume's shape."""
    return _convert(spark, data_dir, Mode.GEOMETRIC)


def convert_stacks_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stacks like `convert_stacks`, but also accept oversized pages, truncated to their leading bytes."""
    return _convert(spark, data_dir, Mode.COMPAT)


def write_volume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current planes as volume text, and return each file's depths, length and checksum."""
    output = fresh_folder(spark, "exported")
    manifest = conversion.export_planes(
        DataFolder(spark, data_dir).current_planes(), output
    )
    return with_sha256(manifest, Output(output).texts).select(
        "volume_id",
        "image_depth",
        "dist_depth",
        col("byte_count").alias("char_count"),
        col("sha256").alias("content_sha256"),
    )


def repair_volume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the complete planes of every text file, and report each file as intact, repaired or rejected."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "repaired")
    manifest = repair.repair_texts(
        data.volumes(), data.location("volume_texts"), output
    )
    checksummed = with_sha256(manifest, Output(output).texts).withColumnRenamed(
        "sha256", "content_sha256"
    )
    return checksummed.select(
        "volume_id", "status", "image_depth", "dist_depth", "content_sha256"
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return 3x3x3 samples, in eight orientations, for the volumes delivered as text."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "training-set")
    return training_set.build_from_text(
        data.volumes(), data.location("volume_texts"), CUBE, output
    )


def build_training_set_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine legacy folders of gzipped text for each volume delivered as text, and return their lines."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "training-set")
    input_path = data.location("volume_texts")
    lines = training_set.build_from_text(
        data.volumes(), input_path, CUBE, output, Mode.COMPAT, compressed=True
    )
    return lines.select("volume_id", "folder", "line")


def publish_sample_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish nine legacy folders per accepted volume, and return a manifest of their files, lines and markers."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "training-set")
    input_path = data.location("volume_texts")
    return training_set.publish_legacy_folders(
        data.volumes(), input_path, CUBE, output, compressed=True
    )


def stacks_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return 3x3x3 samples, in eight orientations, for the volumes delivered as stacks."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "training-set")
    return training_set.build_from_stacks(
        data.volumes(), data.location("stack_files"), CUBE, output
    )


def stacks_to_training_set_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine legacy folders of gzipped text directly from each pair of stacks, and return their lines."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "training-set")
    input_path = data.location("stack_files")
    lines = training_set.build_from_stacks(
        data.volumes(), input_path, CUBE, output, Mode.COMPAT, compressed=True
    )
    return lines.select("volume_id", "folder", "line")


def planes_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return 3x3x5 samples, in eight orientations, for the volumes delivered as planes."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "training-set")
    return training_set.build_from_planes(
        data.volumes(), data.table("scan_planes"), Frame(3, 3, 5), output
    )


def axis_profile_samples(
    spark: SparkSession, data_dir: str, lengths: Frame = Frame(301, 130, 301)
) -> DataFrame:
    """Write and return brightness profiles along x, y and z through each labelled voxel of the current planes."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "axis-profiles")
    return training_set.build_axis_profiles(
        data.volumes(), data.table("scan_planes"), lengths, output
    )


def records_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return 3x3x3 samples, in the original orientation, for the volumes delivered as voxel records."""
    records = DataFolder(spark, data_dir).table("voxel_records")
    return training_set.build_from_records(
        records, CUBE, fresh_folder(spark, "training-set")
    )


def ingest_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one table of unsigned planes for the volumes delivered as stacks, text or planes."""
    data = DataFolder(spark, data_dir)
    inputs = map(data.table, ("stack_files", "volume_texts", "scan_planes"))
    return ingest.ingest_planes(data.volumes(), *inputs, fresh_folder(spark, "planes"))


def join_bucketed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both voxel tables with matching buckets, then compute the `join_channels` result without a shuffle."""
    data = DataFolder(spark, data_dir)
    output = fresh_folder(spark, "channels")
    write_channel(data.image(), f"{output}/{IMAGE}", task_count(spark))
    write_channel(data.distances(), f"{output}/{DIST}", task_count(spark))
    return join_stored_channels(spark, f"{output}/{IMAGE}", f"{output}/{DIST}")


def _split_loads_at_cutoff(
    deliveries: DataFrame, cutoff: datetime
) -> dict[int, DataFrame]:
    before_cutoff = col("received_at") < cutoff
    return {1: deliveries.where(before_cutoff), 2: deliveries.where(~before_cutoff)}


def upsert_planes(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Store the planes received before `cutoff`, upsert the rest, and return the merge outcome for each plane."""
    data = DataFolder(spark, data_dir)
    store = PlaneStore(spark, fresh_folder(spark, "plane-store"))
    for load, deliveries in _split_loads_at_cutoff(
        data.table("scan_planes"), cutoff
    ).items():
        store.merge(load, deliveries, data.volumes())
    return store.current().drop(*SHAPE_COLUMNS)


def refresh_training_set(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Store the samples of the planes received before `cutoff`, refresh them with the rest, and return the changes."""
    data = DataFolder(spark, data_dir)
    store = SampleStore(spark, fresh_folder(spark, "sample-store"), CUBE)
    for load, deliveries in _split_loads_at_cutoff(
        data.table("scan_planes"), cutoff
    ).items():
        store.refresh(load, deliveries, data.volumes())
    return store.changes(load=2)


def commit_training_versions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = WEEK_ENDS,
    abandoned: Sequence[int] = (3,),
) -> DataFrame:
    """Commit a 3x3x5 training set version per cutoff plus a final one, and return totals by version and volume.

    The versions in `abandoned` are first written without being committed, to exercise crash recovery.
    """
    data = DataFolder(spark, data_dir)
    store = VersionedTrainingSet(spark, fresh_folder(spark, "versions"), Frame(3, 3, 5))
    volumes = data.volumes()
    arrival_version = sum(
        (when(col("received_at") < cutoff, 0).otherwise(1) for cutoff in cutoffs),
        lit(1),
    )
    for version in range(1, len(cutoffs) + 2):
        deliveries = data.table("scan_planes").where(arrival_version == version)
        if version in abandoned:
            store.prepare(version, deliveries, volumes)
        store.commit(version, deliveries, volumes)

    version_totals = (
        store.totals(version_id).withColumn("version", lit(version_id))
        for version_id in store.versions()
    )
    totals = functools.reduce(DataFrame.union, version_totals).drop("z")
    count_columns = totals.drop("version", "volume_id").columns
    return totals.groupBy("version", "volume_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def compact_training_set(
    spark: SparkSession,
    data_dir: str,
    file_bytes: int = 8 << 20,
    box: Box = Box(x=(4, 11), y=(2, 7), z=(1, 3)),
) -> DataFrame:
    """Store 3x3x3 samples as daily loads, compact them, and return checksums for the full table and for `box`."""
    data = DataFolder(spark, data_dir)
    store = DailyTrainingSet(spark, fresh_folder(spark, "training-set"), CUBE)
    store.add_days(data.voxels(), data.volumes())
    store.compact(file_bytes)
    box_checksums = sample_checksums(store.samples(box)).toDF(
        "volume_id", "variant", "box_count", "box_checksum"
    )
    return (
        sample_checksums(store.samples())
        .join(box_checksums, ["volume_id", "variant"], "left")
        .fillna(0)
    )
