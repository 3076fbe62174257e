"""Read a data folder, which contains the volume catalogue and one Parquet table per input format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voxelmill.functions.values import Mode, read_byte
from voxelmill.schema import DIST, IMAGE, VOXEL_KEY
from voxelmill.sources import plane_feed
from voxelmill.sources.files import (
    STACK_FILE_SCHEMA,
    TEXT_FILE_SCHEMA,
    disable_max_file_age,
)
from voxelmill.sources.records import RECORD_FEED_SCHEMA

SCHEMAS = {
    "scan_volumes": (
        "volume_id bigint, delivery string, x_dim int, y_dim int, "
        "image_path string, dist_path string, text_path string, registered_at timestamp"
    ),
    "stack_files": STACK_FILE_SCHEMA,
    "volume_texts": TEXT_FILE_SCHEMA,
    "scan_planes": plane_feed.PLANE_FEED_SCHEMA,
    "voxel_records": RECORD_FEED_SCHEMA,
    "image_voxels": "volume_id bigint, x int, y int, z int, brightness int",
    "dist_voxels": "volume_id bigint, x int, y int, z int, distance int",
    "run_requests": "run_id bigint, args array<string>",
}


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables under a root folder, each stored as `<name>.parquet`."""

    spark: SparkSession
    root: str

    def location(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read the named table as a streaming file source. A backlog is split across multiple micro-batches."""
        reader = (
            disable_max_file_age(self.spark.readStream)
            .schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
        )
        # A literal path must be a directory, so use a glob pattern to also match single-file tables.
        return reader.parquet(self.location("{" + name + "}"))

    def volumes(self) -> DataFrame:
        """Read the catalogue: one row per expected volume, with its shape and file paths."""
        return self.table("scan_volumes")

    def checked_planes(self) -> DataFrame:
        """Return every received plane with its validation status."""
        return plane_feed.check_planes(self.table("scan_planes"), self.volumes())

    def current_planes(self) -> DataFrame:
        """Return the highest valid revision of each received plane."""
        return plane_feed.current_planes(self.checked_planes())

    def image(self, mode: Mode = Mode.GEOMETRIC) -> DataFrame:
        """Return the non-null brightness values as a voxels table."""
        return self._channel(IMAGE, "brightness", mode)

    def distances(self, mode: Mode = Mode.GEOMETRIC) -> DataFrame:
        """Return the non-null distance values as a voxels table."""
        return self._channel(DIST, "distance", mode)

    def voxels(self, mode: Mode = Mode.GEOMETRIC) -> DataFrame:
        """Union both channels into one voxels table."""
        return self.image(mode).unionByName(self.distances(mode))

    def _channel(self, channel: str, column: str, mode: Mode) -> DataFrame:
        raw_value = col(column)
        non_null = self.table(f"{channel}_voxels").where(raw_value.isNotNull())
        return non_null.select(
            *VOXEL_KEY,
            lit(channel).alias("channel"),
            read_byte(raw_value, mode).alias("value"),
        )
