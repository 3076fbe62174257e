"""A training set with daily incremental loads and Z-order compaction for fast bounding box queries."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, unix_seconds

from voxelmill.functions.boxes import Z_ORDER_EXPR, Box
from voxelmill.functions.frames import Frame
from voxelmill.operators.catalogue import join_by_volume
from voxelmill.operators.samples import augment
from voxelmill.plans.layout import Output
from voxelmill.schema import ORIENTED_SAMPLE_SCHEMA
from voxelmill.sinks.data_files import FILE_BYTES, OPEN_FILES
from voxelmill.sinks.load_table import LoadTable

_SECONDS_PER_DAY = 86_400


class DailyTrainingSet:
    """Samples in eight orientations, stored as one load for each UTC day on which volumes were registered."""

    def __init__(self, spark: SparkSession, folder: str, frame: Frame):
        output = Output.continued(spark, folder, f"daily-training-set-{frame}")
        self.frame = frame
        self.table = LoadTable(
            spark, output.samples, ORIENTED_SAMPLE_SCHEMA, packed=True
        )

    def days(self) -> list[date]:
        """Return the days that have been loaded."""
        return list(map(date.fromordinal, self.table.loads()))

    def add_days(self, voxels: DataFrame, volumes: DataFrame) -> None:
        """Append the samples of every new day in `volumes`. A multi-day backfill takes one pass over the voxels.

        Pass only complete days: a loaded day is never appended to, and a new day cannot precede a loaded one.
        """
        day_ordinal = (
            floor(unix_seconds("registered_at") / _SECONDS_PER_DAY)
            + date(1970, 1, 1).toordinal()
        )
        new_volumes = volumes.withColumn("load", day_ordinal).where(
            ~col("load").isin(self.table.loads())
        )
        samples = join_by_volume(
            augment(voxels, new_volumes, self.frame),
            new_volumes,
            columns=("volume_id", "load"),
        )
        self.table.commit_all(
            samples, grouped=new_volumes.select("load").distinct().count() <= OPEN_FILES
        )

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite all days as files of about `file_bytes`, regardless of the number of volumes, variants and days.

        Samples are Z-ordered by their transformed positions, so each file covers a small region and a large
        volume spans many files. Readers see the old files until all the new ones are written.
        """
        replace(
            self.table, locality=(Z_ORDER_EXPR, "volume_id"), file_bytes=file_bytes
        ).compact()

    def samples(self, box: Box | None = None) -> DataFrame:
        """Return all samples, or those whose transformed position is in `box`. Files outside the box are skipped."""
        if box is None:
            return self.table.history().drop("load")
        in_box = self.table.history(
            within=box._asdict(),
            may_hold=lambda low, high: box.meets_curve(low[0], high[0]),
        )
        return in_box.drop("load")
