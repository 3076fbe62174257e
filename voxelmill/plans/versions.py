"""A versioned training set, so that any model can be traced back to the exact samples it was trained on."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voxelmill.functions.frames import Frame
from voxelmill.operators.catalogue import broadcast_if_small
from voxelmill.operators.samples import augment_planes
from voxelmill.plans.layout import Output
from voxelmill.plans.refresh import PlaneStore, affected_planes, required_plane_keys
from voxelmill.reports.vectors import TOTALS_INPUT_COLUMNS, sample_totals
from voxelmill.schema import ORIENTED_SAMPLE_SCHEMA
from voxelmill.sinks.commit_log import Part
from voxelmill.sinks.load_table import BY_PLANE, LoadTable


class VersionedTrainingSet:
    """Samples in eight orientations, with one version per load of plane deliveries.

    A version stores only the samples of planes affected by its deliveries, and shares all other files with earlier
    versions. It becomes visible once its samples are committed. Files are never renamed, modified or deleted, so
    the folder can be on an object store.
    """

    def __init__(self, spark: SparkSession, folder: str, frame: Frame):
        output = Output.continued(spark, folder, f"training-versions-{frame}")
        self.frame = frame
        self.planes = PlaneStore(spark, folder)
        self.rebuilt = LoadTable(spark, f"{folder}/rebuilt", "volume_id bigint, z int")
        self.samples = LoadTable(spark, output.samples, ORIENTED_SAMPLE_SCHEMA)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self.samples.loads()

    def commit(self, version: int, deliveries: DataFrame, volumes: DataFrame) -> None:
        """Commit a version built from the stored planes and `deliveries`. Version numbers increase from 1.

        If the call is interrupted, retry it with the same deliveries, or commit a higher version, which includes any
        planes the interrupted call had merged. Committing an existing version is a no-op.
        """
        if not self.samples.has_load(version):
            self.samples.publish(self.prepare(version, deliveries, volumes))

    def prepare(self, version: int, deliveries: DataFrame, volumes: DataFrame) -> Part:
        """Stage all data for a new version without committing it. Existing versions are unaffected."""
        self.planes.merge(version, deliveries, volumes)
        planes = self.planes.table.as_of(version)
        changed_planes = planes.history(
            within={"load": (self.samples.next_load(), version)}
        )
        self.rebuilt.commit(version, affected_planes(changed_planes, self.frame))
        required_keys = required_plane_keys(self.rebuilt.rows_of(version), self.frame)
        return self.samples.prepare(
            version, augment_planes(planes.latest(required_keys), self.frame)
        )

    def read(self, version: int) -> DataFrame:
        """Return the samples of a committed version, equivalent to a full build from its planes."""
        return self._in_force(self.samples.as_of(version).history(), version).select(
            self.samples.columns
        )

    def totals(self, version: int) -> DataFrame:
        """Compute the `sample_totals` of `read` per volume and plane by scanning all of the version's files."""
        group_cols = [*BY_PLANE, "load"]
        history = self.samples.as_of(version).scan([*group_cols, *TOTALS_INPUT_COLUMNS])
        return self._in_force(sample_totals(history, group_cols), version).drop("load")

    def _in_force(self, history: DataFrame, version: int) -> DataFrame:
        """Filter out rows whose plane was rebuilt by a later load, as of `version`."""
        rebuilt = self.rebuilt.as_of(version).history()
        latest_load = F.max("load").over(Window.partitionBy("volume_id", "z"))
        superseded = rebuilt.withColumn("newest", latest_load).where(
            col("load") < col("newest")
        )
        return history.join(
            broadcast_if_small(superseded), rebuilt.columns, "left_anti"
        )
