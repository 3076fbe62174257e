"""Incrementally update the stored planes and their samples as new deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, explode, lit, sequence, struct, when

from voxelmill.functions.frames import Frame
from voxelmill.operators.catalogue import broadcast_if_small
from voxelmill.operators.samples import planes_to_samples
from voxelmill.operators.voxels import in_channel
from voxelmill.plans.layout import Output
from voxelmill.schema import DIST, IMAGE, PLANE_KEY, SAMPLE_SCHEMA, VOXEL_KEY
from voxelmill.session import materialize
from voxelmill.sinks.load_table import BY_PLANE, FILE_BYTES, LoadTable
from voxelmill.sinks.quarantine import QUARANTINE_SCHEMA, get_rejected_planes
from voxelmill.sources.plane_feed import check_planes, current_planes

_PLANE_SCHEMA = "volume_id bigint, channel string, z int, x_dim int, y_dim int, revision int, pixels array<int>"


class PlaneStore:
    """Stores the latest valid revision of each delivered plane, keeping its original signed pixel values."""

    def __init__(self, spark: SparkSession, folder: str, file_bytes: int = FILE_BYTES):
        output = Output(folder)
        schema = f"{_PLANE_SCHEMA}, action string"
        self.table = LoadTable(
            spark,
            output.planes,
            schema,
            key=PLANE_KEY,
            locality=BY_PLANE,
            file_bytes=file_bytes,
        )
        self.quarantine = LoadTable(spark, output.quarantine, QUARANTINE_SCHEMA)

    def next_load(self) -> int:
        """Return a load number not used by any earlier merge, including interrupted ones."""
        return self.quarantine.next_load()

    def merge(self, load: int, deliveries: DataFrame, volumes: DataFrame) -> None:
        """Upsert the delivered planes that are new or have a higher revision. Load numbers increase from 1.

        Reads only the key and revision columns of the target table, and only from files that may contain these planes.
        """
        if load < self.table.next_load() and not self.table.has_load(load):
            raise ValueError(
                f"A new load must be numbered {self.table.next_load()} or higher, not {load}"
            )
        checked = check_planes(deliveries, volumes)
        self.quarantine.commit(load, get_rejected_planes(checked))
        history = self.table.history(deliveries.select("volume_id", "z"))
        stored_revisions = history.groupBy(*PLANE_KEY).agg(
            F.max("revision").alias("stored_revision")
        )
        action = when(col("stored_revision").isNull(), "inserted").when(
            col("revision") > col("stored_revision"), "updated"
        )
        incoming = current_planes(checked).join(
            stored_revisions, list(PLANE_KEY), "left"
        )
        self.table.commit(
            load, incoming.withColumn("action", action).dropna(subset="action")
        )

    def current(self) -> DataFrame:
        """Return every plane with its `action` in the latest load: inserted, updated or unchanged."""
        in_last_load = col("load") == self.table.next_load() - 1
        action = when(in_last_load, col("action")).otherwise("unchanged")
        return self.table.latest().withColumn("action", action).drop("load")


class SampleStore:
    """Unaugmented samples maintained incrementally from a `PlaneStore`. Each load stores only the changed samples.

    Both tables are sorted by volume and plane into files of about `file_bytes`, so a refresh skips unaffected files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        frame: Frame,
        file_bytes: int = FILE_BYTES,
    ):
        output = Output.continued(spark, folder, f"sample-store-{frame}")
        self.frame = frame
        schema = f"{SAMPLE_SCHEMA}, change_type string"
        self.planes = PlaneStore(spark, folder, file_bytes)
        self.table = LoadTable(
            spark,
            output.samples,
            schema,
            key=VOXEL_KEY,
            locality=BY_PLANE,
            file_bytes=file_bytes,
            packed=True,
        )

    def refresh(self, load: int, deliveries: DataFrame, volumes: DataFrame) -> None:
        """Merge `deliveries` into the plane store and apply the resulting sample inserts, updates and deletes.

        Only planes within the frame's z radius of a changed plane are rebuilt. If the call is interrupted, retry it
        with the same load number; rerunning a completed load is a no-op.
        """
        self.planes.merge(load, deliveries, volumes)
        if not self.table.has_load(load):
            self.table.commit(load, self._pending_changes())

    def changes(self, load: int) -> DataFrame:
        """Return the change feed for one load: each sample's `change_type` and new values (null for deletes)."""
        return self.table.rows_of(load).select(
            *VOXEL_KEY, "change_type", "brightness", "label", "neighbours"
        )

    def current(self) -> DataFrame:
        """Return the current samples, equivalent to a full rebuild from the current planes.

        Only planes written by multiple loads can contain superseded samples, so only those are shuffled.
        """
        history = self.table.history()
        plane_loads = history.groupBy(*BY_PLANE).agg(
            (F.min("load") < F.max("load")).alias("several")
        )
        revised_keys = broadcast_if_small(
            materialize(
                plane_loads.where("several").select(*BY_PLANE), "revised-planes"
            )
        )
        if revised_keys.isEmpty():
            return _drop_deleted(history)
        unrevised_samples = history.join(revised_keys, list(BY_PLANE), "left_anti")
        return _drop_deleted(
            self.table.latest(revised_keys).unionByName(unrevised_samples)
        )

    def compact(self) -> None:
        """Fully compact both tables now. Otherwise, loads are compacted in batches as they accumulate."""
        self.planes.table.compact()
        self.table.compact()

    def _pending_changes(self) -> DataFrame:
        applied_loads = self.table.loads()
        if not applied_loads:
            return planes_to_samples(self.planes.table.latest(), self.frame).withColumn(
                "change_type", lit("insert")
            )

        changed = self.planes.table.history(
            within={"load": (applied_loads[-1] + 1, self.planes.table.next_load())}
        )
        affected_keys = materialize(
            affected_planes(changed, self.frame), "affected-planes"
        )
        existing_keys = materialize(
            self.table.history(affected_keys).select(*BY_PLANE).distinct(),
            "known-planes",
        )
        # Planes with no existing samples produce only inserts, so they skip the diff and its shuffle.
        new = self._rebuilt(
            affected_keys.join(existing_keys, list(BY_PLANE), "left_anti")
        )
        old = _drop_deleted(self.table.latest(broadcast_if_small(existing_keys)))
        return _diff_samples(old, self._rebuilt(existing_keys)).unionByName(
            new.withColumn("change_type", lit("insert"))
        )

    def _rebuilt(self, affected_keys: DataFrame) -> DataFrame:
        return planes_to_samples(
            self.planes.table.latest(required_plane_keys(affected_keys, self.frame)),
            self.frame,
        )


def affected_planes(changed_planes: DataFrame, frame: Frame) -> DataFrame:
    """Return the volume_id and z of every plane whose samples may be affected by `changed_planes`."""
    return (
        _expand_to_neighbour_planes(changed_planes, frame)
        .select("volume_id", "z")
        .distinct()
    )


def required_plane_keys(affected_keys: DataFrame, frame: Frame) -> DataFrame:
    """Return the keys of the planes needed to build exactly the samples for `affected_keys`."""
    return _expand_to_neighbour_planes(
        affected_keys.withColumn("channel", explode(lit([IMAGE, DIST]))), frame
    )


def _expand_to_neighbour_planes(planes: DataFrame, frame: Frame) -> DataFrame:
    """Return each plane key, expanding image planes to all keys within the frame's z radius."""
    z_radius = when(in_channel(IMAGE), frame.radii[2]).otherwise(0)
    z_range = sequence(col("z") - z_radius, col("z") + z_radius)
    return planes.select("volume_id", "channel", explode(z_range).alias("z"))


def _drop_deleted(latest: DataFrame) -> DataFrame:
    return latest.where(col("change_type") != "delete").drop("change_type", "load")


def _diff_samples(old: DataFrame, new: DataFrame) -> DataFrame:
    sample = struct("brightness", "label", "neighbours")
    before = old.select(*VOXEL_KEY, sample.alias("old"))
    after = new.select(*VOXEL_KEY, sample.alias("new"))
    joined = before.join(after, list(VOXEL_KEY), "full")
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return joined.where(~equal_null("old", "new")).select(
        *VOXEL_KEY, "new.*", change_type.alias("change_type")
    )
