"""Streaming jobs over the plane feed. Late and out-of-order planes are always processed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    floor,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from voxelmill.functions.frames import Frame
from voxelmill.operators.voxels import in_channel
from voxelmill.plans.refresh import SampleStore
from voxelmill.schema import DIST, IMAGE
from voxelmill.sinks.load_table import LoadTable
from voxelmill.sources.plane_feed import check_planes, usable_planes
from voxelmill.streaming.job import StreamingJob, state_changes

_PLANES_PER_BLOCK = 32


class PlaneSampleStream(StreamingJob):
    """Incrementally maintain a table of unrotated samples from the planes received so far."""

    def __init__(self, volumes: DataFrame, folder: str, frame: Frame):
        super().__init__(volumes.sparkSession, folder, f"plane-samples-{frame}")
        self.volumes = volumes
        self.store = SampleStore(self.spark, f"{folder}/store", frame)
        self.quarantine = self.store.planes.quarantine

    def result(self) -> DataFrame:
        """Return the current samples."""
        return self.store.current()

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._each_batch(
                stream,
                "planes",
                lambda load_id, df: self.store.refresh(load_id, df, self.volumes),
            )
        ]


class VolumeProgressStream(StreamingJob):
    """Publish each volume's ingestion progress for both channels after every batch.

    The state is one bitmask per block of consecutive planes, with one bit per plane, so a state row has a fixed size
    regardless of volume depth.
    """

    def __init__(self, volumes: DataFrame, folder: str):
        super().__init__(volumes.sparkSession, folder, "volume-progress")
        self.volumes = volumes
        self.blocks = LoadTable(
            self.spark,
            f"{folder}/blocks",
            "volume_id bigint, block bigint, image bigint, dist bigint, last_received_at timestamp",
            key=("volume_id", "block"),
            locality=("volume_id",),
        )
        self.progress = LoadTable(
            self.spark,
            f"{folder}/progress",
            "volume_id bigint, image_planes int, dist_planes int, ready_depth int, last_received_at timestamp",
            key=("volume_id",),
            locality=("volume_id",),
        )

    def result(self) -> DataFrame:
        """Return each volume's plane counts and `ready_depth`, the first z missing from either channel."""
        return self.progress.latest().drop("load")

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        def aggregate_bitmask(channel: str) -> Column:
            bit = call_function(
                "shiftleft",
                in_channel(channel).cast("long"),
                pmod("z", lit(_PLANES_PER_BLOCK)),
            )
            return bit_or(bit).alias(channel)

        blocks = (
            usable_planes(check_planes(stream, self.volumes))
            .groupBy("volume_id", floor(col("z") / _PLANES_PER_BLOCK).alias("block"))
            .agg(
                aggregate_bitmask(IMAGE),
                aggregate_bitmask(DIST),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return [self._each_batch(blocks, "blocks", self._store)]

    def _store(self, load_id: int, batch: DataFrame) -> None:
        with state_changes(batch) as changes:
            self.blocks.commit(load_id, changes)
        affected_ids = self.blocks.rows_of(load_id).select("volume_id")
        self.progress.commit(
            load_id, _aggregate_progress(self.blocks.latest(affected_ids))
        )


def _aggregate_progress(blocks: DataFrame) -> DataFrame:
    totals = blocks.groupBy("volume_id").agg(
        *(
            F.sum(bit_count(channel)).cast("int").alias(f"{channel}_planes")
            for channel in (IMAGE, DIST)
        ),
        F.max("last_received_at").alias("last_received_at"),
    )
    # The first missing plane must be in block 0, in a received block, or in the block right after one.
    paired_mask = col(IMAGE).bitwiseAND(col(DIST))
    trailing_ones = bit_count(paired_mask.bitwiseAND(bitwise_not(paired_mask + 1)))
    first_gaps = (
        blocks.withColumn(
            "candidate", explode(array(lit(0), "block", col("block") + 1))
        )
        .groupBy("volume_id", "candidate")
        .agg(
            F.max(
                when(col("candidate") == col("block"), trailing_ones).otherwise(0)
            ).alias("unbroken")
        )
        .where((col("candidate") >= 0) & (col("unbroken") < _PLANES_PER_BLOCK))
        .groupBy("volume_id")
        .agg(
            F.min(col("candidate") * _PLANES_PER_BLOCK + col("unbroken"))
            .cast("int")
            .alias("ready_depth")
        )
    )
    return totals.join(first_gaps, "volume_id")
