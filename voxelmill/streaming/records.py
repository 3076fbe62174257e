"""Streaming jobs over voxel records.

Corrections and duplicates are handled no matter how late they arrive. Streaming state holds only the blocks that
received records within the last `idle_timeout`. Older blocks are evicted to the `retired` table, where each batch
looks up its own keys, reading only the few files that can contain them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from voxelmill.functions.labels import distance_to_label
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import DIST, IMAGE, VOXEL_KEY
from voxelmill.session import cached
from voxelmill.sinks.load_table import BY_PLANE, LoadTable
from voxelmill.sinks.quarantine import get_rejected_records
from voxelmill.sources.records import parse_records, record_value_as_unsigned
from voxelmill.streaming.job import StreamingJob, state_changes
from voxelmill.streaming.timers import IDLE_TIMEOUT, track_until_idle

_SECONDS_PER_HOUR = 3600
# Sentinel distance for records that fail to parse.
_INVALID = -1


class ChannelJoinStream(StreamingJob):
    """Maintain a table of the voxels received on both channels, each with its latest valid values."""

    def __init__(
        self, spark: SparkSession, folder: str, idle_timeout: timedelta = IDLE_TIMEOUT
    ):
        super().__init__(spark, folder, "joined-voxels")
        self.idle = idle_timeout
        key_ddl = "volume_id bigint, x int, y int, z int"
        value_ddl = "brightness int, distance int, label string"
        record_ddl = "is_dist int, record_id bigint, value int"
        self.voxels = LoadTable(
            spark,
            f"{folder}/voxels",
            f"{key_ddl}, {value_ddl}",
            key=VOXEL_KEY,
            locality=BY_PLANE,
        )
        self.retired = LoadTable(
            spark,
            f"{folder}/retired",
            f"{key_ddl}, {record_ddl}",
            key=(*VOXEL_KEY, "is_dist"),
            locality=BY_PLANE,
        )

    def result(self) -> DataFrame:
        """Return the joined and labelled voxels."""
        return self.voxels.latest().drop("load")

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        parsed = parse_records(stream)
        valid = parsed.where(col("is_valid") & col("channel").isin(IMAGE, DIST))
        records = valid.select(
            *VOXEL_KEY,
            in_channel(DIST).alias("is_dist"),
            "record_id",
            record_value_as_unsigned().alias("value"),
        )
        block_key = [
            col("volume_id"),
            shiftright("x", 5),
            shiftright("y", 5),
            shiftright("z", 3),
        ]
        changes = track_until_idle(
            records, block_key, self.retired.key, "record_id", VOXEL_KEY, self.idle
        )
        return [
            self._each_batch(changes, "voxels", self._store),
            self._each_batch(parsed, "rejects", self._set_aside),
        ]

    def _store(self, load_id: int, batch: DataFrame) -> None:
        def get_latest(is_dist: int) -> Column:
            record = struct("is_dist", "record_id", "value")
            return max_by(record, when(col("is_dist") == is_dist, col("record_id")))

        with state_changes(batch) as changes:
            history = self.retired.history(changes.select(*VOXEL_KEY)).drop("load")
            grouped = changes.unionByName(history, allowMissingColumns=True).groupBy(
                *VOXEL_KEY
            )
            latest = grouped.agg(
                get_latest(0).alias(IMAGE),
                get_latest(1).alias(DIST),
                F.max("retired").alias("retired"),
            )
            with cached(latest) as voxels:
                evicted = voxels.where("retired").select(
                    *VOXEL_KEY, inline(array_compact(array(IMAGE, DIST)))
                )
                if not evicted.isEmpty():
                    self.retired.commit(load_id, evicted)
                brightness = col(IMAGE)["value"]
                distance = col(DIST)["value"]
                updated = voxels.where(~col("retired")).dropna(subset=[IMAGE, DIST])
                value_cols = {
                    "brightness": brightness,
                    "distance": distance,
                    "label": distance_to_label(distance),
                }
                self.voxels.commit(load_id, updated.withColumns(value_cols))

    def _set_aside(self, load_id: int, parsed: DataFrame) -> None:
        self.quarantine.commit(load_id, get_rejected_records(parsed))


class LabelCountStream(StreamingJob):
    """Count the distance records by volume, label and the UTC hour in which they were sent."""

    def __init__(
        self, spark: SparkSession, folder: str, idle_timeout: timedelta = IDLE_TIMEOUT
    ):
        super().__init__(spark, folder, "label-counts")
        self.idle = idle_timeout
        schema = (
            "hour_start timestamp, volume_id bigint, label string, record_count bigint"
        )
        self.counts = LoadTable(spark, f"{folder}/counts", schema)
        key_cols = ("record_id",)
        self.retired = LoadTable(
            spark,
            f"{folder}/retired",
            "record_id bigint",
            key=key_cols,
            locality=key_cols,
        )

    def result(self) -> DataFrame:
        """Return the total counts. Records that fail to parse are labelled `invalid`."""
        grouped = self.counts.history().groupBy("hour_start", "volume_id", "label")
        return grouped.agg(F.sum("record_count").alias("record_count"))

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        epoch_seconds = unix_seconds(coalesce("sent_at", "received_at"))
        records = parse_records(stream.where(in_channel(DIST))).select(
            "record_id",
            "volume_id",
            (epoch_seconds - pmod(epoch_seconds, lit(_SECONDS_PER_HOUR))).alias("hour"),
            coalesce(record_value_as_unsigned(), lit(_INVALID)).alias("distance"),
        )
        key_cols = self.retired.key
        changes = track_until_idle(
            records,
            [shiftright("record_id", 14)],
            key_cols,
            "record_id",
            key_cols,
            self.idle,
        )
        return [self._each_batch(changes, "counts", self._store)]

    def _store(self, load_id: int, batch: DataFrame) -> None:
        with state_changes(batch) as changes:
            incoming = changes.where(~col("retired"))
            evicted = changes.where("retired")
            new = incoming.join(
                self.retired.history(incoming.select("record_id")),
                "record_id",
                "left_anti",
            )
            if not evicted.isEmpty():
                self.retired.commit(load_id, evicted)
            hour = timestamp_seconds("hour").alias("hour_start")
            distance = col("distance")
            label = (
                when(distance == _INVALID, "invalid")
                .otherwise(distance_to_label(distance))
                .alias("label")
            )
            self.counts.commit(
                load_id,
                new.groupBy(hour, "volume_id", label).agg(
                    count("*").alias("record_count")
                ),
            )
