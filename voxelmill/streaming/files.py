"""Streaming jobs over incoming files. Files not listed in the catalogue are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from voxelmill import paths
from voxelmill.functions.frames import Frame
from voxelmill.operators.samples import augment_planes
from voxelmill.plans.conversion import (
    TEXT_MANIFEST_SCHEMA,
    with_written_text,
    write_pairs,
)
from voxelmill.reports.vectors import TOTALS_INPUT_COLUMNS, sample_totals
from voxelmill.schema import ORIENTED_SAMPLE_SCHEMA
from voxelmill.session import cached
from voxelmill.sinks.load_table import LoadTable
from voxelmill.sinks.quarantine import get_rejected_files
from voxelmill.sources.files import OK
from voxelmill.sources.stacks import decode_stacks, list_expected_stacks, paired
from voxelmill.sources.volume_text import (
    list_expected_texts,
    parse_texts,
    texts_to_planes,
)
from voxelmill.streaming.job import StreamingJob

_PENDING_STACK_SCHEMA = (
    "volume_id bigint, channel string, x_dim int, y_dim int, modified_at timestamp, "
    "page_count int, pages array<array<tinyint>>"
)


class StackConversionStream(StreamingJob):
    """Write a volume's text file as soon as both of its stacks have arrived.

    The first stack to arrive is buffered in a table rather than in streaming state, because it can be large and the
    other channel's stack can arrive days later.
    """

    def __init__(self, volumes: DataFrame, folder: str):
        super().__init__(volumes.sparkSession, folder, "conversion")
        self.volumes = volumes
        self.waiting = LoadTable(
            self.spark,
            f"{folder}/waiting",
            _PENDING_STACK_SCHEMA,
            key=("volume_id", "channel"),
            locality=("volume_id",),
        )
        self.manifest = LoadTable(
            self.spark,
            self.output.manifest,
            f"{TEXT_MANIFEST_SCHEMA}, ready_at timestamp",
            locality=("volume_id",),
        )

    def result(self) -> DataFrame:
        """Return the manifest of converted volumes, with the content of each file."""
        return with_written_text(self.manifest.history().drop("load"), self.output.root)

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        paths.make_folder(self.spark, self.output.texts)
        decoded = decode_stacks(stream.join(list_expected_stacks(self.volumes), "path"))
        return [self._each_batch(decoded, "stacks", self._store)]

    def _store(self, load_id: int, batch: DataFrame) -> None:
        if self.manifest.has_load(load_id):
            return
        with cached(batch) as decoded:
            self.quarantine.commit(load_id, get_rejected_files(decoded))
            converted = self.manifest.history(decoded.select("volume_id"))
            valid = decoded.where(col("status") == OK).join(
                converted, "volume_id", "left_anti"
            )
            buffered = self.waiting.latest(valid.select("volume_id")).join(
                valid, list(self.waiting.key), "left_anti"
            )
            stacks = valid.select(self.waiting.columns).union(
                buffered.select(self.waiting.columns)
            )
            with paired(stacks.withColumn("status", lit(OK))) as pairs:
                self.waiting.commit(load_id, pairs.where(col("status") != OK))
                ready_times = pairs.groupBy("volume_id").agg(
                    F.max("modified_at").alias("ready_at")
                )
                self.manifest.commit(
                    load_id,
                    write_pairs(pairs, self.output.texts).join(
                        ready_times, "volume_id"
                    ),
                )


class TrainingSetStream(StreamingJob):
    """Append the samples of each incoming volume text file to a table, in eight orientations."""

    def __init__(self, volumes: DataFrame, folder: str, frame: Frame):
        super().__init__(volumes.sparkSession, folder, f"training-set-{frame}")
        self.volumes, self.frame = volumes, frame
        self.samples = LoadTable(
            self.spark, self.output.samples, ORIENTED_SAMPLE_SCHEMA
        )

    def result(self) -> DataFrame:
        """Return the stored samples."""
        return self.samples.history().drop("load")

    def totals(self) -> DataFrame:
        """Compute `sample_totals` over the stored samples, per volume and variant."""
        return sample_totals(
            self.samples.scan(["volume_id", "variant", *TOTALS_INPUT_COLUMNS])
        )

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._each_batch(
                parse_texts(stream.join(list_expected_texts(self.volumes), "path")),
                "texts",
                self._store,
            )
        ]

    def _store(self, load_id: int, batch: DataFrame) -> None:
        with cached(batch) as parsed:
            self.quarantine.commit(load_id, get_rejected_files(parsed))
            self.samples.commit(
                load_id, augment_planes(texts_to_planes(parsed), self.frame)
            )
