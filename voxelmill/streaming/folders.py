"""Run a resumable job incrementally as files of any size arrive in a folder.

The stream contains only file paths. The job opens the files itself, by byte range or page if necessary, so
no row ever holds an entire file and an unpaired stack is not stored a second time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voxelmill.plans.resume import ResumableJob
from voxelmill.session import cleanup_all_tables, materialize
from voxelmill.streaming.job import StreamingJob


class FolderStream(StreamingJob):
    """Run `job` on each volume once all its files are in `input_folder`. Files must be placed there atomically.

    `catalogue` is called in every batch to reload the volumes. The job's manifest tracks completed work, so batch
    retries are idempotent and the stream can alternate with regular batch runs. A batch run is needed to pick up a
    file that was repaired in place, or that arrived before its volume was added to the catalogue.
    """

    def __init__(
        self,
        job: ResumableJob,
        catalogue: Callable[[], DataFrame],
        input_folder: str,
        *,
        split: bool = True,
    ):
        super().__init__(
            job.spark, f"{job.output.root}/arrivals", "-".join(job.form.path_columns)
        )
        self.job = job
        self.catalogue = catalogue
        self.input_folder = input_folder
        self.split = split
        self.quarantine = job.quarantine

    def arrivals(self) -> DataFrame:
        """Return this job's input stream, containing the `path` of each new file."""
        return self.job.form.read(
            self.spark, self.input_folder, self.spark.readStream
        ).select("path")

    def result(self) -> DataFrame:
        """Return the completed volumes."""
        return self.job.finished()

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._each_batch(
                stream, "names", lambda _, new_paths: self._take_up(new_paths)
            )
        ]

    def _take_up(self, new_paths: DataFrame) -> None:
        with cleanup_all_tables(self.spark):
            volumes = self.catalogue()
            ready_ids = materialize(
                self._completed_by(new_paths, volumes), "ready-volumes"
            )
            self.job.run(volumes, self.input_folder, split=self.split, only=ready_ids)

    def _completed_by(self, new_paths: DataFrame, volumes: DataFrame) -> DataFrame:
        """Return the IDs of volumes that have a file in `new_paths` and no missing files."""
        expected = self.job.form.expected(volumes)
        present = self.job.form.read(self.spark, self.input_folder)
        affected_ids = expected.join(new_paths, "path", "left_semi").select("volume_id")
        incomplete_ids = expected.join(
            present.select("path"), "path", "left_anti"
        ).select("volume_id")
        return affected_ids.subtract(incomplete_ids)
