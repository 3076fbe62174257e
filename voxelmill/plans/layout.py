"""Directory layout of a job's output folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from voxelmill import paths

# Version 1 tables had no commit log, so they would appear empty to an incremental run.
_FORMAT_VERSION = 2


@dataclass(frozen=True)
class Output:
    """A job's output folder. A job creates only the subfolders that it needs."""

    root: str

    @classmethod
    def new(cls, spark: SparkSession, root: str) -> "Output":
        """Return the output of a one-off job, failing fast with FileExistsError if `root` exists."""
        paths.require_not_exists(spark, root)
        return cls(root)

    @classmethod
    def continued(cls, spark: SparkSession, root: str, job: str) -> "Output":
        """Open or create the output of an incremental job. Raise FileExistsError if `root` holds unrelated data.

        `job` identifies the job and the settings that affect its output, so that a later run cannot, for example,
        append vectors of a different frame to an existing table.
        """
        marker = f"_job-v{_FORMAT_VERSION}-{job}"
        child_names = paths.list_child_names(spark, root)
        if child_names and marker not in child_names:
            raise FileExistsError(
                f"Refusing to continue {root}, which is not the output of {job}"
            )
        paths.make_folder(spark, f"{root}/{marker}")
        return cls(root)

    @property
    def samples(self) -> str:
        """Path to the training samples, stored as a table or as folders of text files."""
        return f"{self.root}/samples"

    @property
    def planes(self) -> str:
        """Path to the planes table."""
        return f"{self.root}/planes"

    @property
    def texts(self) -> str:
        """Path to the volume text files."""
        return f"{self.root}/texts"

    @property
    def manifest(self) -> str:
        """Path to the table listing the volumes that were written."""
        return f"{self.root}/manifest"

    @property
    def quarantine(self) -> str:
        """Path to the table of rejected inputs and their rejection reasons."""
        return f"{self.root}/quarantine"
