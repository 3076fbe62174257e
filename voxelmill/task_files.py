"""Direct file I/O from Spark tasks, for cases that Spark's readers and writers do not cover."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from voxelmill.paths import full_uri

# Arrow type names of the file systems that support rename.
_RENAMING = ("local", "hdfs")
_BLOCK_BYTES = 8 << 20
# Maximum object size for a single S3 copy request.
_MAX_COPY_BYTES = 5 * 10**9


def make_hidden_temp_name(name: str) -> str:
    """Return a unique temporary name in the same folder, hidden so that readers skip it."""
    return posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}.tmp")


class TaskFolder:
    """A folder on an Arrow file system. Only the URI is serialized, so each task connects with its own credentials."""

    def __init__(self, uri: str):
        # Map Hadoop's s3a and s3n schemes to Arrow's s3 scheme.
        self.uri = re.sub("^s3[an]:", "s3:", uri)

    def __getstate__(self) -> dict:
        return {"uri": self.uri}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        """Create a `TaskFolder`, resolving `folder` the same way Spark does."""
        return cls(full_uri(spark, folder))

    @property
    def filesystem(self) -> FileSystem:
        """The file system that holds the folder."""
        return self._connection[0]

    @property
    def is_supported(self) -> bool:
        """Whether the installed Arrow build supports the folder's file system."""
        try:
            return self.filesystem is not None
        except (pa.ArrowException, OSError):
            return False

    @property
    def is_object_store(self) -> bool:
        """Whether the folder is on an object store, where tasks can open files but not rename them."""
        return self.is_supported and self.filesystem.type_name not in _RENAMING

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is mounted locally, so the OS can open files directly by `path`."""
        return self.filesystem.type_name == "local"

    def path(self, name: str) -> str:
        """Resolve a relative name to its full path on `filesystem`."""
        return f"{self._connection[1]}/{name}"

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.filesystem.open_input_file(self.path(name))

    def read(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        with self.open(name) as file:
            return file.read()

    def blocks(
        self, name: str, start: int = 0, stop: int | None = None
    ) -> Iterator[bytes]:
        """Read a file of any size, or a byte range of it, in chunks of a few megabytes."""
        with self.open(name) as file:
            stop = file.size() if stop is None else stop
            for offset in range(start, stop, _BLOCK_BYTES):
                yield file.read_at(min(_BLOCK_BYTES, stop - offset), offset)

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing directly under its final name, without staging."""
        self.filesystem.create_dir(posixpath.dirname(self.path(name)))
        return self.filesystem.open_output_stream(self.path(name), compression=None)

    @contextmanager
    def create_whole(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a hidden temporary file for writing, and publish it as `name` if the context exits without error."""
        temp_name = make_hidden_temp_name(name)
        with self.create(temp_name) as stream:
            yield stream
        self.publish(temp_name, name)

    def exists(self, name: str) -> bool:
        """Return whether the file exists."""
        return self.filesystem.get_file_info(self.path(name)).is_file

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self.filesystem.get_file_info(self.path(name)).size

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically move a completed file from its `make_hidden_temp_name` name to `name`. Safe on task retries.

        Object stores cannot rename, so they use a server-side copy, which becomes visible only once complete.
        Objects above the copy size limit are re-uploaded instead.
        """
        try:
            if self.is_object_store:
                self._copy(temp_name, name)
                self.discard(temp_name)
            else:
                self.filesystem.move(self.path(temp_name), self.path(name))
        except OSError:
            if self.exists(temp_name) or not self.exists(name):
                raise

    def discard(self, name: str) -> None:
        """Delete a file that this run wrote and no longer needs. No-op if an earlier attempt already deleted it."""
        with suppress(FileNotFoundError):
            self.filesystem.delete_file(self.path(name))

    def _copy(self, temp_name: str, name: str) -> None:
        if (self.size(temp_name) or 0) <= _MAX_COPY_BYTES:
            self.filesystem.copy_file(self.path(temp_name), self.path(name))
            return
        upload = self.create(name)
        try:
            with upload:
                upload.writelines(self.blocks(temp_name))
        except OSError:
            # Arrow cannot abort an upload, so closing the stream has published a partial file.
            self.discard(name)
            raise

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)
