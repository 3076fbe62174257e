"""Direct Parquet writes, with a file manifest that readers use for pruning.

Spark's built-in writer commits by renaming every file, which object stores do not support. Here each task attempt
writes directly to unique file names and reports them. Spark keeps the output of only one attempt per task, so files
from failed and speculative attempts never appear in the manifest.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from voxelmill.functions.batches import (
    encode_sort_keys,
    split_batches_by_key,
    map_batches,
)
from voxelmill.session import task_count
from voxelmill.task_files import TaskFolder

Bounds = Mapping[str, tuple[int, int]]

FILE_BYTES = 64 << 20
# Maximum number of concurrently open writers per task, one per partition value.
OPEN_FILES = 64

_ROW_GROUP_BYTES = 32 << 20
# Maximum bytes that a task buffers across all its open writers.
_HELD_BYTES = 64 << 20
# Number of files whose key ranges (about 32 MB) are sent to the tasks in one pass.
_FILES_PER_PASS = 1 << 20
# Above this file count and below this file size, Spark spends longer listing and opening files than reading them.
_MANY_FILES = 2000
_SMALL_FILE_BYTES = 1 << 20
_FILES_PER_TASK = 4000
# Spark's directory name for a null partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def write_data_files(
    rows: DataFrame,
    folder: str,
    file_bytes: int,
    *,
    partition_by: Sequence[str] = (),
    apart_by: Sequence[str] = (),
    sort_key: Sequence[str] = (),
    prefix: str = "",
    with_bounds: bool = True,
) -> DataFrame:
    """Return a lazy file manifest. Evaluating it writes each partition of `rows` as files of about `file_bytes`.

    Files are split by `partition_by`, which creates partition directories, and by `apart_by`. The rows must be sorted
    by both and then by the bigint `sort_key` columns, which are not written. The manifest has one row per file with its
    `name`, `byte_count`, `row_count`, `first_key` and `last_key`, plus the `min_` and `max_` of each integer column if
    `with_bounds` is set. Each file's base name starts with `prefix`.

    Without a `sort_key`, the rows need no sorting as long as at most `OPEN_FILES` values are interleaved. Exceeding
    that limit produces more, smaller files.
    """
    output_dir = TaskFolder.at(rows.sparkSession, folder)
    int_cols = [
        field.name
        for field in rows.drop(*sort_key).schema
        if isinstance(field.dataType, IntegralType)
    ]
    stats_cols = int_cols if with_bounds else []
    fields = [
        "name string, byte_count bigint, row_count bigint, first_key array<bigint>, last_key array<bigint>"
    ]
    manifest_schema = StructType.fromDDL(
        ", ".join(
            fields + [f"min_{name} bigint, max_{name} bigint" for name in stats_cols]
        )
    )
    arrow_schema = to_arrow_schema(manifest_schema)
    drop_cols = [*partition_by, *sort_key]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Kept in LRU order, with the most recently used writer last.
        writers: dict[tuple, _RollingFileWriter] = {}
        try:
            for key, batch in split_batches_by_key(batches, [*partition_by, *apart_by]):
                if key not in writers:
                    if len(writers) == OPEN_FILES:
                        yield from writers.pop(next(iter(writers))).finish()
                    subdir = "".join(map(_format_partition_dir, partition_by, key))
                    writers[key] = _RollingFileWriter(
                        output_dir,
                        subdir + prefix,
                        file_bytes,
                        drop_cols,
                        stats_cols,
                        sort_key,
                    )
                writers[key] = writers.pop(key)
                yield from writers[key].add(batch)
                if sum(writer.held_bytes for writer in writers.values()) > _HELD_BYTES:
                    for writer in writers.values():
                        yield from writer.flush()
            for writer in writers.values():
                yield from writer.finish()
        finally:
            for writer in writers.values():
                writer.release()

    def write_and_emit_manifest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in itertools.batched(write_partition(batches), 1000):
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return map_batches(rows, write_and_emit_manifest, manifest_schema)


class _RollingFileWriter:
    """Writer that rolls over to a new file at about `file_bytes`. Methods yield a manifest entry per completed file."""

    def __init__(
        self,
        output_dir: TaskFolder,
        path_prefix: str,
        file_bytes: int,
        drop_cols: Sequence[str],
        stats_cols: Sequence[str],
        sort_key: Sequence[str],
    ):
        self._files = output_dir
        self._stem = path_prefix
        self._file_bytes = file_bytes
        self._unstored = drop_cols
        self._bounded = stats_cols
        self._sort_key = sort_key
        self._group_bytes = min(file_bytes, _ROW_GROUP_BYTES)
        self._held, self.held_bytes = [], 0
        self._entry, self._opened = None, ExitStack()

    def add(self, rows: pa.RecordBatch) -> Iterator[dict]:
        """Buffer `rows` and write any full row groups."""
        self._held.append(rows)
        self.held_bytes += rows.nbytes
        if self.held_bytes > self._group_bytes:
            row_groups = _row_groups(self._held, self._group_bytes)
            pending_group = next(row_groups)
            for next_group in row_groups:
                yield from self._write(pending_group)
                pending_group = next_group
            self._held, self.held_bytes = (
                pending_group.to_batches(),
                pending_group.nbytes,
            )

    def flush(self) -> Iterator[dict]:
        """Write all buffered rows, which fill at most one row group."""
        if self._held:
            yield from self._write(pa.Table.from_batches(self._held))
        self._held, self.held_bytes = [], 0

    def finish(self) -> Iterator[dict]:
        """Flush the buffer and finalize the last file."""
        yield from self.flush()
        if self._entry:
            yield self._end_file()

    def release(self) -> None:
        """Close the current file, if there is one."""
        self._opened.close()

    def _write(self, row_group: pa.Table) -> Iterator[dict]:
        output_table = row_group.drop_columns(self._unstored)
        if not self._entry:
            name = f"{self._stem}{uuid.uuid4().hex}.parquet"
            self._stream = self._opened.enter_context(self._files.create(name))
            writer = pq.ParquetWriter(
                self._stream,
                output_table.schema,
                compression="zstd",
                store_schema=False,
            )
            self._writer = self._opened.enter_context(writer)
            self._entry = {
                "name": name,
                "row_count": 0,
                "first_key": self._key_at(row_group, 0),
            }
            self._extremes = {column: [] for column in self._bounded}
        self._writer.write_table(output_table)
        self._entry["row_count"] += len(row_group)
        self._entry["last_key"] = self._key_at(row_group, -1)
        for column, bounds in self._extremes.items():
            bounds += (
                bound
                for bound in pc.min_max(row_group[column]).as_py().values()
                if bound is not None
            )
        if self._stream.tell() >= self._file_bytes:
            yield self._end_file()

    def _key_at(self, row_group: pa.Table, row: int) -> list[int]:
        return [row_group[column][row].as_py() for column in self._sort_key]

    def _end_file(self) -> dict:
        self._writer.close()
        entry, self._entry = self._entry | {"byte_count": self._stream.tell()}, None
        self.release()
        for column, bounds in self._extremes.items():
            entry |= {
                f"min_{column}": min(bounds, default=None),
                f"max_{column}": max(bounds, default=None),
            }
        return entry


def has_many_small_files(file_count: int, byte_count: int) -> bool:
    """Return whether there are enough small files to prefer `read_data_files` over Spark's reader."""
    return file_count > _MANY_FILES and byte_count < file_count * _SMALL_FILE_BYTES


def read_data_files(
    manifest: DataFrame, folder: str, schema: StructType, file_count: int
) -> DataFrame:
    """Read the files in `manifest`, parsing partition values from the path in each file's `name`.

    Tasks open the files directly, which avoids directory listing. There is no predicate pushdown: all rows of the
    columns in `schema` are read, regardless of downstream filters.
    """
    spark = manifest.sparkSession
    input_dir = TaskFolder.at(spark, folder)
    arrow_schema = to_arrow_schema(schema)
    col_names = schema.names

    def read_file(name: str) -> Iterator[pa.RecordBatch]:
        partition_spec = dict(map(_parse_partition_dir, name.split("/")[:-1]))
        values = {
            c: _cast_partition_value(text, arrow_schema.field(c).type)
            for c, text in partition_spec.items()
            if c in col_names
        }
        with input_dir.open(name) as stream:
            # Fetch a small file in a single request instead of one for the footer and one per column.
            file = pq.ParquetFile(
                stream.read_buffer() if stream.size() < _SMALL_FILE_BYTES else stream
            )
            for group_index in range(file.num_row_groups):
                row_group = file.read_row_group(
                    group_index,
                    [c for c in col_names if c not in values],
                    use_threads=False,
                )
                for batch in row_group.to_batches():
                    columns = [
                        pa.repeat(values[c], len(batch)) if c in values else batch[c]
                        for c in col_names
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=col_names)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                yield from read_file(name)

    num_partitions = max(task_count(spark), file_count // _FILES_PER_TASK)
    return map_batches(
        manifest.select("name").repartition(num_partitions),
        read_partition,
        schema.toNullable(),
    )


def prune_files_by_bounds(manifest: pa.Table, bounds: Bounds) -> pa.Table:
    """Return the files whose min/max statistics overlap `bounds`, a mapping of integer columns to inclusive ranges."""
    for name, (lower, upper) in bounds.items():
        manifest = manifest.filter(
            (pc.field(f"max_{name}") >= lower) & (pc.field(f"min_{name}") <= upper)
        )
    return manifest


def prune_files_by_keys(manifest: pa.Table, keys: DataFrame) -> pa.Table:
    """Return the files whose sort key range contains a row of `keys`, without collecting `keys` to the driver."""

    def prune_chunk(chunk: pa.Table) -> pa.Table:
        first_keys, last_keys = (
            encode_sort_keys(np.stack(chunk[c].to_numpy()))
            for c in ("first_key", "last_key")
        )

        def find_matching_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            has_match = np.zeros(len(first_keys), bool)
            for batch in batches:
                lookup_keys = np.sort(encode_sort_keys(np.column_stack(batch.columns)))
                has_match |= lookup_keys.searchsorted(
                    last_keys, "right"
                ) > lookup_keys.searchsorted(first_keys, "left")
            yield pa.record_batch({"file": np.flatnonzero(has_match)})

        return chunk.take(
            keys.distinct()
            .mapInArrow(find_matching_files, "file bigint")
            .distinct()
            .toArrow()["file"]
        )

    starts = range(0, len(manifest), _FILES_PER_PASS)
    return pa.concat_tables(
        [
            manifest[:0],
            *(prune_chunk(manifest.slice(start, _FILES_PER_PASS)) for start in starts),
        ]
    )


def _format_partition_dir(name: str, value: object) -> str:
    """Format `name=value/`, escaping only ASCII because Spark decodes each escape as a character, not a UTF-8 byte."""
    escaped = "".join(
        quote(char, safe="") if char.isascii() else char for char in str(value)
    )
    return f"{name}={_NULL_FOLDER if value in (None, '') else escaped}/"


def _parse_partition_dir(folder: str) -> tuple[str, str | None]:
    name, _, escaped = folder.rpartition("=")
    return name, None if escaped == _NULL_FOLDER else unquote(escaped)


def _cast_partition_value(text: str | None, kind: pa.DataType) -> pa.Scalar:
    return pa.scalar(text, pa.string()).cast(kind)


def _row_groups(
    batches: Iterable[pa.RecordBatch], group_bytes: int
) -> Iterator[pa.Table]:
    """Rechunk `batches` into tables of about `group_bytes` in memory."""
    buffer, buffered_bytes = [], 0.0
    for batch in batches:
        row_bytes = batch.nbytes / len(batch)
        while len(batch):
            buffer.append(batch[: int((group_bytes - buffered_bytes) / row_bytes) + 1])
            batch = batch[len(buffer[-1]) :]
            buffered_bytes = buffered_bytes + len(buffer[-1]) * row_bytes
            if buffered_bytes >= group_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0.0
    if buffer:
        yield pa.Table.from_batches(buffer)
