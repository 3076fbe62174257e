"""Write text files with exact names, splitting large files across multiple tasks.

Spark's built-in writers generate their own file names, and renaming millions of files from the driver does not scale.
Instead, tasks stage the parts of each file under hidden names, the parts of large files are concatenated, and the
tasks then commit each file under its final name. Readers never see a partial file, and any task can be retried.
"""

import hashlib
import itertools
import operator
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from voxelmill import paths
from voxelmill.functions.batches import (
    ddl_to_arrow_schema,
    chunks,
    split_batches_by_key,
    map_rows,
    force_evaluation,
)
from voxelmill.session import (
    cleanup_intermediate_tables,
    materialize,
    small_arrow_batches,
    task_count,
)
from voxelmill.sinks.multipart import PART_FIELDS, assemble, crc_followed_by
from voxelmill.task_files import TaskFolder, make_hidden_temp_name

SUCCESS_MARKER = "_SUCCESS"

# Bytes of unordered text that a task buffers before flushing it as one part per output file.
_HELD_BYTES = 64 << 20

_Batches = Iterable[pa.RecordBatch]


def write_text_files(fragments: DataFrame, folder: str) -> DataFrame:
    """Write (file_name, section, part, position, text) rows as one file per name, concatenating text in that order.

    A single task writes all sections of one `part` of a file, so split large files into many parts and use only
    part 0 for small files. The section, part and position columns default to 0 if omitted. Returns each file's
    file_name, byte_count and crc32. CRC-32 is used because per-part checksums can be combined.
    """
    defaults = {
        name: lit(0)
        for name in ("section", "part", "position")
        if name not in fragments.columns
    }
    ordered = (
        fragments.withColumns(defaults).repartition(
            task_count(fragments.sparkSession), "file_name", "part"
        )
        # File names share long prefixes, so sorting by their hash first is much cheaper than by name alone.
        .sortWithinPartitions(
            xxhash64("file_name"), "file_name", "part", "section", "position"
        )
    )
    return _commit_parts(_write_parts(ordered, folder), folder)


def write_unordered_files(
    fragments: DataFrame,
    folder: str,
    required: DataFrame | None = None,
    default_content: bytes = b"",
) -> DataFrame:
    """Like `write_text_files`, but for (file_name, part, text) rows whose order within a file does not matter.

    Each task writes its own partition, which avoids a shuffle and an external sort. Every `file_name` in
    `required` is written; those without fragments contain `default_content`.
    """

    def group_by_file(batches: _Batches) -> _Batches:
        for chunk in chunks(batches, _HELD_BYTES):
            runs = sorted(
                split_batches_by_key(chunk.to_batches(), ("file_name", "part")),
                key=operator.itemgetter(0),
            )
            yield from (run for _, run in runs)

    parts = _write_parts(fragments.withColumn("section", lit(0)), folder, group_by_file)
    return _commit_parts(
        parts.withColumn("part", monotonically_increasing_id()),
        folder,
        required,
        default_content,
    )


def with_sha256(written_files: DataFrame, folder: str) -> DataFrame:
    """Add a `sha256` column by reading back each `file_name` in `folder`. It is null if the file name is null.

    SHA-256 digests cannot be combined from parts, so a single task streams each file block by block.
    """
    task_folder = TaskFolder.at(written_files.sparkSession, folder)

    def compute_sha256(row: dict) -> tuple:
        if row["file_name"] is None:
            return (None,)
        hasher = hashlib.sha256()
        for block in task_folder.blocks(row["file_name"]):
            hasher.update(block)
        return (hasher.hexdigest(),)

    return map_rows(
        written_files.repartition(task_count(written_files.sparkSession)),
        compute_sha256,
        "sha256 string",
    )


def mark_complete(folders: DataFrame, root: str) -> None:
    """Write an empty success marker to each distinct `folder` under `root`."""
    task_folder = TaskFolder.at(folders.sparkSession, root)
    deduped = (
        folders.select("folder")
        .repartition(task_count(folders.sparkSession), "folder")
        .distinct()
    )
    force_evaluation(
        map_rows(
            deduped,
            lambda row: task_folder.create(f"{row['folder']}/{SUCCESS_MARKER}").close(),
        )
    )


def inspect_folders(folders: DataFrame, root: str) -> DataFrame:
    """Add a `data_files` count and a `complete` flag (success marker present) for each `folder` under `root`.

    Tasks list the folders directly because Spark's readers skip empty files and markers.
    """
    task_folder = TaskFolder.at(folders.sparkSession, root)

    def inspect_folder(row: dict) -> tuple:
        entries = task_folder.filesystem.get_file_info(
            FileSelector(task_folder.path(row["folder"]), allow_not_found=True)
        )
        names = [entry.base_name for entry in entries]
        return sum(name[0] not in "._" for name in names), SUCCESS_MARKER in names

    return map_rows(folders, inspect_folder, "data_files int, complete boolean")


def _commit_parts(
    written_parts: DataFrame,
    folder: str,
    required: DataFrame | None = None,
    default_content: bytes = b"",
) -> DataFrame:
    spark = written_parts.sparkSession
    paths.make_folder(spark, folder)
    task_folder = TaskFolder.at(spark, folder)

    def publish_file(row: dict) -> None:
        if row["staged"]:
            task_folder.publish(row["staged"], row["file_name"])
        elif default_content:
            with task_folder.create_whole(row["file_name"]) as stream:
                stream.write(default_content)
        else:
            task_folder.create(row["file_name"]).close()

    with cleanup_intermediate_tables(spark), small_arrow_batches(spark):
        parts = materialize(written_parts, "text-parts")
        output_files = parts.drop("part", "sections")
        multipart_files = (
            parts.groupBy("file_name")
            .count()
            .where(col("count") > 1)
            .select("file_name")
        )
        if not multipart_files.isEmpty():
            assembled = assemble(
                parts.join(multipart_files, "file_name", "left_semi"), folder
            )
            output_files = output_files.join(
                multipart_files, "file_name", "left_anti"
            ).unionByName(assembled)
        if required is not None:
            output_files = output_files.join(
                required.select("file_name").distinct(), "file_name", "full"
            )
            output_files = output_files.fillna(
                {
                    "byte_count": len(default_content),
                    "crc32": zlib.crc32(default_content),
                }
            )
        return materialize(
            map_rows(output_files, publish_file).drop("staged"), "written-files"
        )


def _write_parts(
    fragments: DataFrame, folder: str, reorder: Callable[[_Batches], _Batches] = iter
) -> DataFrame:
    """Apply `reorder` to each partition, then stage each run of rows sharing (file_name, part) as a hidden file."""
    task_folder = TaskFolder.at(fragments.sparkSession, folder)
    schema = ddl_to_arrow_schema(PART_FIELDS)

    def write_part(file_name: str, part: int, blocks: Iterator[tuple]) -> dict:
        staged_name = make_hidden_temp_name(file_name)
        sections = []
        part_crc = 0
        with task_folder.create(staged_name) as stream:
            for section, section_blocks in itertools.groupby(
                blocks, operator.itemgetter(2)
            ):
                start, crc = stream.tell(), 0
                for *_, block in section_blocks:
                    stream.write(block)
                    crc = zlib.crc32(block, crc)
                sections.append((section, start, stream.tell() - start, crc))
                part_crc = crc_followed_by(part_crc, stream.tell() - start) ^ crc
            return dict(
                zip(
                    schema.names,
                    (file_name, part, staged_name, stream.tell(), part_crc, sections),
                )
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = itertools.groupby(_blocks(reorder(batches)), operator.itemgetter(0, 1))
        parts = (write_part(*key, part_blocks) for key, part_blocks in runs)
        for rows in itertools.batched(parts, 1000):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return fragments.select("file_name", "part", "section", "text").mapInArrow(
        write_partition, PART_FIELDS
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the key fields and concatenated text bytes for each run of rows sharing (file_name, part, section)."""
    for key, run in split_batches_by_key(batches, ("file_name", "part", "section")):
        texts = pa.ListArray.from_arrays([0, len(run)], run["text"].cast(pa.binary()))
        yield *key, pc.binary_join(texts, b"")[0].as_buffer()
