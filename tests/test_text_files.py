"""Tests for the sink that writes text files with explicit file names."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, floor, format_string, lit

from tests.builders import catalogue, planes, voxels
from tests.compare import rows
from voxelmill.operators.samples import augment
from voxelmill.sinks import text_files
from voxelmill.sinks.volume_text import write_volume_text

EXPECTED = {
    f"ü {file}/50%.txt": "".join(f"{n}ä," for n in range(file, 60_000, 2)).encode()
    for file in range(2)
}


def pieces(spark):
    """Build an unordered DataFrame of text chunks, with more rows per file than fit in one Arrow batch."""
    file_name = format_string("ü %d/50%%.txt", col("id") % 2)
    text = format_string("%dä,", "id")
    return (
        spark.range(60_000)
        .repartition(3)
        .select(file_name, "id", text)
        .toDF("file_name", "position", "text")
    )


def read_visible_files(folder):
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in Path(folder).glob("*/[!.]*")
    }


def test_concatenates_chunks_in_order_and_preserves_file_names(spark, tmp_path):
    folder = str(tmp_path / "ö 100%")
    manifest_df = text_files.write_text_files(pieces(spark), folder)
    assert read_visible_files(folder) == EXPECTED
    assert rows(text_files.with_sha256(manifest_df, folder)) == [
        (name, len(data), zlib.crc32(data), hashlib.sha256(data).hexdigest())
        for name, data in EXPECTED.items()
    ]


def test_task_failure_mid_write_leaves_only_hidden_temp_file(
    spark, output, monkeypatch
):
    original_blocks = text_files._blocks

    def fail_on_first_attempt(batches):
        for block in original_blocks(batches):
            yield block
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    monkeypatch.setattr(text_files, "_blocks", fail_on_first_attempt)
    assert text_files.write_text_files(pieces(spark), output).count() == len(EXPECTED)
    assert read_visible_files(output) == EXPECTED
    assert list(Path(output).glob("*/.*.tmp"))


def split_into_parts(chunks_df):
    """Assign chunks to sparsely numbered parts with one or two sections each, and add one empty part."""
    section = (col("position") >= 35_000).cast("int")
    section_offset = col("position") % 35_000
    parts_df = chunks_df.withColumns(
        {"section": section, "part": floor(section_offset / 5000) * 700}
    )
    return parts_df.union(
        parts_df.where("position = 0").withColumns({"part": lit(-1), "text": lit("")})
    )
