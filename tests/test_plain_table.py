"""Tests for partitioned table writes with task-side commits."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.compare import rows
from voxelmill.sinks import data_files, plain_table
from voxelmill.sinks.plain_table import write_partitioned
from voxelmill.task_files import TaskFolder


@pytest.fixture
def numbers(spark):
    return spark.range(3000).selectExpr(
        "id", "array(id, -id) AS pair", "array('a/b', NULL, 'ü')[id % 3] AS name"
    )


def stored(source_df, path):
    return rows(source_df.sparkSession.read.schema(source_df.schema).parquet(path))


def inject_write_failure(monkeypatch, should_fail):
    row_groups = data_files._row_groups

    def fail_mid_write(batches, group_bytes):
        for index, group in enumerate(row_groups(batches, group_bytes)):
            if index == 3 and should_fail(TaskContext.get()):
                raise OSError("lost on purpose")
            yield group

    monkeypatch.setattr(data_files, "_row_groups", fail_mid_write)


@pytest.mark.parametrize("location", ["output", "object_store"])
def test_task_retries_do_not_drop_or_duplicate_rows(
    numbers, request, monkeypatch, location
):
    path = request.getfixturevalue(location)
    publish = TaskFolder.publish

    def publish_and_fail_once(*args):
        publish(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    inject_write_failure(monkeypatch, lambda task: task.attemptNumber() == 0)
    monkeypatch.setattr(TaskFolder, "publish", publish_and_fail_once)
    write_partitioned(numbers, path, ["name"], file_bytes=1000)
    assert stored(numbers, path) == rows(numbers) and Path(path, "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        write_partitioned(numbers, path, ["name"])


def test_failed_write_leaves_no_visible_output(numbers, output, monkeypatch):
    inject_write_failure(monkeypatch, lambda task: task.partitionId() == 1)
    with pytest.raises(Exception, match="lost on purpose"):
        write_partitioned(numbers, output, ["name"], file_bytes=1000)
    assert stored(numbers, output) == [] and not Path(output, "_SUCCESS").exists()


def test_empty_table_writes_success_marker(numbers, output):
    write_partitioned(numbers.where("false"), output, ["name"])
    assert stored(numbers, output) == [] and Path(output, "_SUCCESS").exists()


def test_falls_back_to_spark_writer_for_unsupported_filesystem(
    numbers, output, monkeypatch
):
    monkeypatch.setattr(
        TaskFolder, "at", lambda *_: TaskFolder("unheard-of://store/table")
    )
    monkeypatch.delattr(plain_table, "write_data_files")
    write_partitioned(numbers, output, ["name"])
    assert stored(numbers, output) == rows(numbers)


def test_tasks_read_back_escaped_and_null_partition_values(numbers, output):
    manifest = write_partitioned(numbers, output, ["name"])
    assert rows(
        data_files.read_data_files(manifest, output, numbers.schema, manifest.count())
    ) == rows(numbers)
