"""Helpers for injecting failures and inspecting a job's files and query plans."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrameWriter

from voxelmill import paths
from voxelmill.task_files import TaskFolder


@contextmanager
def stopped_at(table, *, after_commit=False):
    """Inject a failure just before or after a written load is committed to `table`, and expect the block to raise."""
    original_write = paths.write_new

    def write_with_failure(spark, path, content):
        should_fail = Path(path).parts[-3:-1] == (table, "_log")
        if after_commit or not should_fail:
            original_write(spark, path, content)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(paths, "write_new", write_with_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def forbid_renames(monkeypatch, folder):
    """Simulate an object store at `folder` by rejecting task renames and Spark's writer, which renames its files."""
    original_write = DataFrameWriter.parquet

    class ObjectStore:
        type_name = "s3"

        def move(self, source, target):
            raise AssertionError(f"An object store cannot rename {source} to {target}")

        def __getattr__(self, name):
            return getattr(LocalFileSystem(), name)

    def write_with_path_check(writer, path, **options):
        assert not path.startswith(folder), "Spark's writer renames its files"
        original_write(writer, path, **options)

    monkeypatch.setattr(TaskFolder, "filesystem", property(lambda _: ObjectStore()))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_path_check)


def input_files(df):
    return [Path.from_uri(uri) for uri in df.inputFiles()]


def get_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


@contextmanager
def executed_plans():
    """Yield a list that captures the query plan of every `DataFrameWriter.parquet` call in the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path, **options):
        plans.append(get_plan_text(writer._df))
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_operator_input_columns(operator, plans):
    """Return the input column names of an operator such as Exchange or Sort, ignoring inputs of source plane rows."""
    inputs = re.findall(
        rf"\) {operator}\b.*\nInput(?!.*\bchannel#)(.*)", "\n".join(plans)
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))
