"""Tests for batch jobs that write to an object store without rename support."""

from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.builders import make_timestamp, make_random_cells, table, voxels
from tests.compare import assert_matches_sql, rows
from voxelmill import task_files
from voxelmill.plans import queries, sql
from voxelmill.sinks.channel_tables import join_stored_channels, write_channel
from voxelmill.sinks.plain_table import write_table
from voxelmill.task_files import TaskFolder

JOBS = [
    "publish_sample_folders",
    "records_to_samples",
    "write_volume_text",
    "repair_volume_text",
]


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_results_and_quarantined_records(
    spark, awkward_data_dir, object_store, monkeypatch, job
):
    monkeypatch.setattr(queries, "fresh_folder", lambda *_: object_store)
    assert_matches_sql(
        getattr(queries, job)(spark, awkward_data_dir),
        getattr(sql, job.upper()),
        awkward_data_dir,
    )
    assert Path(object_store, "quarantine", "_SUCCESS").exists()
    assert not spark.read.parquet(f"{object_store}/quarantine").isEmpty()


@pytest.mark.parametrize("count", [0, 2])
def test_write_table_preserves_schema_even_when_empty(spark, object_store, count):
    input_rows = [(1, make_timestamp(3, 4, 5), [1, None], "ü", 0.5), (None,) * 5][
        :count
    ]
    input_df = table(
        spark,
        "id bigint, at timestamp, cells array<int>, name string, score double",
        input_rows,
    )
    assert rows(write_table(input_df, object_store)) == rows(input_df)
    assert spark.read.parquet(object_store).schema == input_df.schema
    with pytest.raises(FileExistsError):
        write_table(input_df, object_store)


def test_task_written_and_spark_written_buckets_join_without_shuffle(
    spark, tmp_path, request
):
    rng = np.random.default_rng(0)
    image, dist = (
        make_random_cells(rng, (12, 10, 8), range(upper_bound), density=0.8)
        for upper_bound in (256, 6)
    )
    write_channel(voxels(spark, image), str(tmp_path / "image"), buckets=5)
    store_path = request.getfixturevalue("object_store")
    dist_df = voxels(spark, dist)
    write_channel(dist_df.union(dist_df), store_path, buckets=5)
    assert len(list(Path(store_path).glob("*.parquet"))) == 5 and not list(
        Path(store_path).glob("part-*")
    )

    joined_df = join_stored_channels(spark, str(tmp_path / "image"), store_path)
    common_keys = sorted(image.keys() & dist.keys())
    assert rows(joined_df) == [
        (1, *pos, image[pos], dist[pos], brute_force.label(dist[pos]))
        for pos in common_keys
    ]
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_publish_uploads_files_over_copy_limit_and_cleans_up_on_failure(
    spark, object_store, monkeypatch
):
    def fail_after_first_block(*_):
        yield b"1,"
        raise OSError("lost on purpose")

    monkeypatch.setattr(task_files, "_MAX_COPY_BYTES", 5)
    monkeypatch.setattr(task_files, "_BLOCK_BYTES", 4)
    folder = TaskFolder.at(spark, object_store)
    with folder.create(".staged") as stream:
        stream.write(b"1,2,~~3,4,")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost on purpose"
    ):
        patch.setattr(TaskFolder, "blocks", fail_after_first_block)
        folder.publish(".staged", "text")
    assert not folder.exists("text")

    for _ in range(2):
        folder.publish(".staged", "text")
        assert folder.read("text") == b"1,2,~~3,4," and not folder.exists(".staged")
