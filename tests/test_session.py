"""Tests for intermediate table storage and cleanup, and for Spark config precedence."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from voxelmill.session import (
    SHARED_FOLDER_SETTING,
    scoped_conf_defaults,
    cleanup_intermediate_tables,
    materialize,
    shared_folder,
)


def make_fake_session(master, conf=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf or {}, sparkContext=context)


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_configured_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2]
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        Path(urlparse(file).path).is_relative_to(shared_dir)
        for file in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_earlier_tables_in_its_scope(spark):
    outside_df = materialize(spark.range(3), "outside")
    with cleanup_intermediate_tables(spark):
        with cleanup_intermediate_tables(spark):
            first_df = materialize(outside_df, "first")
            second_df = materialize(first_df, "second")
        assert [get_table_dir(df).exists() for df in (first_df, second_df)] == [
            False,
            True,
        ]
        last_df = materialize(second_df, "last")
    with cleanup_intermediate_tables(spark):
        assert last_df.count() == 3
    assert [get_table_dir(df).exists() for df in (outside_df, second_df, last_df)] == [
        True,
        False,
        True,
    ]


def test_cleanup_is_skipped_on_exception(spark):
    with pytest.raises(
        RuntimeError, match="stopped on purpose"
    ), cleanup_intermediate_tables(spark):
        materialized_dfs = [
            materialize(spark.range(3), name) for name in ("first", "second")
        ]
        raise RuntimeError("stopped on purpose")
    assert all(get_table_dir(df).exists() for df in materialized_dfs)


def test_cluster_session_requires_shared_folder():
    assert (
        shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_session("yarn"))


def test_local_session_falls_back_to_temporary_folder():
    assert Path(urlparse(shared_folder(make_fake_session("local[2]"))).path).is_dir()


def test_scoped_defaults_preserve_explicit_conf_and_revert_on_exit(spark):
    explicit_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = spark.conf.getAll
    with scoped_conf_defaults(spark, {explicit_key: "UTC", unset_key: 5}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_conf[explicit_key],
            "5",
        )
    assert spark.conf.getAll == original_conf
