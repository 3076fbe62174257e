"""Tests for physical query plans and the salted join fallback when the catalogue is too large to broadcast."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import voxels
from tests.compare import assert_matches_sql, rows
from voxelmill.functions.frames import CUBE
from voxelmill.operators import catalogue, queries, samples, sql, tiles
from voxelmill.reports import queries as reports
from voxelmill.sources import queries as sources
from voxelmill.sources.stacks import check_stacks, paired
from voxelmill.sources.tables import DataFolder


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain_query(query):
        query(spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def test_listing_and_pairing_prune_content_column(plan_of):
    assert "content" not in plan_of(sources.list_volumes) + plan_of(
        sources.pair_volumes
    )


def test_augment_scans_once_and_shuffles_only_packed_voxels(plan_of):
    plan = plan_of(queries.augment)
    assert plan.count("PushedFilters: [IsNotNull(brightness)") == 1
    assert len(get_shuffle_keys(plan)) == 2
    assert plan.index("partial_collect_set") < plan.index("hashpartitioning")


@pytest.mark.parametrize(
    ("name", "column", "shuffles"),
    [
        ("augment", "brightness", 2),
        ("to_voxels", "pixels", 1),
    ],
)
@pytest.mark.parametrize("large", [False, True])
def test_large_catalogue_adds_one_salted_join_and_no_extra_scan(
    plan_of, monkeypatch, large, name, column, shuffles
):
    if large:
        monkeypatch.setattr(catalogue, "MAX_BROADCAST_ROWS", 0)
    plan = plan_of(getattr(queries, name))
    assert len(re.findall(f"ReadSchema: .*{column}", plan)) == 1
    assert len(get_shuffle_keys(plan)) == shuffles + 2 * large
    assert ["volume_id"] not in get_shuffle_keys(plan)


def test_planes_are_tiled_in_one_shuffle_without_exploding_to_voxels(plan_of):
    plan = plan_of(
        lambda *args: samples.augment_planes(DataFolder(*args).current_planes(), CUBE)
    )
    assert get_shuffle_keys(plan) == [
        ["volume_id", "channel", "z"],
        ["volume_id", "block_x", "block_y", "tile_z"],
    ]
    assert "posexplode" not in plan and "collect_set" not in plan


def test_divergence_shuffles_patches_instead_of_sample_rows(plan_of):
    plan = plan_of(reports.compat_divergence)
    assert "Window" not in plan and [
        "volume_id",
        "x",
        "y",
        "z",
    ] not in get_shuffle_keys(plan)
    assert plan.index("partial_collect_set") < plan.index("hashpartitioning")


def test_pairing_does_not_shuffle_decoded_pages(spark, small_data_dir, capsys):
    data = DataFolder(spark, small_data_dir)
    with paired(check_stacks(data.volumes(), data.table("stack_files"))) as pairs:
        pairs.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "pages" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, awkward_data_dir, monkeypatch, how):
    data = DataFolder(spark, awkward_data_dir)
    volumes = data.volumes().select("volume_id", "x_dim")
    with mock.patch.object(volumes, "count", wraps=volumes.count) as count_spy:
        broadcast_df = catalogue.join_by_volume(
            data.table("image_voxels"), volumes, how
        )
        monkeypatch.setattr(catalogue, "MAX_BROADCAST_ROWS", 0)
        salted_df = catalogue.join_by_volume(data.table("image_voxels"), volumes, how)
    assert rows(salted_df) == rows(broadcast_df) != rows(broadcast_df.distinct())
    assert count_spy.call_count == 1


def test_channel_join_uses_one_shuffle(plan_of):
    assert get_shuffle_keys(plan_of(queries.join_channels)) == [
        ["volume_id", "x", "y", "z"]
    ]


@pytest.mark.parametrize("name", ["augment", "pack_planes", "in_bounds", "to_voxels"])
def test_results_match_sql_when_catalogue_exceeds_broadcast_threshold(
    spark, awkward_data_dir, monkeypatch, name
):
    monkeypatch.setattr(catalogue, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_data_dir),
        getattr(sql, name.upper()),
        awkward_data_dir,
    )


def test_adjacent_tiles_are_colocated_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(tiles, "task_count", lambda spark: 300)
    cells = voxels(
        spark, {(x, y, 0): 1 for x in range(8) for y in range(8)}
    ).withColumn("is_centre", lit(False))
    one_cell_tiles = tiles.Tiling(halo=(0, 0, 0), edge=(1, 1, 1)).cut(cells)
    tiles_per_partition = (
        one_cell_tiles.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert [row["count"] for row in tiles_per_partition.collect()] == [16] * 4
