"""Tests for model accuracy on held-out volumes and for model-independent invariants."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql.functions import col, spark_partition_id

from tests import brute_force
from tests.builders import (
    VOXEL_SCHEMA,
    catalogue,
    make_random_cells,
    table,
    make_voxel_rows,
    voxels,
)
from tests.compare import rows, run_sql
from voxelmill import Frame, session
from voxelmill.functions.frames import CUBE
from voxelmill.learning import evaluation, jobs, models, queries
from voxelmill.operators import sql, tiles
from voxelmill.operators.samples import neighbourhoods
from voxelmill.sources.tables import DataFolder

KEY_COLUMNS = ["volume_id", "x", "y", "z"]


@pytest.fixture(scope="module")
def joined(data_dir):
    return (
        run_sql(sql.JOIN_CHANNELS, data_dir)
        .to_pandas()
        .assign(held_out=lambda pdf: pdf.volume_id % 5 == 0)
    )


@pytest.fixture(scope="module")
def labelled(joined):
    return joined[joined.label != "unknown"]


def to_pandas(df):
    return df.toArrow().to_pandas()


def have_same_rows(left, right, columns):
    return sorted(left[columns].itertuples(index=False)) == sorted(
        right[columns].itertuples(index=False)
    )


def auc(scored, score_column):
    return brute_force.area_under_roc(
        scored[score_column].to_numpy(), (scored.label == "foreground").to_numpy()
    )


def make_bright_fibre_volume(seed, shape=(6, 5, 3)):
    """Build a volume with some missing voxels, in which traced voxels are brighter than the rest."""
    rng = np.random.default_rng(seed)
    dist = make_random_cells(rng, shape, [0, 2, 9, 9, 200])
    noise = make_random_cells(rng, shape, range(60), density=0.9)
    return {pos: value + 150 * (dist[pos] == 0) for pos, value in noise.items()}, dist


def test_classifier_is_accurate_on_held_out_volumes(spark, data_dir, labelled):
    scored = to_pandas(queries.train_voxel_classifier(spark, data_dir))
    assert have_same_rows(scored, labelled[labelled.held_out], [*KEY_COLUMNS, "label"])
    assert scored.score.between(0, 1).all()
    assert ((scored.score >= 0.5) == (scored.predicted == "foreground")).all()
    assert auc(scored, "score") >= 0.9
    assert (scored.predicted == scored.label).groupby(scored.label).mean().mean() >= 0.8


def test_cross_validation_covers_every_volume(spark, data_dir, labelled):
    report = (
        to_pandas(queries.cross_validate_classifier(spark, data_dir))
        .set_index("volume_id")
        .sort_index()
    )
    assert (report.fold == report.index % 3).all()
    recalls = []
    for label in ("foreground", "background"):
        counts = (labelled.label == label).groupby(labelled.volume_id).sum()
        assert report[f"{label}_count"].to_dict() == counts.to_dict()
        recalls.append(report[f"{label}_hits"].sum() / report[f"{label}_count"].sum())
    assert np.mean(recalls) >= 0.85


def test_auc_meets_threshold_with_and_without_augmentation(spark, data_dir, labelled):
    catalogued = labelled[
        labelled.volume_id.isin(
            run_sql("FROM scan_volumes", data_dir)["volume_id"].to_pylist()
        )
    ]
    train_rows = (~catalogued.held_out).sum()
    test_rows = catalogued.held_out.sum()
    report = {
        name: metrics
        for name, *metrics in queries.augmentation_gain(spark, data_dir).collect()
    }
    assert {name: metrics[:2] for name, metrics in report.items()} == {
        "unturned": [train_rows, test_rows],
        "geometric": [8 * train_rows, test_rows],
        "compat": [8 * train_rows, test_rows],
    }
    assert min(report["unturned"][2], report["geometric"][2]) >= 0.9


def test_selects_frame_with_highest_auc(spark, data_dir, labelled):
    report = queries.frame_size_selection(spark, data_dir).collect()
    assert {row.frame: row.frame_cells for row in report} == {
        "1x1x1": 1,
        "3x3x1": 9,
        "3x3x3": 27,
        "5x5x3": 75,
    }
    split_sizes = (~labelled.held_out).sum(), labelled.held_out.sum()
    assert {(row.train_rows, row.test_rows) for row in report} == {split_sizes}
    (chosen,) = [row for row in report if row.chosen]
    assert chosen.auc == max(row.auc for row in report) >= 0.9


def test_untraced_volumes_are_segmented(spark, data_dir):
    untraced = run_sql(
        f"WITH {sql.unsigned_voxels} FROM image ANTI JOIN dist USING (volume_id)",
        data_dir,
    ).to_pandas()
    scored = to_pandas(queries.segment_untraced_volumes(spark, data_dir))
    assert have_same_rows(scored, untraced, [*KEY_COLUMNS, "brightness"])
    is_foreground = scored.predicted == "foreground"
    assert 0 < is_foreground.mean() < 0.5
    assert (
        scored.brightness[is_foreground].mean()
        > scored.brightness[~is_foreground].mean()
    )


def test_averaged_scores_are_accurate_on_held_out_volumes(spark, data_dir, labelled):
    scored = to_pandas(queries.orientation_averaged_scores(spark, data_dir))
    assert have_same_rows(scored, labelled[labelled.held_out], [*KEY_COLUMNS, "label"])
    assert scored.mean_score.between(scored.min_score, scored.max_score).all()
    assert auc(scored, "mean_score") >= 0.9


def test_averaged_scores_are_orientation_invariant(spark):
    model = jobs.train_classifier(voxels(spark, *make_bright_fibre_volume(0)), CUBE)
    mappings = [mapping for _, mapping in brute_force.build_position_mappings(6, 5)]
    oriented_rows = [
        row
        for volume_id, mapping in enumerate(mappings)
        for row in make_voxel_rows(
            volume_id,
            *(
                brute_force.turn(channel, mapping)
                for channel in make_bright_fibre_volume(1)
            ),
        )
    ]
    averaged_df = jobs.orientation_averaged_scores(
        model, table(spark, VOXEL_SCHEMA, oriented_rows)
    )
    scores = {row[:4]: row[4:] for row in rows(averaged_df)}
    for x, y, z in brute_force.labelled(*make_bright_fibre_volume(1)):
        assert (
            len(
                {
                    scores[volume_id, *mapping[x, y], z]
                    for volume_id, mapping in enumerate(mappings)
                }
            )
            == 1
        )


def test_distance_model_outperforms_mean_baseline(spark, data_dir, joined):
    centres = joined.assign(target=joined.distance.clip(upper=4))
    predictions = to_pandas(queries.predict_distance(spark, data_dir))
    assert have_same_rows(
        predictions, centres[centres.held_out], [*KEY_COLUMNS, "target"]
    )
    assert predictions.estimate.between(0, 4).all()
    baseline_mse = np.mean(
        (predictions.target - centres.target[~centres.held_out].mean()) ** 2
    )
    assert (
        np.mean((predictions.target - predictions.estimate) ** 2) <= 0.8 * baseline_mse
    )


def test_clustering_reduces_within_cluster_variance(spark, data_dir):
    vectors = to_pandas(
        neighbourhoods(DataFolder(spark, data_dir).voxels(), CUBE).where(
            "size(neighbours) = 27"
        )
    )
    clustered = to_pandas(queries.cluster_neighbourhoods(spark, data_dir))
    assert have_same_rows(clustered, vectors, [*KEY_COLUMNS, "label"])
    assert set(clustered.cluster_id) == set(range(8))

    def compute_sse(members):
        return np.stack(members).var(axis=0).sum() * len(members)

    within_cluster_sse = (
        clustered.merge(vectors, on=KEY_COLUMNS)
        .groupby("cluster_id")
        .neighbours.apply(compute_sse)
        .sum()
    )
    assert within_cluster_sse <= 0.6 * compute_sse(vectors.neighbours)


def test_distance_model_matches_ridge_regression(spark):
    rng = np.random.default_rng(0)
    targets = rng.integers(0, 5, 500)
    vectors = rng.integers(0, 100, (500, 3)) + 30 * targets[:, None]
    samples = table(
        spark,
        "target int, neighbours array<int>",
        zip(targets.tolist(), vectors.tolist()),
    ).repartition(7)
    model = models.fit_distance_model(samples, Frame(3, 1, 1))
    features = np.column_stack([vectors, np.sqrt(vectors), np.ones(500)])
    penalty = np.sqrt(500 * models.RIDGE_PENALTY) * np.eye(6, 7)
    expected = np.linalg.lstsq(
        np.vstack([features, penalty]), np.append(targets, np.zeros(6))
    )[0]
    np.testing.assert_allclose([*model.weights, model.intercept], expected, rtol=1e-6)


def test_single_pass_frame_comparison_matches_separate_runs(spark):
    rng = np.random.default_rng(0)
    train_df, test_df = (
        voxels(
            spark,
            make_random_cells(rng, (9, 8, 4)),
            make_random_cells(rng, (9, 8, 4), [0, 9]),
            volume_id,
        )
        for volume_id in (1, 2)
    )
    frames = [Frame(1, 3, 1), Frame(3, 1, 3)]
    report = dict(
        rows(
            evaluation.compare_frames(
                train_df.union(test_df), frames, col("volume_id") == 2
            ),
            "frame",
            "auc",
        )
    )
    for frame in frames:
        scored = models.score(
            jobs.train_classifier(train_df, frame),
            evaluation.build_padded_samples(test_df, frame),
        )
        assert report[str(frame)] == pytest.approx(
            auc(to_pandas(scored), "score"), abs=1e-3
        )


def test_reloaded_classifier_reproduces_scores(spark, output):
    test_df = voxels(spark, *make_bright_fibre_volume(1), volume_id=2)
    with_duplicates_df = (
        voxels(spark, *make_bright_fibre_volume(0)).union(test_df).union(test_df)
    )
    scored = jobs.train_and_test(
        with_duplicates_df, CUBE, col("volume_id") == 2, output
    )
    rescored = models.score(
        models.LinearModel.load(spark, output),
        evaluation.build_padded_samples(test_df, CUBE),
    )
    assert rows(scored) == rows(rescored, *scored.columns)
    assert scored.where("predicted != label").count() <= 0.05 * scored.count()


def test_cluster_centres_are_saved(spark, output):
    image = make_random_cells(np.random.default_rng(0), (8, 8, 4))
    clustered = jobs.cluster_neighbourhoods(voxels(spark, image), CUBE, 8, output)
    assert clustered.where("label IS NULL").count() == 6 * 6 * 2
    assert np.shape(KMeansModel.load(output).clusterCenters()) == (8, 27)


@pytest.mark.parametrize(
    "training_distance", [9, None], ids=["one class", "no samples"]
)
def test_handles_insufficient_training_data(spark, tmp_path, training_distance):
    image, dist = make_bright_fibre_volume(0, (3, 3, 1))
    train_df = voxels(
        spark,
        image,
        dict.fromkeys(dist if training_distance else (), training_distance),
    )
    combined_df = train_df.union(voxels(spark, image, dist, volume_id=2))
    held_out = col("volume_id") == 2

    scored = jobs.train_and_test(
        combined_df, CUBE, held_out, str(tmp_path / "classifier")
    )
    assert set(rows(scored, "score", "predicted")) == {(0.0, "background")}
    assert set(
        rows(jobs.predict_distance(combined_df, CUBE, held_out), "estimate")
    ) == {(4.0,)}
    frame_report = evaluation.compare_frames(
        combined_df, [CUBE, Frame(1, 1, 1)], held_out
    )
    assert rows(frame_report, "frame", "auc", "chosen") == [
        ("1x1x1", None, True),
        ("3x3x3", None, False),
    ]
    augmentation_report = evaluation.compare_augmentations(
        combined_df, catalogue(spark, {1: (3, 3), 2: (3, 3)}), CUBE, held_out
    )
    assert rows(augmentation_report, "auc") == [(None,)] * 3
    assert (
        jobs.cluster_neighbourhoods(
            combined_df, CUBE, 8, str(tmp_path / "centres")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("centre", "spread"), [(0, 3), (0, 1e-6), (500, 1), (-1e12, 1e3)]
)
def test_roc_auc_is_exact(spark, centre, spread):
    rng = np.random.default_rng(0)
    is_foreground = rng.random(3000) < 0.3
    scores = centre + spread * np.round(rng.normal(is_foreground, 1), 2)
    labels = np.where(is_foreground, "foreground", "background").tolist()
    scored = table(
        spark, "label string, score double", list(zip(labels, scores.tolist()))
    )
    expected = brute_force.area_under_roc(scores, is_foreground)
    actual = rows(evaluation.compute_roc_aucs(scored, [col("score"), -col("score")]))
    np.testing.assert_allclose(
        actual, [(0, 3000, expected), (1, 3000, 1 - expected)], rtol=0, atol=1e-12
    )


def test_kmeans_fits_all_vectors_with_bounded_partition_size(
    spark, output, monkeypatch
):
    fit, partition_sizes = KMeans.fit, []

    def record_partition_sizes(estimator, points):
        partition_sizes.extend(
            size for _, size in points.groupBy(spark_partition_id()).count().collect()
        )
        return fit(estimator, points)

    monkeypatch.setattr(KMeans, "fit", record_partition_sizes)
    monkeypatch.setattr(jobs, "_CELLS_PER_TASK", 27 * 24)
    jobs.cluster_neighbourhoods(
        voxels(spark, make_random_cells(np.random.default_rng(0), (8, 8, 6))),
        CUBE,
        8,
        output,
    )
    assert sum(partition_sizes) == 6 * 6 * 4 and max(partition_sizes) <= 2 * 24


def test_compare_frames_limits_tiles_per_arrow_batch(spark, monkeypatch):
    map_rows = tiles.map_rows

    def check_batch_size(batches):
        for batch in batches:
            if len(batch) > 1:
                raise MemoryError("more tiles than fit into a batch")
            yield batch

    def map_rows_with_size_check(tiles_df, *args):
        return map_rows(
            tiles_df.coalesce(1).mapInArrow(check_batch_size, tiles_df.schema), *args
        )

    monkeypatch.setattr(session, "_BATCH_BYTES", 100)
    monkeypatch.setattr(tiles, "map_rows", map_rows_with_size_check)
    scans_df = table(
        spark,
        VOXEL_SCHEMA,
        [
            row
            for n in range(4)
            for row in make_voxel_rows(n, *make_bright_fibre_volume(n, (6, 6, 3)))
        ],
    )
    assert (
        evaluation.compare_frames(scans_df, [CUBE], col("volume_id") < 2)
        .first()
        .test_rows
        > 0
    )
