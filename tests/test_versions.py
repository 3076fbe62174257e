"""Tests for the versioned training set on an object store that does not support renames."""

import numpy as np
import pytest

from tests import brute_force
from tests.builders import catalogue, make_plane_row, table
from tests.compare import rows
from tests.failures import get_file_mtimes, stopped_at
from voxelmill import Frame
from voxelmill.plans.versions import VersionedTrainingSet

SHAPE, SIZE = (3, 2), (3, 3, 5)


def rebuilt(deliveries):
    channels = {"image": {}, "dist": {}}
    for _, channel, z, _, pixels, _, _ in sorted(
        deliveries, key=lambda delivery: delivery[3]
    ):
        channels[channel] |= {
            (index % 3, index // 3, z): value % 256
            for index, value in enumerate(pixels)
        }
    return [
        (1, *sample)
        for sample in brute_force.compute_oriented_samples(
            *channels.values(), SHAPE, SIZE
        )
    ]


@pytest.fixture
def commit(spark, object_store):
    """Provide a function that commits a version and returns the store, using a fresh instance to simulate a new process."""

    def commit_version(version, deliveries):
        store = VersionedTrainingSet(spark, object_store, Frame(*SIZE))
        store.commit(
            version,
            table(spark, "scan_planes", deliveries),
            catalogue(spark, {1: SHAPE}),
        )
        return store

    return commit_version


def test_every_version_matches_full_rebuild(commit, object_store):
    rng = np.random.default_rng(0)
    deliveries = [
        make_plane_row(1, channel, z, rng.integers(-1, 6, 6).tolist(), revision)
        for channel in ("image", "dist")
        for z in range(20)
        for revision in (1, 2)
    ]
    deliveries = [deliveries[index] for index in rng.permutation(len(deliveries))]

    store = commit(1, deliveries[:50])
    with stopped_at("samples"):
        commit(2, deliveries[50:70])
    assert store.versions() == [1]
    with pytest.raises(LookupError):
        store.read(2)
    initial_mtimes = get_file_mtimes(object_store)
    commit(2, deliveries[50:70])
    with stopped_at("samples"):
        commit(3, deliveries[70:77])
    commit(4, deliveries[77:])

    assert store.versions() == [1, 2, 4]
    for version, delivery_count in {1: 50, 2: 70, 4: 80}.items():
        assert rows(store.read(version)) == rebuilt(deliveries[:delivery_count])
    final_mtimes = get_file_mtimes(object_store)
    assert initial_mtimes.items() < final_mtimes.items()
    commit(2, deliveries)
    assert get_file_mtimes(object_store) == final_mtimes


def test_version_stores_only_changes_and_can_delete_samples(commit):
    initial = [
        make_plane_row(1, channel, z, [z % 2] * 6)
        for channel in ("image", "dist")
        for z in range(30)
    ]
    updates = [
        make_plane_row(1, "image", 10, [7] * 6, revision=2),
        make_plane_row(1, "dist", 25, [2] * 6, revision=2),
    ]
    commit(1, initial)
    store = commit(2, [*updates, make_plane_row(1, "dist", 3, [0], revision=2)])

    assert rows(store.samples.rows_of(2).select("z").distinct()) == [
        (z,) for z in range(8, 13)
    ]
    assert rows(store.read(2)) == rebuilt(initial + updates)
    assert rows(store.planes.quarantine.history(), "reason", "load") == [
        ("wrong_pixel_count", 2)
    ]
