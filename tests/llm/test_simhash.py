"""Tests for SimHash fingerprints, edges and near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest

from tests.builders import table
from tests.compare import sort_rows, rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_random_text,
    read_texts,
)
from voxelmill.llm import queries, simhash
from voxelmill.llm.components import find_connected_components


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def test_groups_match_reference_on_sample_corpus(spark, small_data_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_texts(small_data_dir).items()
    }
    roots = brute_force.hamming_components(fingerprints, radius=2)
    assert len(set(roots.values())) < len(roots)
    expected = sorted(
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    )
    assert rows(queries.near_duplicate_groups(spark, small_data_dir)) == expected


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 512), (2, 1), (3, 4), (0, 8)])
def test_tile_pair_pruning_preserves_connected_components(spark, radius, tile_size):
    rng, visited = random.Random(radius), set()
    for bits in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))):
        for _ in range(20):
            visited.add(bits)
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
            )
    fingerprints = dict(zip(rng.sample(range(10_000), len(visited)), sorted(visited)))
    nodes = table(
        spark,
        "node bigint, fingerprint bigint",
        [(node, to_signed_int64(bits)) for node, bits in fingerprints.items()],
    )
    edges = simhash.find_hamming_edges(nodes, radius, tile_size).collect()
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, radius)


def test_dense_cluster_produces_few_edges_per_fingerprint(spark):
    cluster = [0x5555_5555 << 16 | low_bits for low_bits in range(1024)]
    edges = simhash.find_hamming_edges(
        table(spark, "node bigint, fingerprint bigint", list(enumerate(cluster))),
        2,
        512,
    )
    assert len(cluster) - 1 <= edges.count() < 10 * len(cluster)


def test_finds_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(1000), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (5000, node) for node in range(2000, 2300)
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    components = find_connected_components(
        table(spark, "high bigint, low bigint", edges * 2)
    )
    assert rows(components) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_edge_case_documents(spark):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in make_edge_case_pairs()
    }
    roots = brute_force.hamming_components(
        {doc_id: fingerprints[doc_id] for doc_id in EDGE_CASE_TEXTS}, radius=2
    )
    assert roots[0] == roots[-1] == -(2**63)
    expected = sort_rows(
        (doc_id, to_signed_int64(fingerprints[doc_id]), roots.get(doc_id))
        for doc_id, _ in make_edge_case_pairs()
    )
    assert (
        rows(simhash.near_duplicate_groups(make_edge_case_documents(spark))) == expected
    )

    deduplicated_docs = simhash.drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_docs.columns == make_edge_case_documents(spark).columns
    assert rows(deduplicated_docs) == sort_rows(
        {
            row
            for row in rows(make_edge_case_documents(spark))
            if roots.get(row[0]) == row[0]
        }
    )


def test_deduplicates_large_group_to_one_document(spark):
    text = make_random_text(1, 2000)
    texts = dict.fromkeys(range(10, 400), text) | {
        5: text + " end",
        7: text.replace("k", "K"),
        500: make_random_text(2, 2000),
    }
    assert rows(simhash.drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        (5,),
        (500,),
    ]
