"""Near-duplicate detection with 64-bit SimHash fingerprints and an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and the same holds
for each segment of the 64 bits. Distinct fingerprints are therefore bucketed into tiles by per-segment popcount.
Tile pairs whose total popcount difference exceeds the radius are pruned; all other pairs are compared exhaustively
with XOR and popcount. Larger corpora use more segments, which prunes more pairs without changing the matches
found.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from voxelmill.llm.components import find_local_components, find_connected_components
from voxelmill.llm.tables import skew_aware_join, store
from voxelmill.llm.texts import (
    map_rows,
    document_id,
    python_values,
    slice_batches,
    row_struct,
    document_text,
)
from voxelmill.session import cleanup_intermediate_tables, task_count

_BITS = 64
_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_MEMBER_COLUMNS = ("fingerprint", "node")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's `doc_id` and SimHash `fingerprint` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after lowercasing A-Z.
    A text shorter than one shingle counts as a single shingle. Null texts and texts without words have fingerprint zero.
    """
    fingerprint_fn = partial(_compute_fingerprint, shingle_words=shingle_words)
    return map_rows(
        docs,
        [document_id()],
        [document_text().cast("binary")],
        fingerprint_fn,
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Cluster documents into connected components, with an edge wherever the Hamming distance is at most `radius`.

    Returns `doc_id`, `fingerprint` and `component_id` (the component's minimum id), one row per input row, so empty
    input gives empty output. Rows with the same id count as one document. A row with a null id adds no edges: it gets
    the component of a document with the same fingerprint, or null if there is none. Null and empty texts have
    fingerprint zero, long texts are not truncated, and tied bits are 0. Other columns are ignored regardless of name.
    """
    fingerprints_df = store(fingerprints(docs, shingle_words), "fingerprints")
    with cleanup_intermediate_tables(docs.sparkSession):
        components = store(
            _fingerprint_components(fingerprints_df, radius, tile_size), "components"
        )
    return skew_aware_join(fingerprints_df, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each component, breaking ties by smallest text. Null-id rows are all kept."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    canonical_ids = (
        groups.where(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    docs_with_id = docs.where(col("doc_id").isNotNull()).select(
        document_id(), row_struct()
    )
    deduplicated = (
        docs_with_id.withColumn("place", row_number)
        .where(col("place") == 1)
        .join(canonical_ids, "doc_id", "left_semi")
    )
    return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))


def find_hamming_edges(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return `high, low` edges with the same connectivity as the graph of all pairs within Hamming distance `radius`.

    `nodes` has one `node` per distinct `fingerprint`. A dense cluster yields one edge per node rather than per pair.
    """
    widths = _segment_widths(nodes.count(), tile_size)
    # Cell ids are mixed-radix numbers with one digit per segment, with headroom to offset a popcount by up to the radius.
    strides = [
        math.prod(width + 1 + radius for width in widths[:i])
        for i in range(len(widths))
    ]
    tiles = store(_build_salted_tiles(nodes, widths, strides, tile_size), "tiles")
    other_tiles = tiles.toDF("other_cell", "other_part", "other_members")

    # Generate candidate pairs from the tile keys alone, then partition by tile so that no task gets a whole cell.
    cell_offset = explode(
        lit(
            sorted(
                offset
                for offset in _neighbour_cell_offsets(strides, radius)
                if offset >= 0
            )
        )
    ).alias("step")
    is_neighbour = col("cell") + col("step") == col("other_cell")
    is_canonical_pair = (col("step") > 0) | (col("part") <= col("other_part"))
    candidate_pairs = tiles.select("cell", "part", cell_offset).join(
        other_tiles.drop("other_members"), is_neighbour & is_canonical_pair
    )
    repartitioned = other_tiles.repartition(
        task_count(nodes.sparkSession), "other_cell", "other_part"
    )
    pairs_with_members = candidate_pairs.join(tiles, ["cell", "part"]).join(
        repartitioned.hint("merge"), ["other_cell", "other_part"]
    )
    member_arrays = pairs_with_members.select(
        *(
            col(side)[field].alias(f"{side}_{field}")
            for side in ("members", "other_members")
            for field in _MEMBER_COLUMNS
        )
    )
    return member_arrays.mapInArrow(
        partial(_compare_tiles, radius=radius), "high long, low long"
    )


def _fingerprint_components(
    fingerprints_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `occurrences` and `component_id`."""
    nodes = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("occurrences")
    )
    nodes = store(nodes, "distinct-fingerprints")
    roots = find_connected_components(
        find_hamming_edges(nodes.where(col("node").isNotNull()), radius, tile_size)
    )
    return nodes.join(roots, col("node") == col("high"), "left").select(
        "fingerprint", "occurrences", coalesce("low", "node").alias("component_id")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)


def _segment_widths(num_fingerprints: int, tile_size: int) -> list[int]:
    """Return the bit widths of the fewest segments that keep a random fingerprint's expected cell size near one tile."""
    for num_segments in range(1, 17):
        widths = [
            end - start
            for start, end in pairwise(
                _BITS * i // num_segments for i in range(num_segments + 1)
            )
        ]
        if (
            num_fingerprints
            * math.prod(math.comb(2 * width, width) / 4**width for width in widths)
            <= tile_size
        ):
            break
    return widths


def _neighbour_cell_offsets(strides: list[int], radius: int) -> set[int]:
    """Return the id offsets between cells whose segment popcounts differ by at most `radius` in total."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    return offsets


def _build_salted_tiles(
    nodes: DataFrame, widths: list[int], strides: list[int], tile_size: int
) -> DataFrame:
    """Bucket nodes by segment popcounts (`cell`) and salt each bucket (`part`) into tiles of about `tile_size` `members`."""
    cell = lit(0).cast("long")
    for index, (width, stride) in enumerate(zip(widths, strides)):
        segment = shiftrightunsigned(
            shiftleft("fingerprint", sum(widths[:index])), _BITS - width
        )
        cell += bit_count(segment).cast("long") * stride
    bucketed = nodes.select(*_MEMBER_COLUMNS, cell.alias("cell"))
    cell_sizes = store(
        bucketed.groupBy("cell").agg(count("*").alias("occurrences")), "cell-sizes"
    )
    salt = pmod(xxhash64("fingerprint"), ceil(col("occurrences") / tile_size)).alias(
        "part"
    )
    members = collect_list(struct(*_MEMBER_COLUMNS)).alias("members")
    return (
        skew_aware_join(bucketed, cell_sizes, "cell").groupBy("cell", salt).agg(members)
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        edges = []
        for left_bits, left_nodes, right_bits, right_nodes in zip(
            *map(python_values, batch.columns)
        ):
            distances = np.bitwise_count(
                left_bits.view(np.uint64)[:, None] ^ right_bits.view(np.uint64)
            )
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right_bits)
            )
            edges.append(
                np.stack([left_nodes[left_indices], right_nodes[right_indices]])
            )
        yield pa.record_batch(
            list(find_local_components(*np.hstack(edges))), names=["high", "low"]
        )
