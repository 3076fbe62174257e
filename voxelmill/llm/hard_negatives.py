"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Candidates are partitioned into blocks by id, so frequent labels or vectors do not cause task skew, and each block is
indexed with a cover tree. The index is searched twice: first for each anchor's positives, then for the top negatives
in a score window below each positive. Both passes are exact.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from voxelmill.llm.cover_tree import NODE_DTYPE, CoverTree, build_tree
from voxelmill.llm.score_windows import ScoreWindows
from voxelmill.llm.texts import python_values
from voxelmill.llm.vectors import (
    HIT_FIELDS,
    BlockGroup,
    decode_score,
    top_k_hits,
    hits_to_record_batch,
    build_index_blocks,
    to_matrix,
    to_compact_bytes,
    scan_index,
    select_valid_vectors,
)

_INDEX_SCHEMA = (
    "ids array<long>, labels array<long>, width long, vectors binary, nodes binary"
)
_BLOCKS_PER_SHARD = 32


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of `positives` per anchor and of `negatives` per positive.

    A negative must score between `least_percent` and `most_percent` of its positive's score. Candidates below that
    range are too easy, and those above it are likely to be mislabelled positives.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1:
            raise ValueError("At least one positive and one negative must be asked for")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


def build_index(candidates: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Index integer `vec_id, label, vector` rows, building one cover tree per block of about `block_rows` rows.

    Rows with a null id, label, vector or vector element are dropped. Rows are deduplicated by id, keeping the one with
    the smallest vector and label. Shorter and empty vectors are treated as zero-padded. Extra columns are ignored
    regardless of name. Empty input returns an empty index.
    """
    num_blocks = math.ceil(candidates.count() / block_rows)
    return build_index_blocks(
        select_valid_vectors(candidates, "label"),
        num_blocks,
        _index_block,
        _INDEX_SCHEMA,
    )


def mine_hard_negatives(
    index: DataFrame,
    anchors: DataFrame,
    mining: MiningConfig = MiningConfig(),
    block_rows: int = 4096,
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `anchors` has the same columns as the indexed rows and is cleaned the same way. Each task processes `block_rows`
    anchors at a time. An anchor's positives are the top-scoring other rows with the same label. Rows are ranked by
    descending inner product, with ties broken by the smaller id. A positive with no negative in its window produces
    no rows, which is always the case if it scores below 0. The result is empty if either input is empty. Selection
    uses exact scores, but reported scores are clamped to the 64-bit range.
    """

    def search_index(
        queries: DataFrame, search_fn: Callable, key_fields: str
    ) -> DataFrame:
        schema = f"{key_fields}, {HIT_FIELDS}"
        return scan_index(
            index,
            queries,
            partial(search_fn, mining=mining),
            schema,
            _BLOCKS_PER_SHARD,
            block_rows,
        )

    anchors = select_valid_vectors(anchors, "label").withColumnRenamed(
        "vec_id", "anchor_id"
    )
    positives = top_k_hits(
        search_index(anchors, _find_positives, "anchor_id long"),
        mining.positives,
        "anchor_id",
    )
    positives_by_anchor = positives.groupBy("anchor_id").agg(
        collect_list(struct("vec_id", "score", "overflow")).alias("hits")
    )
    negative_hits = search_index(
        anchors.join(positives_by_anchor, "anchor_id"),
        _find_negatives,
        "anchor_id long, positive_id long, target long",
    )
    return top_k_hits(
        negative_hits, mining.negatives, "anchor_id", "positive_id"
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        col("target").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _index_block(block: pa.Table) -> dict:
    vectors = to_matrix(block["vector"].to_numpy())
    order, nodes = build_tree(vectors)
    return {
        "ids": block["vec_id"].to_numpy()[order],
        "labels": block["label"].to_numpy()[order],
        "width": vectors.shape[1],
        "vectors": to_compact_bytes(vectors[order]),
        "nodes": nodes.tobytes(),
    }


def _search_shard(
    lane: BlockGroup, anchors: pa.RecordBatch, windows: ScoreWindows, same_label: bool
) -> list[np.ndarray]:
    """Search every tree in the shard and return the hits for each window. Hits from one tree help prune the next."""
    anchor_ids = anchors["anchor_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()

    def is_eligible(
        ids: np.ndarray,
        labels: np.ndarray,
        anchor_indices: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        return ((anchor_labels[anchor_indices, None] == labels[rows]) == same_label) & (
            anchor_ids[anchor_indices, None] != ids[rows]
        )

    for ids, labels, width, vector_bytes, nodes in lane:
        vectors = np.frombuffer(
            vector_bytes, f"<i{len(vector_bytes) // (len(ids) * width)}"
        ).reshape(len(ids), width)
        tree = CoverTree(ids, vectors, np.frombuffer(nodes, NODE_DTYPE))
        tree.search(
            to_matrix(python_values(anchors["vector"]), width),
            windows,
            partial(is_eligible, ids, labels),
        )
    return windows.hits()


def _find_positives(
    lane: BlockGroup, anchors: pa.RecordBatch, mining: MiningConfig
) -> pa.RecordBatch:
    unbounded_windows = ScoreWindows(
        np.arange(len(anchors)),
        [(-math.inf, math.inf)] * len(anchors),
        mining.positives,
    )
    hits = _search_shard(lane, anchors, unbounded_windows, same_label=True)
    return hits_to_record_batch(hits, anchor_id=anchors["anchor_id"].to_numpy())


def _find_negatives(
    lane: BlockGroup, anchors: pa.RecordBatch, mining: MiningConfig
) -> pa.RecordBatch:
    score_bounds, pairs = [], []
    for anchor_index, positives in enumerate(anchors["hits"].to_pylist()):
        for positive in positives:
            low, high = mining.window(
                decode_score(positive["score"], positive["overflow"])
            )
            if low <= high:
                score_bounds.append((low, high))
                pairs.append((anchor_index, positive["vec_id"], positive["score"]))
    anchor_indices, positive_ids, positive_scores = (
        np.array(pairs, np.int64).reshape(-1, 3).T
    )
    hits = _search_shard(
        lane,
        anchors,
        ScoreWindows(anchor_indices, score_bounds, mining.negatives),
        same_label=False,
    )
    return hits_to_record_batch(
        hits,
        anchor_id=anchors["anchor_id"].to_numpy()[anchor_indices],
        positive_id=positive_ids,
        target=positive_scores,
    )
