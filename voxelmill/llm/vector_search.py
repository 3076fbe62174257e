"""Exact top-k search by inner product over integer vectors, with vector-approximation files (Weber et al., 1998).

The index is a table of blocks in which every vector component is quantized to a five-bit grid cell. The exact
vectors are stored separately, in one flat file per block. A query first scans the cells to get lower and upper bounds
on every score, then reads exact vectors in descending order of upper bound until no unread vector can reach its k-th
score. Each query batch searches a group of index blocks (a lane) in sequence and keeps a running top k, so later
blocks need fewer exact reads. The results of all groups are then merged.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voxelmill.llm.texts import python_values
from voxelmill.llm.vectors import (
    HIT_FIELDS,
    BlockGroup,
    merge_top_k,
    exact_scores,
    top_k_hits,
    hits_to_record_batch,
    build_index_blocks,
    to_matrix,
    to_compact_bytes,
    empty_hits,
    scan_index,
    select_valid_vectors,
)
from voxelmill.session import fresh_folder
from voxelmill.task_files import TaskFolder

_INDEX_SCHEMA = "block long, ids array<long>, cells binary, lows array<double>, highs array<double>, vector_file string"
_CELL_BITS = 5
_CELLS = 1 << _CELL_BITS
_MAX_BLOCKS_PER_GROUP = 64
_BOUNDS_PER_BATCH = 1 << 21


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build the approximation index of `vec_id, vector` rows in the shared folder, in blocks of about `block_rows`.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the smallest vector.
    Shorter and empty vectors are treated as zero-padded. Other columns are ignored, regardless of their names. An
    empty table produces an empty index.
    """
    spark = vectors.sparkSession
    build_fn = partial(
        _build_index_block,
        folder=TaskFolder.at(spark, fresh_folder(spark, "scratch/exact-vectors")),
    )
    return build_index_blocks(
        select_valid_vectors(vectors),
        math.ceil(vectors.count() / block_rows),
        build_fn,
        _INDEX_SCHEMA,
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int = 4096
) -> DataFrame:
    """Return up to `k` highest inner products per query, as `query_id`, `rank`, `vec_id` and `score`.

    `queries` has the same columns as the indexed rows and is cleaned the same way. Each task processes `batch_size`
    queries at a time. A query never matches its own id, and ties go to the smaller id. Ranking uses exact scores, but
    reported scores are clamped to the int64 range. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = select_valid_vectors(queries)
    schema = f"query_id long, {HIT_FIELDS}"
    hits = scan_index(
        index.drop("block"),
        valid_queries,
        partial(_search_block_group, k=k),
        schema,
        _MAX_BLOCKS_PER_GROUP,
        batch_size,
    )
    return top_k_hits(hits, k, "query_id").select("query_id", "rank", "vec_id", "score")


def _build_index_block(block: pa.Table, folder: TaskFolder) -> dict:
    """Bin each dimension into equal-frequency cells, record each cell's min and max, and write the exact vectors."""
    vectors = to_matrix(block["vector"].to_numpy())
    block_id = block["block"][0].as_py()
    cells = np.empty(vectors.shape, np.uint8)
    lows, highs = np.empty((2, vectors.shape[1], _CELLS))
    for dimension, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        bin_edges = sorted_values[np.arange(_CELLS) * len(sorted_values) // _CELLS]
        cells[:, dimension] = np.searchsorted(bin_edges, values, side="right") - 1
        lows[dimension] = bin_edges
        highs[dimension] = sorted_values[
            np.append(np.searchsorted(sorted_values, bin_edges[1:]), len(sorted_values))
            - 1
        ]
    with folder.create_whole(f"{block_id}.bin") as file:
        file.write(to_compact_bytes(vectors))
    return {
        "block": block_id,
        "ids": block["vec_id"].to_numpy(),
        "cells": b"".join(
            np.packbits(cells >> bit & 1).tobytes() for bit in range(_CELL_BITS)
        ),
        "lows": lows.ravel(),
        "highs": highs.ravel(),
        "vector_file": f"{folder.uri}/{block_id}.bin",
    }


class VectorFile:
    """Lazy reader for one block's exact vectors. Each vector is read by byte range on first access and cached."""

    def __init__(self, uri: str, rows: int, width: int):
        folder, _, name = uri.rpartition("/")
        self.bytes_read = 0
        self._file = TaskFolder(folder).open(name)
        self._row_bytes = self._file.size() // rows
        self._vectors = np.empty((rows, width), f"<i{self._row_bytes // width}")
        self._unread = np.ones(rows, bool)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        if len(unread_rows := rows[self._unread[rows]]):
            data = b"".join(
                self._file.read_at(self._row_bytes, row * self._row_bytes)
                for row in unread_rows.tolist()
            )
            self._vectors[unread_rows] = np.frombuffer(
                data, self._vectors.dtype
            ).reshape(len(unread_rows), -1)
            self._unread[unread_rows] = False
            self.bytes_read += len(data)
        return self._vectors[rows]


class IndexBlock:
    """One index row, decoded for searching. `reads` counts the exact vectors requested by searches."""

    def __init__(
        self,
        ids: np.ndarray,
        cells: bytes,
        lows: np.ndarray,
        highs: np.ndarray,
        vector_file: str,
    ):
        self.reads, self.width = 0, len(lows) // _CELLS
        self.vectors = VectorFile(vector_file, len(ids), self.width)
        self._ids = ids
        bit_planes = np.frombuffer(cells, np.uint8).reshape(_CELL_BITS, -1)
        codes = sum(
            np.unpackbits(bits, count=len(ids) * self.width) << bit
            for bit, bits in enumerate(bit_planes)
        )
        cell_idx = codes.reshape(len(ids), -1) + _CELLS * np.arange(self.width)
        self._largest = max(np.abs(lows).max(), np.abs(highs).max())
        # Widen the cells by more than the worst-case floating-point summation error so the bounds always hold.
        tolerance = (
            4
            * (self.width + 2)
            * np.finfo(float).eps
            * np.maximum(np.abs(lows), np.abs(highs))
        )
        self._centres = ((highs + lows) / 2)[cell_idx].T
        self._radii = ((highs - lows) / 2 + tolerance)[cell_idx].T

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        prior_hits: Sequence[np.ndarray] = (),
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` across this block and its `prior_hits`, as a two-row array of ids and scores."""
        prior_hits = prior_hits or [empty_hits()] * len(queries)
        for query_id, query, hits, (midpoint, margin) in zip(
            query_ids, queries, prior_hits, self._bounds(queries)
        ):
            if hits.shape[1] == k:
                threshold = float(hits[1, -1])
            else:
                # Use k + 1 lower bounds, because one of them may belong to the query itself.
                num_bounds = min(k + 1, len(midpoint))
                threshold = np.partition(midpoint - margin, -num_bounds)[-num_bounds]
            upper_bounds = midpoint + margin
            candidates = np.flatnonzero(
                (upper_bounds >= threshold) & (self._ids != query_id)
            )
            yield self._refine(
                query,
                hits,
                candidates[np.argsort(-upper_bounds[candidates])],
                upper_bounds,
                k,
            )

    def _bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the midpoint and half-width of every vector's score interval."""
        batch_size = max(1, _BOUNDS_PER_BATCH // len(self._ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            yield from zip(batch @ self._centres, np.abs(batch) @ self._radii)

    def _refine(
        self,
        query: np.ndarray,
        hits: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        batch_size = k
        while len(candidates) and (
            hits.shape[1] < k or upper_bounds[candidates[0]] >= float(hits[1, -1])
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            self.reads += len(batch)
            scores = exact_scores(self.vectors[batch], query, self._largest)
            hits = merge_top_k(hits, self._ids[batch], scores, k)
        return hits


def _search_block_group(
    lane: BlockGroup, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    vectors = python_values(queries["vector"])
    hits = []
    for row in lane:
        block = IndexBlock(*row)
        hits = list(block.best(query_ids, to_matrix(vectors, block.width), k, hits))
    return hits_to_record_batch(hits, query_id=query_ids)
