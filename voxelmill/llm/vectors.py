"""Shared helpers for the vector operators: blocks of integer vectors, exact scoring and shuffle-free index scans."""

import itertools
import math
import posixpath
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from voxelmill.llm.tables import store
from voxelmill.llm.texts import python_values, slice_batches
from voxelmill.session import task_count
from voxelmill.task_files import TaskFolder

# `score` is clamped to the int64 range. At either limit, `overflow` holds the exact score as order-preserving bytes.
HIT_FIELDS = "vec_id long, score long, overflow binary"

_INT64_LIMITS = np.iinfo(np.int64)
_OVERFLOW_BYTES = 24
_OVERFLOW_BIAS = 1 << (8 * _OVERFLOW_BYTES - 1)

BlockGroup = Sequence[tuple]


def quantize_vector(vector: Column, scale: float) -> Column:
    """Map each component to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def select_valid_vectors(df: DataFrame, *int_cols: str) -> DataFrame:
    """Select `vec_id`, `vector` and `int_cols`, drop rows with nulls, and keep the smallest row per id."""
    typed = df.select(
        col("vector").cast("array<long>"),
        *(col(c).cast("long") for c in ("vec_id", *int_cols)),
    )
    non_null = typed.dropna().where(forall("vector", lambda x: x.isNotNull()))
    return (
        non_null.groupBy("vec_id")
        .agg(F.min(struct("vector", *int_cols)).alias("row"))
        .select("vec_id", "row.*")
    )


def build_index_blocks(
    vectors: DataFrame,
    num_blocks: int,
    build_fn: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Hash-partition vectors by id into `num_blocks` blocks, and store the row that `build_fn` returns for each."""

    def build_block_row(block: pa.Table) -> pa.Table:
        return pa.table(
            {name: [value] for name, value in build_fn(block.sort_by("vec_id")).items()}
        )

    num_blocks = max(1, num_blocks)
    bucketed = vectors.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    groups = bucketed.repartitionById(
        min(num_blocks, task_count(vectors.sparkSession)), "block"
    ).groupBy("block")
    return store(groups.applyInArrow(build_block_row, schema), "vector-index")


def scan_index(
    index: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[BlockGroup, pa.RecordBatch], pa.RecordBatch],
    schema: str,
    blocks_per_group: int,
    query_batch_size: int,
) -> DataFrame:
    """Apply `search_fn` to every group of `blocks_per_group` index rows and every batch of `query_batch_size` queries.

    The index is read once and never shuffled or replicated. The queries are written to storage, and each task streams
    them against its own block groups, so its memory use is bounded regardless of the number of queries.
    """
    files = sorted(store(queries.hint("rebalance"), "queries").inputFiles())
    locations = [
        (TaskFolder(posixpath.dirname(file)), posixpath.basename(file))
        for file in files
    ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            row
            for batch in slice_batches(batches)
            for row in zip(*map(python_values, batch.columns))
        )
        for block_group in itertools.batched(blocks, blocks_per_group):
            for folder, name in locations:
                with folder.open(name) as file:
                    for query_batch in pq.ParquetFile(file).iter_batches(
                        query_batch_size, use_threads=False
                    ):
                        yield search_fn(block_group, query_batch)

    return index.mapInArrow(scan_partition, schema)


def top_k_hits(hits: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Return the top `k` hits per group by exact score, with a 1-based `rank`. Ties go to the smaller id."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(
            desc("score"), desc("overflow"), "vec_id"
        )
    )
    return hits.withColumn("rank", rank).where(col("rank") <= k)


def to_matrix(vectors: Sequence[np.ndarray], width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `width`, which defaults to the longest vector's length."""
    width = width or max(1, *map(len, vectors))
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:width]
    return matrix


def to_compact_bytes(vectors: np.ndarray) -> bytes:
    """Encode a matrix using the narrowest little-endian integer type that fits its values."""
    return vectors.astype(
        f"<i{np.min_scalar_type(min(vectors.min(), ~vectors.max())).itemsize}"
    ).tobytes()


def exact_scores(
    vectors: np.ndarray, query: np.ndarray, max_abs_value: float
) -> np.ndarray:
    """Compute inner products, using Python integers if components up to `max_abs_value` could overflow int64."""
    if max_abs_value * np.abs(query.astype(float)).sum() < _INT64_LIMITS.max / 2:
        return vectors @ query
    return vectors.astype(object) @ query.astype(object)


def empty_hits() -> np.ndarray:
    """Return an empty hits array. Hits have two rows, ids and exact scores, ordered by descending score."""
    return np.zeros((2, 0), np.int64)


def merge_top_k(
    hits: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Merge new `ids` and `scores` with `hits` and return the top `k`."""
    ids, scores = merged = np.hstack([hits, np.vstack([ids, scores])])
    if len(scores) > 8 * k:
        ids, scores = merged = merged[:, scores >= np.partition(scores, -k)[-k]]
    return merged[:, np.lexsort((ids, ~scores))[:k]]


def hits_to_record_batch(
    hits: Sequence[np.ndarray], **key_columns: np.ndarray
) -> pa.RecordBatch:
    """Flatten `hits` to one row per hit, with `key_columns` (one value per hits array) followed by `HIT_FIELDS`."""
    counts = [group_hits.shape[1] for group_hits in hits]
    ids, raw_scores = np.hstack([empty_hits(), *hits])
    scores = np.clip(raw_scores, _INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)
    overflow = np.full(len(scores), b"", object)
    for row in np.flatnonzero(
        (scores == _INT64_LIMITS.min) | (scores == _INT64_LIMITS.max)
    ):
        overflow[row] = (int(raw_scores[row]) + _OVERFLOW_BIAS).to_bytes(
            _OVERFLOW_BYTES
        )
    columns = {
        "vec_id": ids.astype(np.int64),
        "score": scores,
        "overflow": pa.array(overflow, pa.binary()),
    }
    return pa.record_batch(
        {name: np.repeat(values, counts) for name, values in key_columns.items()}
        | columns
    )


def decode_score(score: int, overflow: bytes) -> int:
    """Return the exact score of a row produced by `hits_to_record_batch`."""
    return int.from_bytes(overflow) - _OVERFLOW_BIAS if overflow else score


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end) into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
