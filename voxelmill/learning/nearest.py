"""Approximate nearest neighbour search from foreground samples to background samples.

Background vectors are partitioned into a hierarchical index with about a thousand similar vectors per leaf cell
and a depth that depends on the data size. Each foreground vector probes the cells with the nearest centroids.
The probe count is tuned on a random audit sample: it increases until the results are close enough to an exact
search of all background vectors. The full foreground set is then searched once.

Point tables in this module have the columns `cell`, `id` and `vector`.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from voxelmill.functions.batches import chunks, group_indices_by_value
from voxelmill.functions.labels import BACKGROUND, FOREGROUND
from voxelmill.operators.catalogue import broadcast_if_small
from voxelmill.schema import VOXEL_KEY
from voxelmill.session import materialize, task_count

_BLOCK_SIZE = 8192
_QUERIES_PER_BATCH = 256
_SAMPLES_PER_CENTRE = 16
_AUDIT_SIZE = 500
# Centroids are broadcast if they contain at most this many values (32 MB).
_SHARED_VALUES = 1 << 23
_CHUNK_BYTES = 4 << 20
_PAIRS_PER_STEP = 1 << 19
_POINTS_PER_TASK = 1 << 20


def find_nearest_background(
    samples: DataFrame,
    tolerance: float = 1.5,
    audited_share: float = 0.95,
    *,
    cell_size: int = 1024,
    max_fanout: int = 4096,
) -> DataFrame:
    """Return each foreground sample's approximate nearest background sample and their exact squared distance.

    For at least `audited_share` of the audit samples, the squared distance is within `tolerance` times the true
    minimum. All vectors must have the same length.
    """
    vectors = materialize(samples.select(*VOXEL_KEY, "label", "neighbours"), "vectors")
    vectors = vectors.withColumn("neighbours", _downcast_neighbours(vectors))

    def to_points(df: DataFrame) -> DataFrame:
        return df.select(lit(0).cast("long"), struct(*VOXEL_KEY), "neighbours").toDF(
            "cell", "id", "vector"
        )

    foreground = to_points(vectors.where(col("label") == FOREGROUND))
    deduplicated = vectors.where(col("label") == BACKGROUND).dropDuplicates(
        ["neighbours"]
    )
    background = materialize(to_points(deduplicated), "background")
    levels, indexed = _build_index(background, cell_size, max_fanout)

    def search(queries: DataFrame, nprobe: int) -> DataFrame:
        return _top_k_matches(
            _find_block_neighbours(
                _assign_to_cells(queries, levels, nprobe), indexed, 1
            ).drop("vector"),
            1,
        )

    audit = materialize(foreground.orderBy(xxhash64("id")).limit(_AUDIT_SIZE), "audit")
    ground_truth = materialize(_compute_min_distances(audit, background), "audit-gaps")

    def passes_audit(nprobe: int) -> bool:
        within_tolerance = (col("gap") <= tolerance * col("least_gap")).cast("int")
        (pass_rate,) = (
            search(audit, nprobe)
            .join(ground_truth, "id")
            .agg(avg(within_tolerance))
            .first()
        )
        return pass_rate is None or pass_rate >= audited_share

    nprobe, num_cells = 4, max((centroids.count() for centroids in levels), default=0)
    while nprobe < num_cells and not passes_audit(nprobe):
        nprobe *= 4
    match_columns = (col("match")[name].alias(f"match_{name}") for name in VOXEL_KEY)
    return search(foreground, nprobe).select(
        "id.*", *match_columns, col("gap").alias("squared_gap")
    )


def _downcast_neighbours(samples: DataFrame) -> Column:
    """Downcast `neighbours` to tinyint if all values are in 0..255. The offset of -128 preserves distances."""
    min_value, max_value = samples.agg(
        F.min(array_min("neighbours")), F.max(array_max("neighbours"))
    ).first()
    if min_value is None or min_value < 0 or max_value > 255:
        return col("neighbours")
    return transform("neighbours", lambda value: (value - 128).cast("tinyint"))


def _compute_min_distances(audit: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the minimum squared distance (`least_gap`) for a small set of queries, without shuffling `points`."""
    query_table = audit.toArrow()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_dist = np.full(len(query_table), np.iinfo(np.int64).max)
        for batch in batches:
            if len(query_table):
                queries = _to_matrix(query_table)
                vectors = _to_matrix(pa.table(batch))
                min_dist = np.minimum(
                    min_dist,
                    _squared_distances(
                        queries, vectors[_top_k_indices(queries, vectors, 1).ravel()]
                    ),
                )
        yield from query_table.select(["id"]).append_column(
            "gap", [min_dist]
        ).to_batches()

    partial_minima = points.select("vector").mapInArrow(
        scan_partition, audit.select("id").schema.add("gap", "long")
    )
    return partial_minima.groupBy("id").agg(F.min("gap").alias("least_gap"))


def _build_index(
    points: DataFrame, cell_size: int, max_fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's centroids (point tables whose `id` is the child cell) and the points in their leaf cells."""
    num_cells = max(points.count() / cell_size, 1)
    # A cell's centroids fit in one block, so each point is compared once and assigned to exactly one cell.
    depth = math.ceil(math.log(num_cells, min(max_fanout, _BLOCK_SIZE)))
    levels = []
    for _ in range(depth):
        levels.append(
            _fit_centroids(points, fanout=math.ceil(num_cells ** (1 / depth)))
        )
        points = _assign_to_cells(points, levels[-1:], 1)
    return levels, points


def _fit_centroids(points: DataFrame, fanout: int) -> DataFrame:
    """Fit up to `fanout` centroids per cell from a sample of bounded size."""

    def fit(sample: pa.Table) -> pa.Table:
        vectors = _to_matrix(sample)
        cell = sample["cell"][0].as_py()
        centroids = np.array(
            [np.rint(part.mean(axis=0)) for part in _split_evenly(vectors, fanout)],
            np.int32,
        )
        # Drop centroids with no assigned points to avoid empty cells.
        centroids = centroids[np.unique(_top_k_indices(vectors, centroids, 1))]
        child_ids = cell * fanout + np.arange(len(centroids))
        return pa.table(
            {
                "cell": np.full(len(centroids), cell),
                "id": child_ids,
                "vector": list(centroids),
            }
        )

    stride = ceil(col("count") / (fanout * _SAMPLES_PER_CENTRE))
    counts = materialize(points.groupBy("cell").count(), "cell-counts")
    sample = points.join(broadcast_if_small(counts), "cell").where(
        pmod(xxhash64("id", "cell"), stride) == 0
    )
    return materialize(
        sample.groupBy("cell").applyInArrow(
            fit, "cell bigint, id bigint, vector array<int>"
        ),
        "centres",
    )


def _assign_to_cells(
    points: DataFrame, levels: Sequence[DataFrame], nprobe: int
) -> DataFrame:
    """Route each point through `levels`, assigning it to the cells of its `nprobe` nearest centroids.

    Small centroid tables are broadcast to avoid shuffling the points. Otherwise both sides are cogrouped by cell.
    """
    if not levels:
        return points
    if (
        sum(
            centroids.agg(F.sum(size("vector"))).first()[0] or 0 for centroids in levels
        )
        > _SHARED_VALUES
    ):
        for centroids in levels:
            matches = _find_block_neighbours(points, centroids, nprobe)
            points = _descend(
                _top_k_matches(matches, nprobe) if nprobe > 1 else matches
            )
        return points

    def group_by_cell(centroids: pa.Table) -> dict:
        ids = centroids["id"].to_numpy()
        vectors = _to_matrix(centroids)
        return {
            cell: (ids[idx], vectors[idx])
            for cell, idx in group_indices_by_value(centroids["cell"].to_numpy())
        }

    broadcast_levels = points.sparkSession.sparkContext.broadcast(
        [group_by_cell(level.toArrow()) for level in levels]
    )
    slice_size = max(1, _PAIRS_PER_STEP // nprobe ** min(len(levels), 2))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            for rows in (
                chunk.slice(start, slice_size)
                for start in range(0, len(chunk), slice_size)
            ):
                vectors = _to_matrix(rows)
                query_idx = np.arange(len(rows))
                cells = rows["cell"].to_numpy()
                for centroids in broadcast_levels.value:
                    query_idx, cells = _find_nearest_children(
                        vectors, query_idx, cells, centroids, nprobe
                    )
                yield from rows.select(["id", "vector"]).take(query_idx).append_column(
                    "match", [cells]
                ).to_batches()

    routed = _descend(
        points.mapInArrow(
            route, points.select("id", "vector").schema.add("match", "long")
        )
    )
    broadcast_levels.unpersist()
    return routed


def _find_nearest_children(
    vectors: np.ndarray,
    query_idx: np.ndarray,
    cells: np.ndarray,
    centres: dict,
    count: int,
) -> tuple:
    """Map (row index in `vectors`, cell) pairs to the pairs for each row's `count` nearest child cells."""
    matches = [np.empty((3, 0), np.int64)]
    for cell, pair_idx in group_indices_by_value(cells):
        if cell in centres:
            child_ids, centroids = centres[cell]
            top_k = _top_k_indices(vectors[query_idx[pair_idx]], centroids, count)
            rows = query_idx[pair_idx].repeat(top_k.shape[1])
            top_k = top_k.ravel()
            matches.append(
                np.stack(
                    [
                        child_ids[top_k],
                        _squared_distances(vectors[rows], centroids[top_k]),
                        rows,
                    ]
                )
            )
    matches = np.hstack(matches)
    cells, _, query_idx = matches[:, np.lexsort(matches)]
    in_top_k = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < count
    return query_idx[in_top_k], cells[in_top_k]


def _descend(found: DataFrame) -> DataFrame:
    """Move points down one level by assigning them to the cells of their matched centroids."""
    return materialize(
        found.select(col("match").alias("cell"), "id", "vector"), "routed"
    )


def _top_k_matches(found: DataFrame, count: int) -> DataFrame:
    """Keep the `count` nearest matches for each query."""
    rank = row_number().over(Window.partitionBy("id").orderBy("gap", "match"))
    return found.withColumn("place", rank).where(col("place") <= count).drop("place")


def _find_block_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return each query's `count` nearest candidates per block of its cell, as `id`, `vector`, `match` and `gap`.

    To handle skew, both sides of a large cell are split into blocks and every pair of blocks is compared.
    Cell sizes are broadcast when cells are few and large. Otherwise cells are small enough for a shuffle join.
    """

    def compare_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        query_vectors = _to_matrix(query_block)
        candidate_vectors = _to_matrix(candidate_block)
        top_k = _top_k_indices(query_vectors, candidate_vectors, count)
        query_idx = np.arange(len(query_vectors)).repeat(top_k.shape[1])
        dists = _squared_distances(
            query_vectors[query_idx], candidate_vectors[top_k.ravel()]
        )
        matches = query_block.select(["id", "vector"]).take(query_idx)
        return matches.append_column(
            "match", candidate_block["id"].take(top_k.ravel())
        ).append_column("gap", [dists])

    def count_blocks(points: DataFrame, side: str) -> DataFrame:
        counts = points.groupBy("cell").agg(F.count("*").alias(f"{side}_count"))
        return counts.withColumn(
            f"{side}_blocks", ceil(col(f"{side}_count") / _BLOCK_SIZE)
        )

    sizes = materialize(
        count_blocks(queries, "query").join(
            count_blocks(candidates, "candidate"), "cell"
        ),
        "cell-sizes",
    )
    group_keys = ["cell", "query_block", "candidate_block"]
    (shuffle_rows,) = sizes.selectExpr(
        "sum(query_count * candidate_blocks + candidate_count * query_blocks)"
    ).first()
    num_partitions = max(
        task_count(queries.sparkSession), (shuffle_rows or 0) // _POINTS_PER_TASK
    )

    def group_by_block(points: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            points.join(broadcast_if_small(sizes), "cell")
            .withColumn(f"{side}_block", pmod(xxhash64("id"), f"{side}_blocks"))
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .select(*group_keys, "id", "vector")
            .repartition(num_partitions, *group_keys)
            .groupBy(group_keys)
        )

    schema = (
        queries.select("id", "vector")
        .schema.add("match", candidates.schema["id"].dataType)
        .add("gap", "long")
    )
    cogrouped = group_by_block(queries, "query", "candidate").cogroup(
        group_by_block(candidates, "candidate", "query")
    )
    return cogrouped.applyInArrow(compare_blocks, schema)


def _to_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(points), -1)
        .astype(np.int32, copy=False)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.square(left - right).sum(axis=1, dtype=np.int64)


def _top_k_indices(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the row indices of the `count` nearest candidates for each query."""
    count = min(count, len(candidates))
    candidates = candidates.astype(np.float32)
    half_norms = np.square(candidates).sum(axis=1) / 2
    top_k = np.empty((len(queries), count), np.int64)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        dist_scores = half_norms - queries[batch].astype(np.float32) @ candidates.T
        nearest_idx = (
            dist_scores.argmin(axis=1, keepdims=True)
            if count == 1
            else dist_scores.argpartition(count - 1)
        )
        top_k[batch] = nearest_idx[:, :count]
    return top_k


def _split_evenly(vectors: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Split vectors into evenly sized parts by recursively bisecting along the first principal component."""
    num_parts = min(num_parts, len(vectors))
    if num_parts == 1:
        return [vectors]
    centred = vectors - vectors.mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    low, high = np.split(
        vectors[np.argsort(centred @ principal_axis)],
        [len(vectors) * (num_parts // 2) // num_parts],
    )
    return _split_evenly(low, num_parts // 2) + _split_evenly(
        high, num_parts - num_parts // 2
    )
