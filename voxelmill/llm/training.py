"""Train a fixed-size model on executors using iterative parameter mixing over a bounded sample."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from voxelmill.llm.tables import store

SHARD_ROWS = 2500

_SECTION_ROWS = 1 << 16
_CHANGE = "rows binary, change binary"


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, stratum_rows: Column | int
) -> DataFrame:
    """Return a stratified sample of at most `max_rows` documents, joined to their `label` from `labels`.

    Sampling is based on a hash of `doc_id`, so it does not depend on partitioning. `stratum_rows` is the size of each
    label row's stratum, and all strata get roughly equal shares. Rows are deduplicated by id, keeping the smallest.
    """
    sample_key = (
        shiftrightunsigned(xxhash64("doc_id", lit("sample")), 11) / 2**53 * stratum_rows
    )
    # The key approximates the row's rank in its stratum, so rows far beyond the limit can be filtered during the scan.
    candidates = labels.select("doc_id", "label", sample_key.alias("draw")).where(
        col("draw") < 4 * max_rows
    )
    ranked = candidates.distinct().orderBy("draw", "doc_id", "label")
    joined = docs.join(broadcast(ranked.limit(max_rows).drop("draw")), "doc_id")
    min_row = F.min(struct(*joined.drop("doc_id").columns)).alias("row")
    return store(
        joined.groupBy("doc_id").agg(min_row).select("doc_id", "row.*"),
        "training-sample",
    )


def train_with_parameter_averaging(
    sample: DataFrame,
    state: np.ndarray,
    train_fn: Callable[[np.ndarray, pa.Table], None],
    passes: int,
) -> np.ndarray:
    """In each pass, update a copy of `state` on each shard of `sample` with `train_fn`, then average the copies.

    `state` has one row per weight or feature. Each shard emits only the rows it changed, and executors aggregate them
    by section, so the driver collects at most one state's worth of data. Shard assignment and ordering are derived
    from the ids, so training is deterministic across clusters and retries.
    """
    num_shards = math.ceil(sample.count() / SHARD_ROWS)
    if num_shards == 0:
        return state
    sharded = sample.withColumn(
        "shard", pmod(xxhash64("doc_id", lit("shard")), lit(num_shards)).cast("int")
    )
    groups = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    for _ in range(passes):
        updates = groups.applyInArrow(
            _make_shard_updater(state, train_fn), f"section long, shard long, {_CHANGE}"
        )
        totals = updates.groupBy("section").applyInArrow(_sum_section_updates, _CHANGE)
        state = state.copy()
        for rows, delta in totals.collect():
            state[np.frombuffer(rows, np.int64)] += (
                np.frombuffer(delta, "f4").reshape(-1, *state.shape[1:]) / num_shards
            )
    return state


def shuffled_example_indices(num_examples: int, least_steps: int) -> np.ndarray:
    """Return shuffled indices for one epoch over a shard, or as many epochs as needed for `least_steps` updates."""
    rng = np.random.default_rng(num_examples)
    return np.concatenate(
        [
            rng.permutation(num_examples)
            for _ in range(math.ceil(least_steps / num_examples))
        ]
    )


def _make_shard_updater(
    state: np.ndarray, train_fn: Callable[[np.ndarray, pa.Table], None]
) -> Callable:
    def train_shard(shard: pa.Table) -> pa.Table:
        trained = state.copy()
        train_fn(trained, shard.sort_by("doc_id"))
        changed_rows = np.flatnonzero(
            (trained != state).reshape(len(state), -1).any(axis=1)
        ).astype(np.int64)
        sections, section_starts = np.unique(
            changed_rows // _SECTION_ROWS, return_index=True
        )
        chunks = np.split(changed_rows, section_starts)[1:]
        columns = {
            "section": sections,
            "shard": np.full(len(chunks), shard["shard"][0].as_py()),
            "rows": pa.array([rows.tobytes() for rows in chunks], pa.binary()),
            "change": pa.array(
                [
                    (trained[rows] - state[rows]).astype("f4").tobytes()
                    for rows in chunks
                ],
                pa.binary(),
            ),
        }
        return pa.table(columns)

    return train_shard


def _sum_section_updates(updates: pa.Table) -> pa.Table:
    sorted_updates = updates.sort_by("shard")
    rows = np.frombuffer(b"".join(sorted_updates["rows"].to_pylist()), np.int64)
    deltas = np.frombuffer(
        b"".join(sorted_updates["change"].to_pylist()), "f4"
    ).reshape(len(rows), -1)
    order = np.argsort(rows, kind="stable")
    changed_rows, starts = np.unique(rows[order], return_index=True)
    return pa.table(
        {
            "rows": [changed_rows.tobytes()],
            "change": [np.add.reduceat(deltas[order], starts).tobytes()],
        }
    )
