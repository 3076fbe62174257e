"""Pack tokenised documents into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its chunks' squared lengths).
Chunks are packed longest first. Each is assigned to the sequence that satisfies all three limits and leaves the
smallest weighted residual norm. Chunks are hash-partitioned into shards of bounded size that are packed independently,
at a cost of about one partially filled sequence per shard.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from voxelmill.llm.bpe import Tokenizer
from voxelmill.llm.tables import store
from voxelmill.llm.texts import (
    map_batches,
    document_id,
    python_values,
    row_struct,
    document_text,
)
from voxelmill.session import task_count


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. If unset, `documents` and `attention` are bounded only by the token limit.

    `weights` sets the contribution of the unused token, document and attention fractions to the residual norm.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if self.limits().min() < 1:
            raise ValueError("Every capacity must be at least 1")

    def limits(self) -> np.ndarray:
        """Return the token, document and attention capacities of an empty sequence."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention], np.int64)

    def longest_piece(self) -> int:
        """Return the maximum chunk length in tokens."""
        return min(self.tokens, math.isqrt(self.limits()[2]))


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenise documents and return `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32) per chunk.

    `eos_id` is appended to each document, so null or empty text yields only that token. Only documents too long for
    a sequence are split, into maximum-length chunks of which the first may be shorter. Duplicate rows yield duplicate
    chunks, and empty input yields empty output. Other columns are ignored regardless of name.
    """
    max_length = capacity.longest_piece()

    def chunk_tokens(tokens: np.ndarray) -> list[tuple]:
        ids = np.append(tokens, eos_id).astype("<u4")
        ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        bounds = enumerate(zip([0, *ends], ends))
        return [
            (chunk_index, start, end - start, ids[start:end].tobytes())
            for chunk_index, (start, end) in bounds
        ]

    def chunk_batch(texts: pa.Array) -> list:
        return [
            list(map(chunk_tokens, python_values(tokenizer.encode(texts.to_pylist()))))
        ]

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    chunked_df = map_batches(
        docs, [document_id()], [document_text().cast("binary")], chunk_batch, schema
    )
    return chunked_df.select("doc_id", inline("pieces"))


def pack(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    chunks_per_shard: int = 20_000,
) -> DataFrame:
    """Assign each row of `chunks` a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Requires a `length` column. Every row is packed once, including duplicates, and existing `sequence_id` and `offset`
    columns are overwritten. Ties go to the earlier row and the earlier sequence. Chunks whose length is null, negative
    or too large for any sequence get nulls in both columns.
    """
    # Materialise the row IDs so that shards are balanced regardless of row content and stable across retries.
    row_id = monotonically_increasing_id().alias("number")
    indexed_df = chunks.drop("sequence_id", "offset").select(
        row_struct(), col("length").cast("long"), row_id
    )
    indexed_df = store(indexed_df, "pieces")
    num_shards = max(1, math.ceil(indexed_df.count() / chunks_per_shard))
    sharded_df = indexed_df.withColumn(
        "shard", pmod(xxhash64("number"), lit(num_shards)).cast("int")
    )
    schema = (
        StructType([indexed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # A large corpus has millions of shards, too many for one partition each, so each task processes several in turn.
    shard_groups = sharded_df.repartitionById(
        min(num_shards, task_count(chunks.sparkSession)), "shard"
    ).groupBy("shard")
    packed_df = shard_groups.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, num_shards), schema
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated binary `ids` and the `doc_ids` and `offsets` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk in a shard, or -1 for chunks that cannot be packed."""
    limits = capacity.limits()
    max_length = capacity.longest_piece()
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    sequence_indices, offsets = np.full((2, len(lengths)), -1, np.int64)
    residual = np.tile(limits[:, None], len(lengths))
    num_sequences = 0
    for chunk_index in np.argsort(-lengths, kind="stable"):
        length = lengths[chunk_index]
        if not 0 <= length <= max_length:
            continue
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residual[0, :num_sequences] >= length)
        new_residual = residual.take(candidates, axis=1) - demand[:, None]
        feasible = (new_residual >= 0).all(axis=0)
        if feasible.any():
            best_sequence = candidates[
                np.where(
                    feasible, weights @ new_residual.astype(float) ** 2, np.inf
                ).argmin()
            ]
        else:
            best_sequence = num_sequences
            num_sequences = num_sequences + 1
        sequence_indices[chunk_index], offsets[chunk_index] = (
            best_sequence,
            limits[0] - residual[0, best_sequence],
        )
        residual[:, best_sequence] -= demand
    return sequence_indices, offsets


def _pack_shard(
    shard: pa.Table, capacity: SequenceCapacity, num_shards: int
) -> pa.Table:
    order = np.argsort(shard["number"].to_numpy())
    assignments = pack_best_fit(
        shard["length"].fill_null(-1).to_numpy()[order], capacity
    )
    sequence_indices, offsets = np.stack(assignments)[:, np.argsort(order)]
    to_nullable_array = partial(pa.array, mask=sequence_indices < 0)
    sequence_ids = sequence_indices * num_shards + shard["shard"][0].as_py()
    return pa.table(
        {
            "row": shard["row"],
            "sequence_id": to_nullable_array(sequence_ids),
            "offset": to_nullable_array(offsets),
        }
    )
