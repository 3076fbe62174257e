"""Write a tokenised corpus as compact binary files sorted by document id, and read them back in parallel.

A token folder contains:

- `frequencies.bin`: the frequency table shared by all blocks, one little-endian 32-bit integer per token id.
- `shard-<n>.rans`: blocks of whole documents. Each block has a header, its document ids and lengths, the
  `rans`-encoded tokens, and a CRC-32 covering all of these. Blocks can be decoded independently.
- `index/`: a Parquet table with each block's byte offset in its file, token offset in the corpus, and document id
  range. It is written last, so a folder without it is incomplete.
"""

import itertools
import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from voxelmill import paths
from voxelmill.functions.batches import ddl_to_arrow_schema, map_rows
from voxelmill.llm.bpe import Tokenizer
from voxelmill.llm.rans import RansCoder, CorruptBlockError, scaled_frequencies
from voxelmill.llm.tables import store
from voxelmill.llm.texts import document_id, slice_batches, document_text
from voxelmill.session import cleanup_intermediate_tables, task_count
from voxelmill.task_files import TaskFolder

_FREQUENCIES, _INDEX = "frequencies.bin", "index"
_BLOCK_FIELDS = (
    "shard int, file string, offset long, byte_count long, n_documents long, n_tokens long, start long, "
    "first_doc_id long, last_doc_id long"
)

# Header fields: magic bytes, frequency table checksum, document count, count of documents with a null id, and
# encoded payload size in bytes.
_HEADER = "<4sIIIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MARK = b"TOK1"
_CHECKSUM_BYTES = 4


@dataclass(frozen=True)
class TokenFileLayout:
    """Size targets. A block ends with the document that reaches `block_tokens`; shards average at most `shard_tokens`."""

    block_tokens: int = 1 << 20
    shard_tokens: int = 1 << 26


class _Block(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    encoded: memoryview


def write_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Write each row's token ids, followed by `eos_id`, to a new `folder` in ascending `doc_id` order.

    Null or empty text is written as just `eos_id`. Long texts extend their block and are not truncated. Every row is
    written, including duplicates: null ids sort first, and rows with the same id are ordered by length and checksum.
    Other columns are ignored regardless of name. Empty input gives a folder with no blocks. The frequency table is
    computed over all tokens.
    """
    spark = docs.sparkSession
    paths.require_not_exists(spark, folder)
    task_folder = TaskFolder.at(spark, folder)
    with cleanup_intermediate_tables(spark):
        tokenised = store(_tokenise_documents(docs, tokenizer, eos_id), "tokens")
        doc_tokens = tokenised.dropna(subset="n_tokens").drop("token", "uses")
        counts = _token_counts(tokenised)
        coder = RansCoder(scaled_frequencies(counts))
        total_tokens = int(counts.sum())
        with task_folder.create(_FREQUENCIES) as file:
            file.write(coder.frequencies.tobytes())

        num_shards = max(
            1,
            math.ceil(total_tokens / layout.shard_tokens),
            min(total_tokens // layout.block_tokens, task_count(spark)),
        )
        # The row number is a tiebreaker that lets range partitioning spread even identical rows across shards.
        sort_keys = ["doc_id", "n_tokens", "checksum", "number"]
        sorted_docs = doc_tokens.repartitionByRange(
            num_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        schema = ddl_to_arrow_schema(_BLOCK_FIELDS)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                _write_shard(batches, task_folder, coder, layout.block_tokens), schema
            )

        blocks = store(
            sorted_docs.select("doc_id", "n_tokens", "ids").mapInArrow(
                write_partition, _BLOCK_FIELDS
            ),
            "token-blocks",
        )

    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("earlier"),
    )
    index = (
        blocks.join(shard_offsets, "shard")
        .withColumn("start", col("start") + col("earlier"))
        .drop("earlier")
    )
    index.write.parquet(f"{folder}/{_INDEX}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per block with its `file`, `offset`, `byte_count`, `n_documents`, `n_tokens` and `start`.

    `first_doc_id` and `last_doc_id` are null if every document in the block has a null id.
    """
    return spark.read.schema(_BLOCK_FIELDS).parquet(f"{folder}/{_INDEX}")


def read_documents(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and token `ids` (little-endian 32-bit integers).

    `start` is the document's token offset in the corpus. `doc_ids` filters to an inclusive (min, max) id range, and
    blocks outside it are pruned. A corrupt block fails the job with an error that gives its file and offset.
    """

    def decode_documents(block: _Block, start: int, coder: RansCoder) -> Iterator[dict]:
        ends = np.cumsum(block.lengths)
        row_indices = np.arange(len(block.lengths))
        if doc_ids is not None:
            non_null_ids = block.doc_ids.drop_null().to_numpy()
            row_indices = row_indices[block.doc_ids.null_count :][
                (non_null_ids >= doc_ids[0]) & (non_null_ids <= doc_ids[1])
            ]
        if len(row_indices):
            lengths = block.lengths[row_indices]
            starts = (ends - block.lengths)[row_indices]
            ids = coder.decode(
                block.encoded, int(starts[0]), int(ends[row_indices[-1]])
            )
            token_bytes = [
                doc_tokens.tobytes()
                for doc_tokens in np.split(ids, starts[1:] - starts[0])
            ]
            yield {
                "doc_id": block.doc_ids.take(row_indices),
                "start": start + starts,
                "n_tokens": lengths,
                "ids": token_bytes,
            }

    index = read_index(spark, folder)
    if doc_ids is not None:
        index = index.where(
            (col("last_doc_id") >= doc_ids[0]) & (col("first_doc_id") <= doc_ids[1])
        )
    return _map_blocks(
        index,
        folder,
        decode_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the tokens from corpus offset `start` up to `end`, as one row of `start` and `ids` per block.

    Only blocks that overlap the range are read, and each is decoded from the nearest checkpoint.
    """

    def decode_range(
        block: _Block, block_start: int, coder: RansCoder
    ) -> Iterator[dict]:
        ids = coder.decode(
            block.encoded, max(0, start - block_start), end - block_start
        )
        yield {"start": [max(start, block_start)], "ids": [ids.tobytes()]}

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(end)
    )
    return _map_blocks(
        read_index(spark, folder).where(overlaps),
        folder,
        decode_range,
        "start long, ids binary",
    )


def read_windows(spark: SparkSession, folder: str, length: int) -> DataFrame:
    """Read the whole corpus as consecutive training windows of `length` tokens, returning `start` and `ids`.

    Windows span document boundaries, and only the last can be shorter. Windows within one block need no shuffle. Those
    that cross a block boundary are assembled from per-block fragments, each decoded from the nearest checkpoint.
    """
    if length < 1:
        raise ValueError("A window must hold at least one id")

    def get_window_bounds(block: _Block, start: int) -> tuple[int, int, int]:
        """Return the start and end offsets of the full windows within a block, and the block's token count."""
        block_size = int(block.lengths.sum())
        local_start = min(-start % length, block_size)
        return local_start, block_size - (block_size - local_start) % length, block_size

    def decode_full_windows(
        block: _Block, start: int, coder: RansCoder
    ) -> Iterator[dict]:
        local_start, local_end, _ = get_window_bounds(block, start)
        if local_start < local_end:
            windows = coder.decode(block.encoded, local_start, local_end).reshape(
                -1, length
            )
            yield {
                "start": start + np.arange(local_start, local_end, length),
                "ids": [window.tobytes() for window in windows],
            }

    def decode_partial_windows(
        block: _Block, start: int, coder: RansCoder
    ) -> Iterator[dict]:
        for local_start, local_end in itertools.batched(
            (0, *get_window_bounds(block, start)), 2
        ):
            if local_start < local_end:
                yield {
                    "start": [start + local_start],
                    "ids": [
                        coder.decode(block.encoded, local_start, local_end).tobytes()
                    ],
                }

    index = read_index(spark, folder)
    schema = "start long, ids binary"
    fragments = _map_blocks(index, folder, decode_partial_windows, schema).groupBy(
        col("start") - col("start") % length
    )
    sorted_fragments = sort_array(collect_list(F.struct("start", "ids")))["ids"]
    boundary_windows = fragments.agg(
        aggregate(
            sorted_fragments, lit(b""), lambda acc, fragment: concat(acc, fragment)
        )
    )
    return _map_blocks(index, folder, decode_full_windows, schema).union(
        boundary_windows
    )


def check_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index with a `fault` column, which is null if the block is readable and decodes with valid checksums.

    Unlike the readers, this continues past corrupt blocks, so a single pass identifies all affected documents.
    """
    task_folder, coder = _opened(spark, folder)

    def validate_block(row: dict) -> tuple[str | None]:
        try:
            coder.decode(_fetch_block(task_folder, row, coder).encoded)
        except FileNotFoundError:
            return ("The file is missing",)
        except CorruptBlockError as error:
            return (str(error),)
        return (None,)

    return map_rows(
        _repartition_index(read_index(spark, folder)), validate_block, "fault string"
    )


def _tokenise_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int
) -> DataFrame:
    """Tokenise each row, storing `ids` in the narrowest integer type that fits its batch to halve the shuffle size.

    After its documents, each task emits one row per `token` with its count in `uses`, so computing token frequencies
    does not need a second pass over the ids.
    """
    output_ddl = (
        "doc_id long, n_tokens long, ids binary, checksum long, token long, uses long"
    )
    schema = ddl_to_arrow_schema(output_ddl)

    def build_batch(length: int, **columns: Iterable) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(length, field.type)) for field in schema],
            schema,
        )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches):
            token_lists = tokenizer.encode(batch["text"].to_pylist())
            ids = np.insert(
                token_lists.values.to_numpy().astype("<u4"),
                token_lists.offsets.to_numpy()[1:],
                eos_id,
            )
            batch_counts = np.bincount(ids, minlength=len(counts))
            counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))

            offsets = token_lists.offsets.to_numpy() + np.arange(len(batch) + 1)
            spans = list(itertools.starmap(slice, itertools.pairwise(offsets.tolist())))
            downcast_ids = ids.astype(f"<u{np.min_scalar_type(ids.max()).itemsize}")
            token_bytes = [downcast_ids[span].tobytes() for span in spans]
            checksums = [zlib.crc32(ids[span]) for span in spans]
            yield build_batch(
                len(batch),
                doc_id=batch["doc_id"],
                n_tokens=np.diff(offsets),
                ids=token_bytes,
                checksum=checksums,
            )
        yield build_batch(
            np.count_nonzero(counts),
            token=np.flatnonzero(counts),
            uses=counts[counts > 0],
        )

    texts = docs.select(document_id(), document_text().cast("binary").alias("text"))
    return texts.mapInArrow(tokenise_partition, output_ddl).withColumn(
        "number", monotonically_increasing_id()
    )


def _id_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    rows = zip(batch["ids"].to_pylist(), batch["n_tokens"].to_pylist())
    return [
        np.frombuffer(ids, f"<u{len(ids) // num_tokens}") for ids, num_tokens in rows
    ]


def _token_counts(tokenised: DataFrame) -> np.ndarray:
    """Return occurrence counts indexed by token id. The result's length is bounded by the vocabulary size."""
    totals = (
        tokenised.dropna(subset="token")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(totals["token"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["token"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _in_blocks(documents: Iterable[tuple], block_tokens: int) -> Iterator[list[tuple]]:
    block, num_tokens = [], 0
    for doc_id, ids in documents:
        block.append((doc_id, ids))
        num_tokens += len(ids)
        if num_tokens >= block_tokens:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    task_folder: TaskFolder,
    coder: RansCoder,
    block_tokens: int,
) -> list[dict]:
    """Write a partition to one shard file, block by block, and return its index entries. Retries rewrite the same file."""
    documents = (
        row
        for batch in slice_batches(batches)
        for row in zip(batch["doc_id"].to_pylist(), _id_arrays(batch))
    )
    blocks = _in_blocks(documents, block_tokens)
    if (first_block := next(blocks, None)) is None:
        return []
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}.rans"
    index_entries = []
    start = 0
    with task_folder.create_whole(file_name) as file:
        for block in itertools.chain([first_block], blocks):
            num_tokens = sum(len(ids) for _, ids in block)
            non_null_ids = [doc_id for doc_id, _ in block if doc_id is not None] or [
                None
            ]
            entry = {
                "shard": shard,
                "file": file_name,
                "offset": file.tell(),
                "start": start,
                "n_tokens": num_tokens,
            }
            entry |= {
                "n_documents": len(block),
                "first_doc_id": non_null_ids[0],
                "last_doc_id": non_null_ids[-1],
            }
            index_entries.append(
                entry | {"byte_count": file.write(_pack_block(*zip(*block), coder))}
            )
            start += num_tokens
    return index_entries


def _pack_block(
    doc_ids: tuple[int | None, ...], documents: tuple[np.ndarray, ...], coder: RansCoder
) -> bytes:
    encoded = coder.encode(np.concatenate(documents))
    header = struct.pack(
        _HEADER, _MARK, coder.checksum, len(doc_ids), doc_ids.count(None), len(encoded)
    )
    doc_id_array = np.array([doc_id or 0 for doc_id in doc_ids], "<i8")
    lengths = np.array(list(map(len, documents)), "<u4")
    body = b"".join([header, doc_id_array, lengths, encoded])
    return body + _checksum(body)


def _checksum(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _unpack_block(data: bytes, coder: RansCoder) -> _Block:
    body = memoryview(data)[:-_CHECKSUM_BYTES]
    if len(body) < _HEADER_BYTES or data[-_CHECKSUM_BYTES:] != _checksum(body):
        raise CorruptBlockError("The block does not match its checksum")
    magic, table_checksum, num_docs, num_null_ids, payload_size = struct.unpack_from(
        _HEADER, body
    )
    if (magic, table_checksum) != (_MARK, coder.checksum):
        raise CorruptBlockError(
            "The block was written in another format or with another frequency table"
        )
    doc_ids = np.frombuffer(body, "<i8", num_docs, _HEADER_BYTES)
    lengths = np.frombuffer(body, "<u4", num_docs, _HEADER_BYTES + doc_ids.nbytes)
    return _Block(
        pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids),
        lengths.astype(np.int64),
        body[-payload_size:],
    )


def _opened(spark: SparkSession, folder: str) -> tuple[TaskFolder, RansCoder]:
    task_folder = TaskFolder.at(spark, folder)
    return task_folder, RansCoder(np.frombuffer(task_folder.read(_FREQUENCIES), "<u4"))


def _repartition_index(index: DataFrame) -> DataFrame:
    return index.repartition(task_count(index.sparkSession), "shard", "offset")


def _fetch_block(task_folder: TaskFolder, row: dict, coder: RansCoder) -> _Block:
    with task_folder.open(row["file"]) as file:
        data = (
            file.read_at(row["byte_count"], row["offset"])
            if row["offset"] < file.size()
            else b""
        )
    return _unpack_block(data, coder)


def _map_blocks(
    index: DataFrame,
    folder: str,
    decode: Callable[[_Block, int, RansCoder], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Distribute the blocks in `index` across tasks, which fetch each by byte range, validate it and apply `decode`."""
    task_folder, coder = _opened(index.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                yield from map(
                    pa.record_batch,
                    decode(_fetch_block(task_folder, row, coder), row["start"], coder),
                )
            except CorruptBlockError as error:
                raise CorruptBlockError(
                    f"{row['file']} at byte {row['offset']}: {error}"
                ) from error

    return _repartition_index(index).mapInArrow(read_partition, schema)
