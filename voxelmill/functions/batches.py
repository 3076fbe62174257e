"""Helpers for processing Arrow record batches in Spark tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Attribute on a `map_batches` result that holds its source DataFrame and the composed transform applied to it.
_LINEAGE_ATTR = "_made_by"


def map_batches(
    df: DataFrame,
    transform: BatchTransform,
    schema: StructType | str,
    reads: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply `transform`, which needs the `reads` columns, with `mapInArrow`. Consecutive calls are fused into one.

    Between two `mapInArrow` calls, Spark converts every batch to rows and back element by element,
    which costs more than generating or writing the samples.
    """
    if is_map_batches_output(df):
        source_df, upstream_transform = getattr(df, _LINEAGE_ATTR)
        transform = _compose_transforms(
            upstream_transform, to_arrow_schema(df.schema), transform
        )
    else:
        source_df = df.select(*reads)
    mapped_df = source_df.mapInArrow(transform, schema)
    setattr(mapped_df, _LINEAGE_ATTR, (source_df, transform))
    return mapped_df


def is_map_batches_output(df: DataFrame) -> bool:
    """Return whether `df` is a direct, uncached result of `map_batches`, so another transform can be fused with it."""
    return _LINEAGE_ATTR in vars(df) and not df.is_cached


def _compose_transforms(
    first: BatchTransform, intermediate_schema: pa.Schema, second: BatchTransform
) -> BatchTransform:
    def apply_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return second(
            pa.record_batch(batch.columns, schema=intermediate_schema)
            for batch in first(batches)
            if len(batch)
        )

    return apply_transforms


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_columns(
    batch: pa.RecordBatch, rows: Sequence[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    """Append the columns in `schema` to `batch`, taking their values from one tuple per row."""
    for index, field in enumerate(schema):
        batch = batch.append_column(
            field, pa.array([row[index] for row in rows], field.type)
        )
    return batch


def map_rows(
    df: DataFrame, func: Callable[[dict], tuple | None], result_ddl: str | None = None
) -> DataFrame:
    """Apply `func` to each row, which represents a file or file split, and append its results as `result_ddl` columns."""
    schema = ddl_to_arrow_schema(result_ddl) if result_ddl else pa.schema([])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_columns(batch, list(map(func, batch.to_pylist())), schema)

    return df.mapInArrow(
        process_batches,
        f"{df.schema.toDDL()}, {result_ddl}" if result_ddl else df.schema,
    )


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate `df` for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever a value in `key_columns` changes, yielding (key, slice) pairs."""
    for batch in batches:
        run_ends = {
            end
            for name in key_columns
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in itertools.pairwise(sorted({0, len(batch), *run_ends})):
            yield tuple(batch[name][start].as_py() for name in key_columns), batch[
                start:stop
            ]


def chunks(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.Table]:
    """Buffer whole batches into tables of at least `chunk_bytes` in memory. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (value, indices) pair for each distinct integer in `values`, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def encode_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each row of 64-bit integers as a byte string that preserves sort order."""
    unsigned = np.ascontiguousarray(keys ^ np.iinfo(np.int64).min, ">i8")
    return unsigned.view(f"S{8 * keys.shape[1]}").ravel()
