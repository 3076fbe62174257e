"""Shared utilities for text operators: the word definition, and helpers to map over and update document text."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# A word is a sequence of characters other than ASCII whitespace. This matches `bytes.split` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Columns = Sequence[Column | str]

_SLICE_BYTES = 4 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def document_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it inside an array lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def row_struct() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_with_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack a `row_struct` column, updating `text` and any `n_chars`. Rows where `new_text` is null are unchanged."""
    row_schema = df.schema["row"].dataType
    updated_row = col("row").withField("text", col("new_text"))
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length("new_text").cast(row_schema["n_chars"].dataType)
        )
    row = when(col("new_text").isNull(), col("row")).otherwise(updated_row)
    return df.select("row", new_text.alias("new_text")).select(inline(array(row)))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive `hashes` by repeatedly doubling the n-gram length."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        mixed = hashes[:-step] * _ODD_MULTIPLIER
        hashes = (mixed ^ (mixed >> np.uint64(29))) * _ODD_MULTIPLIER + hashes[step:]
        current_size += step
    return hashes


def map_rows(
    df: DataFrame,
    passthrough_cols: Columns,
    input_cols: Columns,
    func: Callable,
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to each row's `input_cols` and return `passthrough_cols` followed by the `output_ddl` fields.

    Rows are transferred in Arrow batches. Only the inputs are converted to Python objects, a few megabytes at a time.
    """

    def apply_per_row(*columns: pa.Array) -> Iterator[tuple]:
        return zip(*map(func, *map(python_values, columns)))

    return map_batches(df, passthrough_cols, input_cols, apply_per_row, output_ddl)


def map_batches(
    df: DataFrame,
    passthrough_cols: Columns,
    input_cols: Columns,
    func: Callable,
    output_ddl: str,
) -> DataFrame:
    """Like `map_rows`, but `func` takes one Arrow array per input column and returns one sequence per output field."""
    passthrough_schema = df.select(*passthrough_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_schema, *output_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    func(*batch.columns[len(passthrough_schema) :]), arrow_types
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(passthrough_schema)], *columns],
                names=schema.names,
            )

    selected = df.select(*passthrough_cols, *input_cols)
    return selected.toDF(
        *(f"column_{i}" for i in range(len(selected.columns)))
    ).mapInArrow(process_batches, schema)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices of a few megabytes each."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def python_values(column: pa.Array) -> Sequence:
    """Convert an Arrow column to Python values, with list values as NumPy arrays."""
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )
