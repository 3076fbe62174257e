"""Reports on the size and variety of the training set that a voxels table would give."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from voxelmill.functions.batches import map_batches
from voxelmill.functions.frames import Frame
from voxelmill.functions.labels import FOREGROUND
from voxelmill.functions.orientations import IDENTITY_VARIANT, VARIANTS
from voxelmill.operators.box_filters import vector_lengths
from voxelmill.operators.samples import oriented_vectors
from voxelmill.operators.vectors import EdgeMode

# What `sample_totals` reads besides its key.
TOTALS_INPUT_COLUMNS = ("label", "neighbours")

_TOTALS_OUTPUT_COLUMNS = ("sample_count", "foreground_count", "cell_count", "cell_sum")
# 2^15 registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15
# Checksums of vectors up to this length run in compiled code. Array lambdas are interpreted cell by cell.
_UNROLLED_LENGTH = 27


def vector_length_profile(voxels: DataFrame, frame: Frame) -> DataFrame:
    """How many samples of each class have each vector length, and what share of the class that is."""
    share = col("sample_count") / F.sum("sample_count").over(
        Window.partitionBy("label")
    )
    return (
        vector_lengths(voxels, [frame])
        .groupBy("label", col("lengths")[0].alias("vector_length"))
        .agg(count("*").alias("sample_count"))
        .withColumn("label_share", share)
    )


def forecast_output_size(voxels: DataFrame, frames: Sequence[Frame]) -> DataFrame:
    """Per volume and frame, the samples, vector elements and full-width vectors of all eight orientations."""
    # Half of the orientations read the frame with x and y exchanged.
    readings = [
        (frame, read)
        for frame in frames
        for read in (frame, Frame(frame.sy, frame.sx, frame.sz))
    ]
    measured = list(dict.fromkeys(read for _, read in readings))

    def totals(frame: Frame) -> Column:
        lengths = [
            col("lengths")[measured.index(read)]
            for requested, read in readings
            if requested == frame
        ]
        weight = len(VARIANTS) // len(lengths)
        return struct(
            lit(str(frame)).alias("frame"),
            (count("*") * len(VARIANTS)).alias("sample_count"),
            (sum(F.sum(length) for length in lengths) * weight).alias("cell_count"),
            (
                sum(count_if(length == frame.cell_count) for length in lengths) * weight
            ).alias("full_count"),
        )

    return (
        vector_lengths(voxels, measured)
        .groupBy("volume_id")
        .agg(array(*map(totals, frames)).alias("frames"))
        .select("volume_id", inline("frames"))
    )


def estimate_distinct_vectors(voxels: DataFrame, frame: Frame) -> DataFrame:
    """Per class, the number of full-width samples and estimates of their distinct vectors, unturned and turned."""
    fingerprint = xxhash64("neighbours")
    unturned = col("variant") == IDENTITY_VARIANT

    def estimate(values: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(values, _SKETCH_BITS))

    return (
        oriented_vectors(voxels, frame, edges=EdgeMode.SKIP)
        .groupBy("label")
        .agg(
            count_if(unturned).alias("sample_count"),
            estimate(when(unturned, fingerprint)).alias("distinct_unturned"),
            estimate(fingerprint).alias("distinct_turned"),
        )
    )


def sample_totals(
    samples: DataFrame, key: Sequence[str] = ("volume_id", "variant")
) -> DataFrame:
    """Control totals of a training set, per `key`, to confirm that nothing was lost or doubled.

    Each batch is first totalled by itself in NumPy, because array lambdas are interpreted cell by cell.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["neighbours"]
            foreground = pc.equal(batch["label"], FOREGROUND).fill_null(False)
            terms = [
                np.ones(len(batch), np.int8),
                foreground.cast("int8"),
                vectors.value_lengths(),
                _vector_sums(vectors),
            ]
            rows = pa.table(
                [*batch.select(key).columns, *terms],
                names=[*key, *_TOTALS_OUTPUT_COLUMNS],
            )
            sums = rows.group_by(key, use_threads=False).aggregate(
                [(name, "sum") for name in _TOTALS_OUTPUT_COLUMNS]
            )
            yield from sums.rename_columns(
                {f"{name}_sum": name for name in _TOTALS_OUTPUT_COLUMNS}
            ).to_batches()

    fields = ", ".join(
        [
            samples.select(*key).schema.toDDL(),
            *(f"{name} bigint" for name in _TOTALS_OUTPUT_COLUMNS),
        ]
    )
    per_batch = map_batches(samples, total, fields, reads=[*key, *TOTALS_INPUT_COLUMNS])
    return per_batch.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in _TOTALS_OUTPUT_COLUMNS)
    )


def _vector_sums(vectors: pa.ListArray) -> pa.Array:
    """Each vector's sum, which is null if the vector or one of its cells is."""
    cells = vectors.flatten()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    sums = np.zeros(len(vectors), np.int64)
    unknown = np.array(vectors.is_null())
    ends = lengths.cumsum()
    if cells.null_count:
        unknown[ends.searchsorted(np.flatnonzero(cells.is_null()), "right")] = True
        cells = cells.fill_null(0)
    sums[lengths > 0] = np.add.reduceat(
        cells.to_numpy(), (ends - lengths)[lengths > 0], dtype=np.int64
    )
    return pa.array(sums, mask=unknown)


def sample_checksums(samples: DataFrame) -> DataFrame:
    """Per volume and variant, the `sample_count` and a `checksum` that also depends on the order within vectors."""
    weighted = transform(
        "neighbours", lambda cell, index: cell.cast("long") * (index + 1)
    )
    any_length = aggregate(
        weighted, lit(0).cast("long"), lambda total, term: total + term
    )
    unrolled = expr(
        " + ".join(
            f"coalesce(get(neighbours, {n}), 0) * {n + 1}L"
            for n in range(_UNROLLED_LENGTH)
        )
    )
    checksum = when(array_size("neighbours") <= _UNROLLED_LENGTH, unrolled).otherwise(
        any_length
    )
    return samples.groupBy("volume_id", "variant").agg(
        count("*").alias("sample_count"), F.sum(checksum).alias("checksum")
    )
